"""Label posts by type and project the platform and language dimensions.

Type rules, as the store has always applied them:

* ``Retweet``: ``is_retweeted`` is true;
* ``Reply``: ``reply_user_id <> -1``;
* ``Quote``: ``quoted_status_id <> -1``;
* ``Regular tweet``: ``is_retweeted`` is false OR ``reply_user_id = -1`` OR
  ``quoted_status_id = -1``. Because of the ``OR`` nearly every post is also
  Regular; only a post that is a retweet, reply and quote at once is not.
  ``strict=True`` uses ``AND`` instead: Regular only when the post is none of
  the other three.

A comparison with NULL is not true, so a NULL field earns no label from it.
The labels are computed in one pass over the input (one scan, one explode),
which gives the same rows as a union of four filtered copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.functions.text import extract_platform


def _is_true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def type_conditions(strict: bool = False, retweet_col: str = "is_retweeted") -> dict[str, Column]:
    """The condition for each type label (NULL comparisons count as false)."""
    rt = F.col(retweet_col)
    reply = F.col("reply_user_id")
    quote = F.col("quoted_status_id")
    if strict:
        regular = (rt == F.lit(False)) & (reply == schemas.NO_ID) & (quote == schemas.NO_ID)
    else:
        regular = (rt == F.lit(False)) | (reply == schemas.NO_ID) | (quote == schemas.NO_ID)
    return {
        schemas.RETWEET: _is_true(rt == F.lit(True)),
        schemas.REPLY: _is_true(reply != schemas.NO_ID),
        schemas.QUOTE: _is_true(quote != schemas.NO_ID),
        schemas.REGULAR: _is_true(regular),
    }


def type_labels(strict: bool = False, retweet_col: str = "is_retweeted") -> Column:
    """Array of the type labels a post earns (zero to three, or four never)."""
    conds = type_conditions(strict, retweet_col)
    order = [schemas.RETWEET, schemas.REPLY, schemas.QUOTE, schemas.REGULAR]
    return F.array_compact(F.array(*[F.when(conds[t], F.lit(t)) for t in order]))


def tweet_types(
    df: DataFrame,
    strict: bool = False,
    keep: list[str] | None = None,
    retweet_col: str = "is_retweeted",
) -> DataFrame:
    """One row per (post, label) it earns: ``keep`` columns, ``type``, ``created``."""
    keep = keep if keep is not None else ["seq"]
    return df.select(
        *keep,
        F.explode(type_labels(strict, retweet_col)).alias("type"),
        "created",
    )


def _labelled(df: DataFrame, label: str, cond: Column) -> DataFrame:
    return df.filter(cond).select("created", F.lit(label).alias("type"))


def retweets(df: DataFrame) -> DataFrame:
    """Posts that are retweets, labelled ``Retweet``: ``created, type``."""
    return _labelled(df, schemas.RETWEET, type_conditions()[schemas.RETWEET])


def replies(df: DataFrame) -> DataFrame:
    """Posts that are replies, labelled ``Reply``: ``created, type``."""
    return _labelled(df, schemas.REPLY, type_conditions()[schemas.REPLY])


def quotes(df: DataFrame) -> DataFrame:
    """Posts that quote another, labelled ``Quote``: ``created, type``."""
    return _labelled(df, schemas.QUOTE, type_conditions()[schemas.QUOTE])


def regular_tweets(df: DataFrame, strict: bool = False) -> DataFrame:
    """Posts earning the Regular label (overlapping rule unless ``strict``)."""
    return _labelled(df, schemas.REGULAR, type_conditions(strict)[schemas.REGULAR])


def platform_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, ``created`` and the platform named by ``source``."""
    keep = keep if keep is not None else ["seq"]
    return df.select(*keep, "created", extract_platform("source").alias("platform"))


def language_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, ``created`` and the language code as given."""
    keep = keep if keep is not None else []
    return df.select(*keep, "created", "language")
