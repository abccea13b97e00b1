"""Keyed-store semantics, resolved on read.

The store appends every write and resolves keys when it is read:

* the post table keeps, per ``tweet_id``, the last write (greatest order key);
* a dimension table is a set keyed by ``(value, created cut to the
  millisecond)``: equal keys are one row, whatever batch wrote them.

Rows whose key would be NULL or empty cannot be stored and are rejected.
Both resolutions are idempotent: resolving a resolved table changes nothing.
They are aggregations with map-side partial results, so a hot key (one tweet
id rewritten very often, one platform holding a third of all rows) is reduced
within each input partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.functions.timecols import to_store_precision


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL key: the columns of the row with the greatest ``order``.

    ``order`` columns are compared left to right. Ties are resolved
    arbitrarily, so callers pass an order under which tied rows are copies.
    """
    columns = columns or [c for c in df.columns if c not in keys and c not in order]
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    grouped = df.filter(not_null).groupBy(*keys)
    if len(columns) == 1 and len(order) == 1:
        # Fixed-width value and order: Spark can keep the buffer in a hash map.
        return grouped.agg(F.max_by(F.col(columns[0]), F.col(order[0])).alias(columns[0]))
    latest = grouped.agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("_latest")
    )
    return latest.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in columns])


def latest_posts(writes: DataFrame, order: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """The post table as it stands: last write per ``tweet_id``.

    ``order`` defaults to ``(batch_id, seq)``. A later write replaces every
    column, NULLs included; ``created`` is cut to the millisecond. Filters on
    ``created`` belong after this, since an upsert can move a post's time.
    ``columns`` names the stored columns to resolve, ``created`` among them;
    the others are not read.
    """
    order = order or ["batch_id", "seq"]
    columns = ["tweet_id", *(columns or [c for c in schemas.STORED_COLUMNS if c != "tweet_id"])]
    cols = columns[1:]
    resolved = latest_by_key(writes, ["tweet_id"], order, cols)
    return resolved.withColumn("created", to_store_precision("created")).select(*columns)


def storable(dimension: str) -> Column:
    """True for a dimension row whose key can be stored."""
    d = F.col(dimension)
    return F.col("created").isNotNull() & d.isNotNull() & (d != F.lit(""))


def collapse_by_key(df: DataFrame, dimension: str) -> DataFrame:
    """Rows of a dimension table as the keyed table holds them.

    Drops rows with a NULL ``created`` or a NULL or empty value, cuts
    ``created`` to the millisecond and keeps one row per distinct
    ``(value, created)``. Values are compared exactly.
    """
    return (
        df.filter(storable(dimension))
        .select(F.col(dimension), to_store_precision("created").alias("created"))
        .distinct()
    )


def rejected_marks(df: DataFrame, dimension: str) -> DataFrame:
    """Rows a dimension table cannot store (NULL created, NULL or empty value)."""
    return df.filter(~storable(dimension))
