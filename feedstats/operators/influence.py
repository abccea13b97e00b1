"""Influence of accounts, from who replies to whom.

An account passes on 85 % of its score, in equal parts, to the accounts it has
replied to; accounts that reply to nobody share theirs among all. Every account
gets the rest in equal parts. This sharing only scales all scores alike, so the
scores are found without it and divided by their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.operators.components import step_tables

PASSED_ON = 0.85
ERROR = 0.0002


def reply_links(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All accounts (``user_id``), and the distinct pairs ``source, target`` of an account and one it replied to."""
    pairs = statuses.select(
        F.col("user.id").alias("source"), F.nullif("in_reply_to_user_id", F.lit(schemas.NO_ID)).alias("target")
    ).distinct()
    accounts = pairs.select(F.explode(F.array("source", "target")).alias("user_id")).where("user_id is not null").distinct()
    return accounts, pairs.where("source <> target")


def influence(accounts: DataFrame, links: DataFrame, error: float = ERROR) -> DataFrame:
    """``user_id, replied_by, score`` of each account; the scores sum to 1.

    Each turn moves what the last one brought one reply further. What all later
    turns can still bring to an account is bounded in two ways: by what is on
    its way in total, and by how fast it shrank over two turns. The turns end
    when one of the bounds is below ``error`` of every account's score. Every
    turn is one join and one sum over the accounts that something still
    reaches, written to the shared checkpoint folder.
    """
    keep = step_tables(links, "influence")
    links = keep(links.select("source", "target"))
    shares = links.groupBy("source").agg((PASSED_ON / F.count("*")).alias("share"))
    links = keep(links.join(shares, "source"))
    replied_by = links.groupBy(F.col("target").alias("user_id")).agg(F.count("*").alias("replied_by"))

    # ``new``, ``last`` and ``before``: what the last three turns brought.
    nothing = F.lit(0.0)
    first = links.groupBy(F.col("target").alias("node")).agg(F.sum("share").alias("new"))
    state = keep(first.select("node", "new", F.lit(1.0).alias("last"), nothing.alias("before"), (F.col("new") + 1).alias("total")))
    two, two_before = F.col("new") + F.col("last"), F.col("last") + F.col("before")
    while True:
        on_its_way, shrinks, part = state.agg(F.sum("new"), F.max(F.try_divide(two, two_before)), F.max(two / F.col("total"))).first()
        if not on_its_way or on_its_way * PASSED_ON / (1 - PASSED_ON) <= error:
            break
        if shrinks < 1 and part * shrinks / (1 - shrinks) <= error:
            break
        moving = state.where("new > 0").select(F.col("node").alias("source"), "new")
        brought = links.join(moving, "source").select(F.col("target").alias("node"), (F.col("share") * F.col("new")).alias("new"), nothing, nothing, F.col("share") * F.col("new"))
        held = state.select("node", nothing, F.col("new").alias("last"), F.col("last").alias("before"), "total")
        state = keep(brought.toDF(*state.columns).union(held).groupBy("node").agg(*(F.sum(c).alias(c) for c in state.columns[1:])))

    scored = accounts.join(state.select(F.col("node").alias("user_id"), "total"), "user_id", "left").join(replied_by, "user_id", "left")
    scored = keep(scored.select("user_id", F.coalesce("replied_by", F.lit(0)).alias("replied_by"), F.coalesce("total", F.lit(1.0)).alias("total")))
    whole = scored.agg(F.sum("total")).first()[0] or 1.0
    return scored.select("user_id", "replied_by", (F.col("total") / whole).alias("score"))
