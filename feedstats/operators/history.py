"""What the dashboard shows at every full minute of a topic's life.

A refresh at minute t knows the messages published up to t and nothing later.
Refreshes are not computed one after the other: each stored row is turned into
the run of minutes in which it counts, rows with the same run are added up, and
only these sums are spread over the minutes. The work grows with the messages
plus the rows shown, not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.timecols import to_store_precision

MINUTE = 60_000_000  # in microseconds
FACTS = ["seq", "published_at", "tweet_id", "created", "labels", "platform", "language"]


def minute_after(time: str | Column) -> Column:
    """The first full minute at or after ``time``, as a number of minutes."""
    return F.ceil(F.unix_micros(time) / F.lit(MINUTE)).cast("long")


def minute_before(time: str | Column) -> Column:
    """The last full minute at or before ``time``, as a number of minutes."""
    return F.floor(F.unix_micros(time) / F.lit(MINUTE)).cast("long")


def _spread(runs: DataFrame, first: int, last: int) -> DataFrame:
    """Add up ``label, since, until, created`` rows for every minute between ``since`` and ``until``."""
    runs = runs.withColumn("since", F.greatest("since", F.lit(first))).withColumn("until", F.least("until", F.lit(last))).where("since <= until")
    sums = runs.groupBy("label", "since", "until").agg(F.count(F.lit(1)).alias("count"), F.max("created").alias("ts"))
    minutes = sums.select("label", "count", "ts", F.explode(F.sequence("since", "until")).alias("minute"))
    return minutes.groupBy("label", "minute").agg(F.max("ts").alias("ts"), F.sum("count").alias("count"))


def _marks(facts: DataFrame, label: str | Column) -> DataFrame:
    """Distinct stored rows ``label, created`` of a dimension table, with the minute ``since`` which they are known."""
    rows = facts.select(label.alias("label") if isinstance(label, Column) else F.col(label).alias("label"), to_store_precision("created").alias("created"), "known")
    return rows.where("created IS NOT NULL AND label <> ''").groupBy("label", "created").agg(F.min("known").alias("since"))


def _running(marks: DataFrame, first: int, last: int) -> DataFrame:
    """All-time counts per label at every minute from the label's first row on."""
    steps = marks.where(F.col("since") <= last).groupBy("label", F.greatest("since", F.lit(first)).alias("minute")).agg(F.count(F.lit(1)).alias("new"), F.max("created").alias("newest"))
    minutes = steps.groupBy("label").agg(F.min("minute").alias("since")).select("label", F.explode(F.sequence("since", F.lit(last))).alias("minute"))
    # One row for each label and minute, however many rows a label has.
    so_far = Window.partitionBy("label").orderBy("minute")
    return minutes.join(steps, ["label", "minute"], "left").select("label", "minute", F.max("newest").over(so_far).alias("ts"), F.sum("new").over(so_far).alias("count"))


def _posts(facts: DataFrame) -> DataFrame:
    """The runs of minutes in which each write of a post is its last one known."""
    # Of the writes that one refresh is the first to know, only the last can ever be shown.
    writes = facts.where("tweet_id IS NOT NULL").groupBy("tweet_id", "known").agg(F.max(F.struct("seq", to_store_precision("created").alias("created"))).alias("write"))
    by_minute = Window.partitionBy("tweet_id").orderBy("known")
    return writes.select(
        F.lit(None).cast("string").alias("label"), F.col("known").alias("since"),
        F.max("write").over(by_minute)["created"].alias("created"), (F.lead("known").over(by_minute) - 1).alias("replaced"),
    )


def dashboard_refreshes(facts: DataFrame, first: int, last: int) -> DataFrame:
    """The four charts at every full minute from ``first`` to ``last`` (numbers of minutes).

    ``facts`` are decoded messages with the columns ``FACTS``. Returns
    ``refresh, chart, label, ts, count``: types and posts created in the minute
    before the refresh or later, platforms and languages of all time. Every
    refresh has a row for its post count; a label without rows has none.
    """
    facts = facts.select(*FACTS, minute_after("published_at").alias("known"))
    shown_until = minute_before(F.col("created") + F.expr("INTERVAL 60 SECONDS"))
    posts = _posts(facts).withColumn("until", F.least(F.coalesce("replaced", F.lit(last)), shown_until))
    minutes = facts.sparkSession.range(first, last + 1).select(F.col("id").alias("minute"))
    charts = {
        "types": _spread(_marks(facts.withColumn("type", F.explode("labels")), "type").withColumn("until", shown_until), first, last),
        "tweet_count": minutes.join(_spread(posts.where("until IS NOT NULL AND created IS NOT NULL"), first, last), "minute", "left"),
        "platform": _running(_marks(facts, "platform"), first, last),
        "language": _running(_marks(facts, "language"), first, last),
    }
    out = None
    for chart, rows in charts.items():
        rows = rows.select(F.timestamp_seconds(F.col("minute") * 60).alias("refresh"), F.lit(chart).alias("chart"), "label", "ts", F.coalesce("count", F.lit(0)).alias("count"))
        out = rows if out is None else out.unionByName(rows)
    return out
