"""Alerts for minutes in which a tracked term is mentioned far more often than before.

A minute is compared with the 30 minutes before it, empty ones included: an alert
is due when its mentions exceed their mean by more than three standard deviations.
Earlier spikes stay in the baseline.

Two windowed counts follow each other in the stream. The first one counts a term's
mentions per minute. The second one joins each minute with its half hour. Both let
go of a window once the statuses' arrival times have passed its end, so an alert is
written once, when its minute is over, and what is kept is one number per term and
minute of the last half hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstats.functions.timecols import floor_to_interval
from feedstats.operators.keywords import track_keywords
from feedstats.sources import fs
from feedstats.streaming.runner import with_trigger

ALERT = "term_id bigint, minute timestamp, statuses bigint, baseline_mean double"
BASELINE_MINUTES = 30
DEVIATIONS = 3


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


def spike_alerts(statuses: DataFrame, terms: DataFrame, since: Column, late_seconds: int = 0) -> DataFrame:
    """The alerts of a stream (or table) of statuses: ``term_id, minute, statuses, baseline_mean``.

    Minutes are those of ``received_at``. ``since`` is when the first status
    arrived: a minute is judged if half an hour lies between. A status that
    arrives over ``late_seconds`` after later ones, in a minute already over,
    isn't counted. Repeated statuses count each time.
    """
    timed = statuses.select("text", "received_at").withWatermark("received_at", f"{late_seconds} seconds")
    mentions = track_keywords(timed, terms).select("received_at", F.explode("term_ids").alias("term_id"))
    per_minute = mentions.groupBy(F.window("received_at", "1 minute").alias("minute"), "term_id").agg(F.count(F.lit(1)).alias("n"))
    spans = per_minute.select(
        F.window(F.window_time("minute"), f"{BASELINE_MINUTES + 1} minutes", "1 minute").alias("span"), "term_id", F.col("minute.end").alias("end"), F.col("n").cast("decimal(18,0)").alias("n")
    )
    newest = F.col("end") == F.col("span.end")
    before = F.when(~newest, F.col("n"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,0)")
    sums = spans.groupBy("span", "term_id").agg(total(F.when(newest, F.col("n"))).alias("n"), total(before).alias("s"), total(before * before).alias("q"))
    # Thirty times the distance from the mean, and the square of thirty times the deviation: whole numbers.
    above = BASELINE_MINUTES * F.col("n") - F.col("s")
    spread = BASELINE_MINUTES * F.col("q") - F.col("s") * F.col("s")
    minute = F.col("span.end") - _minutes(1)
    return sums.where((above > 0) & (above * above > DEVIATIONS**2 * spread) & (minute >= floor_to_interval(since, 60) + _minutes(BASELINE_MINUTES))).select(
        "term_id", minute.alias("minute"), F.col("n").cast("bigint").alias("statuses"), (F.col("s").cast("double") / BASELINE_MINUTES).alias("baseline_mean")
    )


def start_spike_alerts(
    statuses: DataFrame, terms: DataFrame, since: Column, folder: str, checkpoint: str, trigger_seconds: int | None = 10, late_seconds: int = 0
) -> StreamingQuery:
    """Write the alerts of a stream of statuses to ``folder``, each one once."""
    alerts = spike_alerts(statuses, terms, since, late_seconds)
    return with_trigger(alerts.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint), trigger_seconds).start()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far."""
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(folder)
