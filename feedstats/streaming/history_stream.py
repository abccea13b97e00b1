"""Refresh the dashboard by the clock and keep what each refresh showed.

The clock is ``published_at``. Messages move it on, and so do the ticks of
``clock_ticks``, rows without a message that come every minute: refreshes then
happen also while no message arrives.

A micro-batch stores its decoded messages, then every refresh that has become
due, each in a folder named for the batch. A batch that is replayed after a
failure replaces both, so no refresh is ever there twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstats.operators import fanout, history
from feedstats.operators.decode import decode_messages
from feedstats.sources import fs
from feedstats.streaming.runner import with_trigger

REFRESH = "refresh timestamp, chart string, label string, ts timestamp, count bigint"
FACTS = "seq bigint, published_at timestamp, tweet_id bigint, created timestamp, labels array<string>, platform string, language string"


def clock_ticks(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """``messages`` with a row every second that holds nothing but the time, as ``published_at``."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return messages.unionByName(ticks.select(F.col("timestamp").alias("published_at")), allowMissingColumns=True)


def _write_refreshes(spark: SparkSession, folder: str, batch: int, minutes_more: int = 0) -> None:
    """Write the refreshes due after ``batch`` and not before it."""
    facts = spark.read.schema(FACTS + ", batch bigint").parquet(f"{folder}/facts").where(F.col("batch") <= batch)
    clock = facts.agg(
        F.min(history.minute_after("published_at")).alias("first"),
        F.max(F.when(F.col("batch") < batch, history.minute_before("published_at"))).alias("done"), F.max(history.minute_before("published_at")).alias("last"),
    ).first()
    if clock.last is None:
        return
    first, last = clock.first if clock.done is None else max(clock.first, clock.done + 1), clock.last + minutes_more
    if first <= last:
        # Ticks have told the time and hold nothing to count.
        refreshes = history.dashboard_refreshes(facts.where("seq IS NOT NULL"), first, last)
        refreshes.write.mode("overwrite").parquet(f"{folder}/refreshes/batch={batch}")


def start_dashboard_history(messages: DataFrame, folder: str, checkpoint: str, trigger_seconds: int | None = 60) -> StreamingQuery:
    """Start refreshing from a stream of messages (see ``clock_ticks``) into ``folder``.

    Messages are expected in the order of ``published_at`` from one micro-batch
    to the next; one that comes later counts from the next refresh on.
    """

    def refresh(batch: DataFrame, number: int) -> None:
        facts = fanout.message_facts(decode_messages(batch, keep=["published_at"]), keep=["published_at"])
        facts.select(*history.FACTS).write.mode("overwrite").parquet(f"{folder}/facts/batch={number}")
        _write_refreshes(batch.sparkSession, folder, number)

    return with_trigger(messages.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint), trigger_seconds).start()


def let_clock_run(spark: SparkSession, folder: str, minutes: int) -> None:
    """Refresh for some minutes after the newest message of a stream that has ended."""
    newest = spark.read.schema(FACTS + ", batch bigint").parquet(f"{folder}/facts").agg(F.max("batch")).first()[0]
    if newest is not None:
        _write_refreshes(spark, folder, newest + 1, minutes)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All refreshes so far: ``refresh, chart, label, ts, count``."""
    if not fs.exists(spark, f"{folder}/refreshes"):
        return spark.createDataFrame([], REFRESH)
    return spark.read.schema(REFRESH + ", batch bigint").parquet(f"{folder}/refreshes").drop("batch")
