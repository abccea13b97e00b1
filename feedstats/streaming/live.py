"""Dashboard results kept current while their tables are read as streams.

Each query resolves the store's key semantics incrementally and refreshes
its result every 60 seconds (``LIVE_TRIGGER_SECONDS``):

* dimension counts: storable rows, cut to the millisecond, deduplicated on
  ``(value, created)`` with state, then counted per value;
* type series: the same deduplication, counted per minute and type;
* post count series: a log holds the last write per tweet id, and a rewrite
  that moves a post to another minute moves its count;
* distinct posts per minute: ``(minute, tweet_id)`` deduplicated with state.

None of them uses a watermark to drop rows: a late row is counted however far
behind it is, so the deduplication state keeps every key. Use a state store
that spills to disk (RocksDB) for large inputs. Results are small (one row
per value or minute) and re-emitted whole; each micro-batch's result is
appended as a snapshot (``snapshots``). State and progress are restored from
the checkpoint after a stop, so a restart neither loses nor double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedstats.functions.timecols import floor_to_interval, to_store_precision
from feedstats.operators import classify, metrics
from feedstats.operators.decode import decode_messages
from feedstats.operators.store import latest_by_key, storable
from feedstats.streaming import snapshots
from feedstats.streaming.runner import with_trigger

LIVE_TRIGGER_SECONDS = 60

DIMENSION_COUNTS = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("timestamp", T.TimestampType()), T.StructField("count", T.LongType())]
)
TYPE_SERIES = T.StructType(
    [T.StructField("minute", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in ["regular", "retweet", "reply", "quote", "stack_total"]]
)
MINUTE_COUNTS = T.StructType([T.StructField("minute", T.TimestampType()), T.StructField("count", T.LongType())])
MINUTE_POSTS = T.StructType([T.StructField("minute", T.TimestampType()), T.StructField("posts", T.LongType())])
TYPE_COUNTS = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("timestamp", T.TimestampType()), T.StructField("count", T.LongType())]
)


def _start_complete(result: DataFrame, folder: str, checkpoint: str, trigger_seconds: int | None) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(lambda df, epoch: snapshots.append_snapshot(df, folder, epoch))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger_seconds).start()


def stored_marks(marks: DataFrame, dimension: str) -> DataFrame:
    """A stream of dimension-table writes resolved to distinct stored keys."""
    keys = marks.filter(storable(dimension)).select(F.col(dimension), to_store_precision("created").alias("created"))
    return keys.dropDuplicates([dimension, "created"])


def dimension_counts(marks: DataFrame, dimension: str) -> DataFrame:
    """Streaming all-time counts per value, columns ``value, timestamp, count``."""
    return metrics.counts_by(stored_marks(marks, dimension), dimension).select(
        F.col(dimension).alias("value"), "timestamp", "count"
    )


def live_counts(marks: DataFrame, dimension: str) -> DataFrame:
    """The streaming all-time counts per value of a dimension-table stream (not started)."""
    return dimension_counts(marks, dimension)


def start_dimension_counts(
    marks: DataFrame, dimension: str, folder: str, checkpoint: str, trigger_seconds: int | None = LIVE_TRIGGER_SECONDS
) -> StreamingQuery:
    """Keep all-time counts per value of a dimension-table stream current."""
    return _start_complete(dimension_counts(marks, dimension), folder, checkpoint, trigger_seconds)


def read_dimension_counts(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    """The newest live counts, with the value column named ``dimension``."""
    latest = snapshots.read_latest(spark, folder, DIMENSION_COUNTS)
    return latest.select(F.col("value").alias(dimension), "timestamp", "count")


def start_type_series(marks: DataFrame, folder: str, checkpoint: str, trigger_seconds: int | None = LIVE_TRIGGER_SECONDS) -> StreamingQuery:
    """Keep the per-minute stacked type counts of a type-table stream current."""
    series = metrics.type_series(stored_marks(marks, "type"))
    return _start_complete(series, folder, checkpoint, trigger_seconds)


def read_type_series(spark: SparkSession, folder: str) -> DataFrame:
    """The newest live type series."""
    return snapshots.read_latest(spark, folder, TYPE_SERIES)


def start_distinct_posts_per_minute(
    messages: DataFrame, folder: str, checkpoint: str, trigger_seconds: int | None = LIVE_TRIGGER_SECONDS
) -> StreamingQuery:
    """Keep exact distinct tweet ids per minute of a topic stream current."""
    decoded = decode_messages(messages)
    pairs = decoded.filter(F.col("tweet_id").isNotNull() & F.col("created").isNotNull()).select(
        floor_to_interval("created", 60).alias("minute"), "tweet_id"
    )
    counts = pairs.dropDuplicates(["minute", "tweet_id"]).groupBy("minute").agg(F.count(F.lit(1)).alias("posts"))
    return _start_complete(counts, folder, checkpoint, trigger_seconds)


def read_distinct_posts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The newest live distinct posts per minute."""
    return snapshots.read_latest(spark, folder, MINUTE_POSTS)


def start_recent_type_counts_strict(
    messages: DataFrame, as_of, folder: str, checkpoint: str, trigger_seconds: int | None = LIVE_TRIGGER_SECONDS
) -> StreamingQuery:
    """Keep the strict-rule type counts of the minute up to ``as_of`` current."""
    typed = classify.tweet_types(decode_messages(messages), strict=True).filter(F.col("created").isNotNull())
    stored = typed.select("type", to_store_precision("created").alias("created"))
    recent = metrics.recent_rows(stored, as_of).dropDuplicates(["type", "created"])
    return _start_complete(metrics.counts_by(recent, "type"), folder, checkpoint, trigger_seconds)


def read_recent_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest live strict-rule type counts."""
    return snapshots.read_latest(spark, folder, TYPE_COUNTS)


# --- post count series -----------------------------------------------------

LAST_WRITES = "tweet_id bigint, batch_id bigint, seq bigint, minute timestamp, epoch bigint"


def _last_writes(writes: DataFrame) -> DataFrame:
    return latest_by_key(writes, ["tweet_id"], ["batch_id", "seq"], ["batch_id", "seq", "minute"])


def _add_moves(writes: DataFrame, epoch: int, folder: str) -> None:
    """Log the last write of each post in a micro-batch, and add what it moves to the previous counts."""
    spark, log = writes.sparkSession, f"{folder}/last_writes"
    timed = writes.select("tweet_id", "batch_id", "seq", floor_to_interval("created", 60).alias("minute"))
    _last_writes(timed).withColumn("epoch", F.lit(int(epoch)).cast("long")).write.mode("append").partitionBy("epoch").parquet(log)
    logged = spark.read.schema(LAST_WRITES).parquet(log)
    new = logged.where(F.col("epoch") == epoch)
    low, high = new.agg(F.min("tweet_id"), F.max("tweet_id")).first()
    # Ids grow with time, so the range leaves out most of the log's files.
    earlier = logged.where((F.col("epoch") < epoch) & F.col("tweet_id").between(F.lit(low), F.lit(high)))
    both = _last_writes(new).join(_last_writes(earlier).select("tweet_id", F.struct("batch_id", "seq").alias("before"), F.col("minute").alias("left")), "tweet_id", "left")
    moved = both.where(F.col("before").isNull() | (F.struct("batch_id", "seq") > F.col("before")))
    moves = moved.select(F.explode(F.array(F.struct(F.col("left").alias("minute"), F.lit(-1).alias("delta")), F.struct("minute", F.lit(1).alias("delta")))).alias("m")).select("m.*")
    delta = moves.where("minute IS NOT NULL").groupBy("minute").agg(F.sum("delta").alias("delta"))
    counts = f"{folder}/counts"
    merged = snapshots.read_latest(spark, counts, MINUTE_COUNTS, before=epoch).join(delta, "minute", "full")
    total = F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))
    snapshots.append_snapshot(merged.select("minute", total.cast("long").alias("count")), counts, epoch)


def start_post_count_series(
    writes: DataFrame, folder: str, checkpoint: str, trigger_seconds: int | None = LIVE_TRIGGER_SECONDS
) -> StreamingQuery:
    """Keep per-minute counts of stored posts current from a post-write stream.

    A log keeps, for each micro-batch, the last write of every post in it: its
    ``(batch_id, seq)`` and minute. A write that is newer than those logged
    before takes 1 from the old minute and adds 1 to the new one, and each
    micro-batch adds its moves to the previous snapshot. A replayed write is not
    newer, so it moves nothing.
    """
    writer = writes.writeStream.foreachBatch(lambda df, epoch: _add_moves(df, epoch, folder)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger_seconds).start()


def read_post_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """The current series, from the first to the last minute holding a post."""
    counts = snapshots.read_latest(spark, f"{folder}/counts", MINUTE_COUNTS).filter(F.col("count") > 0)
    return metrics.fill_minutes(counts)
