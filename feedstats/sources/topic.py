"""The message topic: a Kafka topic in production, a folder of Parquet files
otherwise.

Messages are ``key`` and ``value`` strings plus ``seq``, the position that
decides which of two deliveries is later (from Kafka, the time of the message
and its offset; in the file transport, a column beside the message). Both transports are
written by Spark's own sinks: the Kafka sink with ``acks=all``, or the file
sink, whose commit log makes a restarted stream write each batch exactly once.
A whole-log backfill replaces the topic folder's content as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats.sources import versioned

TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Messages as stored in a topic folder: bytes, as a broker keeps them.
TOPIC_FILE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def _as_bytes(messages: DataFrame) -> DataFrame:
    return messages.select("seq", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def kafka_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options of the Kafka sink: servers, topic and ``acks=all``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all"}


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of a topic folder written by the streaming file sink.

    Spark follows the sink's commit log, so each micro-batch appears once.
    """
    from feedstats.sources import fs

    if not fs.exists(spark, folder):
        return spark.createDataFrame([], TOPIC_MESSAGE)
    return spark.read.parquet(folder).select(
        "seq", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def publish_all(messages: DataFrame, root: str, name: str = "topic") -> str:
    """Replace the whole content of topic ``name`` under ``root`` in one batch.

    The messages go to a new version folder and readers are then switched to
    it, so a rerun replaces the topic instead of appending a second copy.
    """
    return versioned.publish(_as_bytes(messages), root, name)


def read_published(spark: SparkSession, root: str, name: str = "topic") -> DataFrame:
    """The messages of the topic version readers currently see."""
    rows = versioned.read_current(spark, root, name, TOPIC_FILE)
    return rows.select("seq", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating lost offsets.

    Gives the ``feed_messages`` shape (see ``from_kafka``).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    return from_kafka(reader.load())


def from_kafka(rows: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source in the ``feed_messages`` shape.

    Offsets only order the messages of one partition. ``seq`` therefore begins
    with the message's time in milliseconds, and ends with the last 20 bits of
    its offset, which order the messages of one millisecond.
    """
    return rows.select(
        F.shiftleft(F.unix_millis("timestamp"), 20).bitwiseOR(F.col("offset") % (1 << 20)).alias("seq"),
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        F.col("timestamp").alias("published_at"),
    )


def read_topic(
    spark: SparkSession,
    source: str,
    topic_name: str | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream of ``feed_messages`` rows.

    ``source`` is Kafka bootstrap servers when ``topic_name`` is given;
    otherwise a folder holding a ``feed_messages`` table, or a topic folder
    written by the ingest stream (``seq``, ``key``, ``value``).
    ``max_per_trigger`` bounds a micro-batch: offsets for Kafka, files otherwise.
    """
    if topic_name:
        return read_kafka(spark, source, topic_name, starting_offsets, max_per_trigger)
    from feedstats.sources import fs
    from feedstats.sources.tables import stream_table, table_path

    as_table = table_path(source, "feed_messages")
    if fs.exists(spark, as_table) or fs.exists(spark, as_table[: -len(".parquet")]):
        return stream_table(spark, source, "feed_messages", max_files_per_trigger=max_per_trigger)
    reader = spark.readStream.schema(TOPIC_FILE)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_per_trigger)))
    return reader.parquet(source)


def write_topic(messages: DataFrame, folder: str, checkpoint: str, trigger_seconds: int | None = 10,
                bootstrap_servers: str | None = None, topic_name: str | None = None):
    """Publish a stream of ``seq, key, value`` messages (Kafka with acks=all, or the file sink)."""
    from feedstats.streaming.runner import with_trigger

    if bootstrap_servers:
        writer = messages.select("key", "value").writeStream.format("kafka").options(
            **kafka_options(bootstrap_servers, topic_name or "")
        )
    else:
        writer = _as_bytes(messages).writeStream.format("parquet").option("path", folder)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger_seconds).start()
