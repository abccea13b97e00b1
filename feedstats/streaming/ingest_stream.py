"""Ingest: tracked statuses from the source stream, published as messages.

Statuses are read as a stream of files with the declared nested schema,
filtered by the active tracked terms, flattened to the ten-field record and
published as ``key`` (tweet id) and compact JSON ``value``, in 10-second
micro-batches. Spark runs no micro-batch when no new status arrived.

The topic is a Kafka topic (``kafka.acks=all``) or a folder written by the
file sink; both are Spark sinks, so a failed publish fails the micro-batch
and the query replays it from its checkpoint, and the file sink's commit log
publishes every batch exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedstats.operators import keywords
from feedstats.operators.flatten import flatten_statuses, to_messages
from feedstats.sources import topic

INGEST_TRIGGER_SECONDS = 10


def start_ingest(
    statuses: DataFrame,
    terms: DataFrame,
    topic_folder: str,
    checkpoint: str,
    trigger_seconds: int | None = INGEST_TRIGGER_SECONDS,
    bootstrap_servers: str | None = None,
    topic_name: str | None = None,
) -> StreamingQuery:
    """Start publishing the tracked statuses of a status stream.

    ``terms`` is a batch table of any length; each micro-batch reads it anew.
    """
    messages = to_messages(flatten_statuses(keywords.track_keywords(statuses, terms)))
    return topic.write_topic(messages, topic_folder, checkpoint, trigger_seconds, bootstrap_servers, topic_name)


def run_ingest(
    spark,
    source_root: str,
    topic_folder: str,
    checkpoint: str,
    terms_root: str | None = None,
    trigger_seconds: int | None = INGEST_TRIGGER_SECONDS,
    bootstrap_servers: str | None = None,
    topic_name: str | None = None,
) -> StreamingQuery:
    """Start ingest over the statuses landing under ``source_root``.

    The tracked terms are read from ``terms_root`` (default: the same root).
    """
    from feedstats.sources.tables import read_table, read_statuses

    terms = read_table(spark, terms_root or source_root, "tracked_terms")
    return start_ingest(
        read_statuses(spark, source_root, streaming=True), terms, topic_folder, checkpoint,
        trigger_seconds, bootstrap_servers, topic_name,
    )
