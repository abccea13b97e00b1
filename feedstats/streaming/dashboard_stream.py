"""Refresh the four dashboard results while the store is being fed.

A streaming query watches the post table's folder, where every fan-out
micro-batch adds files, and on each 60-second trigger recomputes the four
results from the store as it then stands: last-minute type counts and post
count, all-time platform and language counts with shares, each count also
as text for the chart payloads. Each refresh is appended as a snapshot.
Spark runs no refresh while nothing new was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstats.functions.timecols import lookback_start
from feedstats.operators import metrics
from feedstats.plans.store_reports import dashboard_rows
from feedstats.streaming import live, snapshots, store_stream
from feedstats.streaming.runner import with_trigger

REFRESH_SECONDS = 60


def dashboard_from_store(
    spark: SparkSession,
    store_root: str,
    as_of=None,
    platform_counts: str | None = None,
    language_counts: str | None = None,
) -> DataFrame:
    """The four results over a fan-out store; ``as_of`` defaults to now.

    A row with ``created`` in the last minute was written by a batch whose
    newest ``created`` is in it too, so the last-minute charts read only the
    batches the store's batch log marks as recent; the post table is read
    from the first of them on, which holds every later rewrite as well.
    """
    log = store_stream.read_batch_log(spark, store_root)
    if log is None:
        types_rows = store_stream.read_dimension(spark, store_root, "tweet_types")
        posts = store_stream.read_posts(spark, store_root)
    else:
        recent = log.filter(F.col("max_created") >= lookback_start(as_of, metrics.DEFAULT_LOOKBACK_SECONDS))
        (first,) = recent.agg(F.min("batch_id")).first()
        types_rows = store_stream.read_dimension(spark, store_root, "tweet_types", batches=recent)
        posts = store_stream.read_posts(spark, store_root, from_batch=-1 if first is None else first)
        if first is None:
            posts = posts.filter(F.lit(False))
    types = metrics.recent_counts_by(types_rows, "type", as_of)
    total = metrics.recent_total(posts, as_of)
    if platform_counts:
        platforms = live.read_dimension_counts(spark, platform_counts, "platform")
    else:
        platforms = metrics.counts_by(store_stream.read_dimension(spark, store_root, "platform_types"), "platform")
    if language_counts:
        languages = live.read_dimension_counts(spark, language_counts, "language")
    else:
        languages = metrics.counts_by(store_stream.read_dimension(spark, store_root, "languages"), "language")
    return dashboard_rows(types, total, platforms, languages)


def start_dashboard_refresh(
    spark: SparkSession,
    store_root: str,
    out_folder: str,
    checkpoint: str,
    trigger_seconds: int | None = REFRESH_SECONDS,
    as_of=None,
    platform_counts: str | None = None,
    language_counts: str | None = None,
) -> StreamingQuery:
    """Start refreshing the dashboard of ``store_root`` into snapshots under ``out_folder``."""
    posts = spark.readStream.schema(store_stream.STORED_POST).parquet(store_stream.table_folder(store_root, "posts"))

    def refresh(_: DataFrame, epoch: int) -> None:
        board = metrics.count_as_text(dashboard_from_store(spark, store_root, as_of, platform_counts, language_counts))
        snapshots.append_snapshot(board, out_folder, epoch)

    writer = posts.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger_seconds).start()


def start_live_dashboard(
    spark: SparkSession,
    store_root: str,
    out_root: str,
    checkpoint_root: str,
    trigger_seconds: int | None = REFRESH_SECONDS,
    as_of=None,
) -> list[StreamingQuery]:
    """Start the live platform and language counts over the store and a
    refresh that reads their snapshots plus the store's recent batches.

    Returns the three queries (platform counts, language counts, refresh).
    """
    import posixpath

    from feedstats.sources.tables import stream_table

    folders = {name: posixpath.join(out_root, name) for name in ("platforms", "languages", "board")}
    checks = {name: posixpath.join(checkpoint_root, name) for name in folders}
    queries = [
        live.start_dimension_counts(
            stream_table(spark, store_root, "platform_types"), "platform", folders["platforms"], checks["platforms"], trigger_seconds
        ),
        live.start_dimension_counts(
            stream_table(spark, store_root, "languages"), "language", folders["languages"], checks["languages"], trigger_seconds
        ),
    ]
    if trigger_seconds is None:
        for q in queries:
            q.awaitTermination()
    queries.append(
        start_dashboard_refresh(
            spark, store_root, folders["board"], checks["board"], trigger_seconds, as_of,
            platform_counts=folders["platforms"], language_counts=folders["languages"],
        )
    )
    return queries
