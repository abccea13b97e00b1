"""Reports and rebuilds over the topic log (``feed_messages``).

Every message value is parsed once per job; each report selects from the
parsed columns. A rebuild that writes several tables keeps the parsed facts
for its writes; a result returned lazily with several branches over one
parse writes the narrowed facts once to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.functions.timecols import floor_to_interval, to_store_precision
from feedstats.operators import classify, fanout, feed_health, metrics
from feedstats.operators.decode import decode_messages as decode
from feedstats.operators.recovery import repair_messages
from feedstats.operators.store import latest_by_key
from feedstats.plans.store_reports import REPLAY_AS_OF, dashboard_rows
from feedstats.session import checkpoint_root, prepare, run_folder
from feedstats.sources import versioned
from feedstats.sources.tables import read_table
from feedstats.streaming import store_stream


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic log under ``root`` with every value decoded (one parse)."""
    return decode(read_table(spark, root, "feed_messages"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message's JSON value decoded into the stored column names.

    Malformed, non-object and NULL values give all-NULL fields; ``seq`` is kept.
    """
    prepare(spark)
    return decoded_messages(spark, root)


def classify_types(spark: SparkSession, root: str) -> DataFrame:
    """One row per (message, type label) under the overlapping Regular rule."""
    prepare(spark)
    return classify.tweet_types(decoded_messages(spark, root))


def classify_types_strict(spark: SparkSession, root: str) -> DataFrame:
    """One row per (message, type label); Regular only for plain posts."""
    prepare(spark)
    return classify.tweet_types(decoded_messages(spark, root), strict=True)


def extract_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Each message's client platform, cut from its HTML source anchor."""
    prepare(spark)
    return classify.platform_events(decoded_messages(spark, root))


def _facts(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    return fanout.message_facts(decode(read_table(spark, root, "feed_messages"), keep=keep), keep=keep)


def build_tweet_types(spark: SparkSession, root: str) -> DataFrame:
    """The tweet_types table built from the topic: distinct (type, millisecond)."""
    prepare(spark)
    return fanout.build_dimension(_facts(spark, root), "tweet_types")


def build_platform_types(spark: SparkSession, root: str) -> DataFrame:
    """The platform_types table built from the topic: distinct (platform, millisecond)."""
    prepare(spark)
    return fanout.build_dimension(_facts(spark, root), "platform_types")


def build_languages(spark: SparkSession, root: str) -> DataFrame:
    """The languages table built from the topic: distinct (language, millisecond)."""
    prepare(spark)
    return fanout.build_dimension(_facts(spark, root), "languages")


def reject_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per store table, the messages it cannot store (NULL or empty key).

    The rejects, with each message's raw value, are written as a rejects
    output under ``target`` (a new run folder by default); the returned rows
    are ``seq`` and ``table_name`` read back from it.
    """
    prepare(spark)
    target = target or run_folder(spark, "reject_messages")
    facts = _facts(spark, root, keep=["value"]).filter(F.size("rejected_by") > 0)
    rejects = facts.select(
        "seq",
        F.explode("rejected_by").alias("table_name"),
        F.col("value").cast("string").alias("value"),
        F.lit(0).cast("long").alias("batch_id"),
    )
    versioned.publish(rejects, target, "rejects")
    return versioned.read_current(spark, target, "rejects", schemas.REJECT).select("seq", "table_name")


def hourly_reject_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of publishing and store table: messages, those the table rejects,
    and their share, to catch a client or producer that sends broken records."""
    prepare(spark)
    rejected = [F.count_if(F.array_contains("rejected_by", table)).alias(table) for table in schemas.STORE_TABLES]
    hours = (
        _facts(spark, root, keep=["published_at"])
        .groupBy(floor_to_interval("published_at", 3600).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), *rejected)
    )
    rates = hours.unpivot(["hour", "messages"], list(schemas.STORE_TABLES), "table_name", "rejected")
    return rates.select("hour", "table_name", "messages", "rejected", (F.col("rejected") / F.col("messages")).alias("reject_rate"))


def type_counts_uncollapsed(spark: SparkSession, root: str) -> DataFrame:
    """All-time label count per type over every message, without the store's merge."""
    prepare(spark)
    rows = classify.tweet_types(decoded_messages(spark, root)).filter(F.col("created").isNotNull())
    return rows.groupBy("type").agg(
        to_store_precision(F.max("created")).alias("timestamp"),
        F.count(F.lit(1)).alias("count"),
    )


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages more than the 10-second watermark delay behind the newest earlier one."""
    prepare(spark)
    return feed_health.late_messages(decoded_messages(spark, root))


def redelivered_posts(spark: SparkSession, root: str) -> DataFrame:
    """Tweet ids delivered more than once on the topic."""
    prepare(spark)
    return feed_health.redelivered_posts(decoded_messages(spark, root))


def approx_distinct_posts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posts per minute of ingest time."""
    prepare(spark)
    return feed_health.approx_distinct_per_minute(decoded_messages(spark, root))


def recent_type_counts_strict(decoded: DataFrame, as_of=REPLAY_AS_OF) -> DataFrame:
    """Per type under the strict rule, collapsed to (type, millisecond), in the
    minute up to ``as_of``: latest time and rows."""
    rows = classify.tweet_types(decoded, strict=True).filter(F.col("created").isNotNull())
    stored = rows.select("type", to_store_precision("created").alias("created")).distinct()
    return metrics.recent_counts_by(stored, "type", as_of)


def shared_facts(facts: DataFrame) -> DataFrame:
    """Write parsed facts once to the checkpoint folder and read them back.

    Used where a lazily returned result has several branches over one parse;
    callers narrow the facts to the columns the branches need first.
    """
    checkpoint_root(facts.sparkSession)
    return facts.checkpoint(eager=True)


def dashboard_from_topic(spark: SparkSession, root: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """The four dashboard results at ``as_of``, built straight from the topic log
    through the store tables it would build (posts last by ``seq``)."""
    prepare(spark)
    narrow = _facts(spark, root).select("seq", "tweet_id", "created", "language", "labels", "platform")
    facts = shared_facts(narrow)
    post_writes = facts.filter(F.col("tweet_id").isNotNull()).select(
        "tweet_id", to_store_precision("created").alias("created"), "seq"
    )
    posts = latest_by_key(post_writes, ["tweet_id"], ["seq"], ["created"])
    types = fanout.build_dimension(facts, "tweet_types")
    platforms = fanout.build_dimension(facts, "platform_types")
    languages = fanout.build_dimension(facts, "languages")
    return dashboard_rows(
        metrics.recent_counts_by(types, "type", as_of),
        metrics.recent_total(posts, as_of),
        metrics.counts_by(platforms, "platform"),
        metrics.counts_by(languages, "language"),
    )


def rebuild_store(messages: DataFrame, target: str) -> dict[str, str]:
    """Rebuild the four store tables and the rejects from a whole topic log.

    Each table is written as a new version under ``target`` and readers are
    switched to it only after the write completed. The parsed facts are kept
    (memory, then local disk) for the five writes; a lost executor's part is
    parsed again from the log. Returns table -> path.
    """
    facts = fanout.keep_value_of_rejects(fanout.message_facts(decode(messages, keep=["value"]), keep=["value"]))
    facts = facts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = {schemas.POSTS_TABLE: versioned.publish(fanout.build_posts(facts), target, schemas.POSTS_TABLE)}
        for table in schemas.DIMENSIONS:
            paths[table] = versioned.publish(fanout.build_dimension(facts, table), target, table)
        rejects = facts.select(
            "seq",
            F.explode("rejected_by").alias("table_name"),
            F.col("value").cast("string").alias("value"),
            F.lit(0).cast("long").alias("batch_id"),
        )
        paths["rejects"] = versioned.publish(rejects, target, "rejects")
    finally:
        facts.unpersist()
    return paths


def store_summary(spark: SparkSession, target: str) -> DataFrame:
    """Stored and rejected rows per table, as readers of ``target`` see them."""
    rejects = versioned.read_current(spark, target, "rejects", schemas.REJECT)
    rejected = rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_rows"))
    parts = []
    for table in schemas.STORE_TABLES:
        schema = schemas.POST if table == schemas.POSTS_TABLE else schemas.stored_dimension_schema(table)
        stored = versioned.read_current(spark, target, table, schema)
        parts.append(stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(table).alias("table_name"), "stored_rows"))
    stored_all = parts[0]
    for p in parts[1:]:
        stored_all = stored_all.unionByName(p)
    return stored_all.join(rejected, "table_name", "left").select(
        "table_name", "stored_rows", F.coalesce(F.col("rejected_rows"), F.lit(0)).alias("rejected_rows")
    )


def backfill_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the four store tables from the whole topic log in one batch.

    Writes new versions under ``target`` (a new run folder by default),
    switches readers to them and writes the rejects; returns stored and
    rejected row counts per table. Rebuilding again gives the same tables.
    """
    prepare(spark)
    target = target or run_folder(spark, "backfill_store")
    rebuild_store(read_table(spark, root, "feed_messages"), target)
    return store_summary(spark, target)


def exact_distinct_posts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct posts per minute of ingest time, the answer the sketch estimates."""
    prepare(spark)
    return feed_health.exact_distinct_per_minute(decoded_messages(spark, root))


def late_message_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per minute of ingest time: messages a 10-second watermark could drop,
    and how far behind the newest earlier message the worst of them was."""
    prepare(spark)
    late = feed_health.late_messages(decoded_messages(spark, root))
    return late.groupBy(floor_to_interval("created", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max("behind_micros").alias("max_behind_micros"),
    )


def recover_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair messages that lack a usable post id or time, and store them.

    ``target`` is the store that the topic was fanned out to; by default the
    topic is stored in a new run folder first. Returns the repaired messages
    with what was replaced in each.
    """
    prepare(spark)
    messages = read_table(spark, root, "feed_messages")
    if target is None:
        target = run_folder(spark, "recover_rejects")
        store_stream.write_store_batch(messages, 0, target)
    repaired = versioned.publish(repair_messages(messages), target, "repaired")
    repaired = spark.read.parquet(repaired)
    store_stream.write_repaired(repaired, target)
    return repaired.drop("value")
