"""Reports over the store's tables: the post table and the three dimension
tables, read from their per-micro-batch write files under a root folder.

Every function takes the session and the root folder holding the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.functions.timecols import floor_to_interval, lookback_start, to_instant, to_store_precision
from feedstats.functions.text import extract_platform
from feedstats.operators import classify, metrics, store, trends
from feedstats.operators.components import connected_components
from feedstats.session import prepare, run_folder
from feedstats.sources import versioned
from feedstats.sources.tables import read_table

# The instant the dashboard reports replay unless told otherwise: the middle
# of the six-hour window the sample feed covers (UTC).
REPLAY_AS_OF = "2024-05-06T03:00:00"


def stored_dimension(spark: SparkSession, root: str, table: str, collapse: bool = True, as_of=None) -> DataFrame:
    """Resolve a dimension table's write files to its stored rows.

    ``collapse=False`` keeps every storable write (one per post and label)
    instead of one row per ``(value, millisecond)``, to count posts rather
    than milliseconds. ``as_of`` limits the read to what the minute up to then
    needs; the bound is on the times as written, so files can be skipped by it.
    """
    dim = schemas.DIMENSIONS[table]
    marks = read_table(spark, root, schemas.MARK_TABLES[table])
    if as_of is not None:
        end = to_instant(as_of) + F.expr("INTERVAL 1 MILLISECOND")
        marks = marks.where((F.col("created") >= lookback_start(as_of)) & (F.col("created") < end))
    if collapse:
        return store.collapse_by_key(marks, dim)
    return marks.filter(store.storable(dim)).select(dim, to_store_precision("created").alias("created"))


def stored_posts(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Resolve the post writes under ``root`` to the post table (last write per tweet id)."""
    return store.latest_posts(read_table(spark, root, "post_writes"), columns=columns)


def collapse_tweet_types(spark: SparkSession, root: str) -> DataFrame:
    """The tweet_types table: one row per distinct (type, millisecond)."""
    prepare(spark)
    return stored_dimension(spark, root, "tweet_types").select("type", "created")


def collapse_platform_types(spark: SparkSession, root: str) -> DataFrame:
    """The platform_types table: one row per distinct (platform, millisecond)."""
    prepare(spark)
    return stored_dimension(spark, root, "platform_types").select("platform", "created")


def collapse_languages(spark: SparkSession, root: str) -> DataFrame:
    """The languages table: one row per distinct (language, millisecond)."""
    prepare(spark)
    return stored_dimension(spark, root, "languages").select("language", "created")


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The post table as it stands: last write per tweet id."""
    prepare(spark)
    return stored_posts(spark, root)


def recent_type_counts(spark: SparkSession, root: str, as_of=REPLAY_AS_OF, collapse: bool = True) -> DataFrame:
    """Stored type rows per type in the minute up to ``as_of``, with the latest time."""
    prepare(spark)
    types = stored_dimension(spark, root, "tweet_types", collapse, as_of)
    return metrics.recent_counts_by(types, "type", as_of).select("type", "timestamp", "count")


def recent_post_count(spark: SparkSession, root: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Stored posts whose ingest time lies in the minute up to ``as_of`` (one row)."""
    prepare(spark)
    return metrics.recent_total(stored_posts(spark, root, ["created"]), as_of)


def platform_counts(spark: SparkSession, root: str, collapse: bool = True) -> DataFrame:
    """All-time stored rows and latest time per platform."""
    prepare(spark)
    return metrics.counts_by(stored_dimension(spark, root, "platform_types", collapse), "platform")


def language_counts(spark: SparkSession, root: str, collapse: bool = True) -> DataFrame:
    """All-time stored rows and latest time per language."""
    prepare(spark)
    return metrics.counts_by(stored_dimension(spark, root, "languages", collapse), "language")


def platform_share(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's share of all stored platform rows, to one decimal."""
    return metrics.shares(platform_counts(spark, root), "platform").select("platform", "count", "pct")


def language_share(spark: SparkSession, root: str) -> DataFrame:
    """Each language's share of all stored language rows, to one decimal."""
    return metrics.shares(language_counts(spark, root), "language").select("language", "count", "pct")


def type_series(spark: SparkSession, root: str, collapse: bool = True) -> DataFrame:
    """Per-minute stacked counts of the four post types."""
    prepare(spark)
    return metrics.type_series(stored_dimension(spark, root, "tweet_types", collapse))


def post_count_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute count of stored posts by ingest time, empty minutes as 0."""
    prepare(spark)
    return metrics.fill_minutes(metrics.minute_counts(stored_posts(spark, root, ["created"])))


def dashboard_rows(types: DataFrame, total: DataFrame, platforms: DataFrame, languages: DataFrame) -> DataFrame:
    """The four charts as one table of ``chart, label, ts, count, pct``.

    ``types`` and ``total`` are last-minute counts; ``platforms`` and
    ``languages`` are all-time counts, whose shares are added here.
    """
    null_pct = F.lit(None).cast("double")
    parts = [
        types.select(F.lit("types").alias("chart"), F.col("type").alias("label"), F.col("timestamp").alias("ts"), "count", null_pct.alias("pct")),
        total.select(F.lit("tweet_count").alias("chart"), F.lit(None).cast("string").alias("label"), F.col("timestamp").alias("ts"), "count", null_pct.alias("pct")),
    ]
    for chart, dim, counts in (("platform", "platform", platforms), ("language", "language", languages)):
        shared = metrics.shares(counts, dim)
        parts.append(shared.select(F.lit(chart).alias("chart"), F.col(dim).alias("label"), F.col("timestamp").alias("ts"), "count", "pct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_dashboard(spark: SparkSession, root: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """The four dashboard results at ``as_of`` from the stored tables.

    Last-minute type counts and post count, and all-time platform and
    language counts with their shares.
    """
    prepare(spark)
    types = metrics.recent_counts_by(stored_dimension(spark, root, "tweet_types", as_of=as_of), "type", as_of)
    total = metrics.recent_total(stored_posts(spark, root, ["created"]), as_of)
    platforms = metrics.counts_by(stored_dimension(spark, root, "platform_types"), "platform")
    languages = metrics.counts_by(stored_dimension(spark, root, "languages"), "language")
    return dashboard_rows(types, total, platforms, languages)


def compact_post_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compact the post writes into one current row per tweet id.

    The result is written as a new version of the ``posts`` table under
    ``target`` (by default a new run folder), never over the files being
    read, and readers are switched to it. Returns the compacted table as read
    back from its new location.
    """
    prepare(spark)
    target = target or run_folder(spark, "compact_post_store")
    compacted = stored_posts(spark, root)
    versioned.publish(compacted, target, schemas.POSTS_TABLE)
    return versioned.read_current(spark, target, schemas.POSTS_TABLE, schemas.POST)


def dashboard_payload(spark: SparkSession, root: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """The dashboard at ``as_of`` as the chart clients receive it: each count
    also as text (``count_text``)."""
    return metrics.count_as_text(refresh_dashboard(spark, root, as_of))


def _join_hours(written: DataFrame, held: DataFrame) -> DataFrame:
    """Full join of two per-hour tables; the NULL hour matches itself."""
    h = held.withColumnRenamed("hour", "_held_hour")
    joined = written.join(h, written["hour"].eqNullSafe(h["_held_hour"]), "full")
    return joined.select(
        F.coalesce("hour", "_held_hour").alias("hour"),
        *[c for c in joined.columns if c not in ("hour", "_held_hour")],
    )


def store_write_health(spark: SparkSession, root: str) -> DataFrame:
    """Per store table and hour of ``created``: rows written, rows rejected and
    rows the table holds after resolution.

    For the dimension tables the held rows are the distinct
    ``(value, millisecond)`` keys; for the post table they are the posts whose
    last write falls in the hour. Rows without a ``created`` fall in a NULL
    hour. Written minus held rows shows how much replays, same-millisecond
    merges and rewrites collapse.
    """
    prepare(spark)
    hour = lambda c: floor_to_interval(c, 3600)
    parts = []
    for table, marks in schemas.MARK_TABLES.items():
        dim = schemas.DIMENSIONS[table]
        rows = read_table(spark, root, marks)
        written = rows.groupBy(hour("created").alias("hour")).agg(
            F.count(F.lit(1)).alias("written_rows"),
            F.count(F.when(~store.storable(dim), F.lit(1))).alias("rejected_rows"),
        )
        held = store.collapse_by_key(rows, dim).groupBy(hour("created").alias("hour")).agg(
            F.count(F.lit(1)).alias("stored_rows")
        )
        parts.append(_join_hours(written, held).withColumn("table_name", F.lit(table)))
    writes = read_table(spark, root, "post_writes")
    written = writes.groupBy(hour("created").alias("hour")).agg(
        F.count(F.lit(1)).alias("written_rows"),
        F.count(F.when(F.col("tweet_id").isNull(), F.lit(1))).alias("rejected_rows"),
    )
    held = store.latest_posts(writes, columns=["created"]).groupBy(hour("created").alias("hour")).agg(F.count(F.lit(1)).alias("stored_rows"))
    parts.append(_join_hours(written, held).withColumn("table_name", F.lit(schemas.POSTS_TABLE)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "hour",
        F.coalesce("written_rows", F.lit(0)).alias("written_rows"),
        F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )


def hourly_post_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts per hour, platform, language and country, in counts that add
    up to all posts, with those that are retweets, replies and quotes."""
    prepare(spark)
    columns = ["created", "source", "language", "country_code", "is_retweeted", "reply_user_id", "quoted_status_id"]
    is_type = classify.type_conditions()
    keys = [floor_to_interval("created", 3600).alias("hour"), extract_platform("source").alias("platform"), "language", "country_code"]
    return stored_posts(spark, root, columns).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(is_type[schemas.RETWEET]).alias("retweets"),
        F.count_if(is_type[schemas.REPLY]).alias("replies"),
        F.count_if(is_type[schemas.QUOTE]).alias("quotes"),
    )


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the ten words whose share of the stored posts rose most over the hour before."""
    prepare(spark)
    return trends.rising_words(stored_posts(spark, root, ["created", "tweet_text"]))


def platform_minute_series(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and platform: stored platform rows, for a per-minute platform
    chart beside the type chart. Minutes and platforms without rows are absent."""
    prepare(spark)
    stored = stored_dimension(spark, root, "platform_types")
    return stored.groupBy(floor_to_interval("created", 60).alias("minute"), "platform").agg(
        F.count(F.lit(1)).alias("count")
    )


def language_minute_series(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and language code: stored language rows, to see which
    languages drive a spike. Minutes and languages without rows are absent."""
    prepare(spark)
    stored = stored_dimension(spark, root, "languages")
    return stored.groupBy(floor_to_interval("created", 60).alias("minute"), "language").agg(
        F.count(F.lit(1)).alias("count")
    )


def quote_threads(spark: SparkSession, root: str) -> DataFrame:
    """Conversations of stored posts joined by quotes, in either direction and over any number of steps.

    Posts that quote the same missing post belong together; a missing post is
    not counted itself. One row for each conversation of two posts or more,
    named for its smallest post id.
    """
    prepare(spark)
    posts = stored_posts(spark, root, ["quoted_status_id", "created"])
    links = posts.where("quoted_status_id <> -1").select(F.col("tweet_id").alias("a"), F.col("quoted_status_id").alias("b"))
    threads = posts.join(connected_components(links), F.col("tweet_id") == F.col("node")).groupBy("root")
    found = threads.agg(F.min("tweet_id").alias("thread_id"), F.count(F.lit(1)).alias("posts"), F.min("created").alias("first_created"), F.max("created").alias("last_created"))
    return found.where("posts >= 2").drop("root")
