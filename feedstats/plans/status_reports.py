"""Reports and backfills over the raw status feed (``raw_statuses``) and the
tracked term list (``tracked_terms``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.functions.codec import decode_fields
from feedstats.functions.timecols import floor_to_interval, to_store_precision
from feedstats.operators import classify, feed_health, influence, keywords, language_id, metrics
from feedstats.operators.decode import rename_columns
from feedstats.operators.flatten import batch_start, flatten_statuses as flatten, to_messages
from feedstats.operators.ordered import row_number_within
from feedstats.plans.store_reports import REPLAY_AS_OF
from feedstats.session import prepare, run_folder
from feedstats.sources import topic
from feedstats.sources.tables import read_table


def statuses(spark: SparkSession, root: str) -> DataFrame:
    """The raw status table under ``root``."""
    return read_table(spark, root, "raw_statuses")


def terms(spark: SparkSession, root: str) -> DataFrame:
    """The tracked term list under ``root``."""
    return read_table(spark, root, "tracked_terms")


def flatten_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Every raw status as the flat ten-field record, stamped with its arrival time."""
    prepare(spark)
    return flatten(statuses(spark, root))


def track_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Statuses whose text mentions an active tracked term, with the matching term ids."""
    prepare(spark)
    matched = keywords.track_keywords(statuses(spark, root).select("seq", "id", "text"), terms(spark, root))
    return matched.select("seq", "id", "term_ids")


def term_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matching statuses per active term and minute of arrival."""
    prepare(spark)
    matched = keywords.track_keywords(statuses(spark, root).select("seq", "text", "received_at"), terms(spark, root))
    return (
        matched.select(F.explode("term_ids").alias("term_id"), floor_to_interval("received_at", 60).alias("minute"))
        .groupBy("term_id", "minute")
        .agg(F.count(F.lit(1)).alias("statuses"))
    )


def tracked_records(spark: SparkSession, root: str) -> DataFrame:
    """Flat records of the statuses that match an active term."""
    matched = keywords.track_keywords(statuses(spark, root), terms(spark, root))
    return flatten(matched)


def decode_published(messages: DataFrame) -> DataFrame:
    """Published messages with their value decoded into the flat record names."""
    parsed = decode_fields(messages, ["seq", "key", "value"])
    return rename_columns(parsed, schemas.WIRE_TO_RECORD).select("seq", "key", "value", *schemas.RECORD_COLUMNS)


def backfill_statuses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Batch ingest of the whole status table: filter by tracked terms, flatten,
    encode and publish to a topic folder, replacing its previous content.

    Returns the published messages read back, with their values decoded.
    """
    prepare(spark)
    target = target or run_folder(spark, "backfill_statuses")
    topic.publish_all(to_messages(tracked_records(spark, root)), target)
    return decode_published(topic.read_published(spark, target))


def recent_type_counts_from_statuses(spark: SparkSession, root: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """End to end from raw statuses: tracked, flattened, typed, collapsed to
    (type, millisecond), counted per type over the minute up to ``as_of``."""
    prepare(spark)
    typed = classify.tweet_types(tracked_records(spark, root), keep=[], retweet_col="is_retweet")
    stored = typed.filter(F.col("created").isNotNull()).select(
        "type", to_store_precision("created").alias("created")
    ).distinct()
    return metrics.recent_counts_by(stored, "type", as_of).select("type", "timestamp", "count")


def batch_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Each status numbered from 0 in arrival order within its 10-second batch."""
    prepare(spark)
    rows = statuses(spark, root).select("seq", F.unix_micros(batch_start("received_at", 10)).alias("_batch"))
    ranked = row_number_within(rows, "_batch", "seq", out="row_index")
    return ranked.select("seq", F.timestamp_micros("_batch").alias("batch_start"), "row_index")


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival: rows and estimated median, 90th and 99th percentile lag."""
    prepare(spark)
    return feed_health.ingest_lag_quantiles(statuses(spark, root))


def approx_distinct_users_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per source language code."""
    prepare(spark)
    return feed_health.approx_distinct_users_per_language(statuses(spark, root))


def guess_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language codes for held-out and undetermined statuses."""
    prepare(spark)
    return language_id.guess_language(statuses(spark, root))


def term_share(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival and active term: matching statuses and the term's
    share of all matching statuses that hour, in percent to one decimal.

    A status matching two terms counts for both, so shares of an hour can sum
    to more than 100.
    """
    prepare(spark)
    matched = keywords.track_keywords(statuses(spark, root).select("seq", "text", "received_at"), terms(spark, root))
    hourly = matched.select("seq", F.explode("term_ids").alias("term_id"), floor_to_interval("received_at", 3600).alias("hour"))
    per_term = hourly.groupBy("hour", "term_id").agg(F.count(F.lit(1)).alias("statuses"))
    per_hour = matched.groupBy(floor_to_interval("received_at", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("_matched"))
    tenths = F.expr("(statuses * 2000 + _matched) div (_matched * 2)")
    return per_term.join(per_hour, "hour").select(
        "hour", "term_id", "statuses", (tenths.cast("double") / F.lit(10.0)).alias("pct")
    )


def influential_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts scored by the replies they attract; a reply weighs more from an account that attracts replies itself."""
    prepare(spark)
    return influence.influence(*influence.reply_links(statuses(spark, root)))
