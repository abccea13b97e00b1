"""From nested statuses to the flat ten-field record and its topic message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.functions.codec import encode_record
from feedstats.functions.text import country_or_none
from feedstats.functions.timecols import floor_to_interval


def stamp_ingest_time(df: DataFrame, time_col: str | None = "received_at") -> DataFrame:
    """Set ``created`` to the arrival time.

    With ``time_col`` the status's own arrival time is used. Without one,
    ``created`` is the current time, which Spark evaluates once per query or
    micro-batch: every row of a batch then shares one instant.
    """
    when = F.col(time_col) if time_col else F.current_timestamp()
    return df.withColumn("created", when)


def flatten_statuses(statuses: DataFrame, time_col: str | None = "received_at", keep: list[str] | None = None) -> DataFrame:
    """One flat record per status: ``seq`` (and ``keep``) plus the ten fields.

    Missing reply and quote ids become -1; a missing place, or a place without
    a code, becomes country 'none'. Texts and names are kept exactly.
    """
    keep = [c for c in (keep or []) if c != "seq"]
    stamped = stamp_ingest_time(statuses, time_col)
    return stamped.select(
        "seq",
        *keep,
        F.col("id").alias("tweet_id"),
        F.col("user.name").alias("user"),
        F.col("is_retweet"),
        F.coalesce(F.col("in_reply_to_user_id"), F.lit(schemas.NO_ID).cast("long")).alias("reply_user_id"),
        F.coalesce(F.col("quoted_status_id"), F.lit(schemas.NO_ID).cast("long")).alias("quoted_status_id"),
        country_or_none("place").alias("country_code"),
        F.col("source"),
        F.col("text"),
        F.col("lang").alias("language"),
        F.col("created"),
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Topic messages for flat records: ``seq``, ``key`` (the tweet id in
    decimal) and ``value`` (compact JSON), beside the record columns."""
    return records.select(
        "seq",
        F.col("tweet_id").cast("string").alias("key"),
        encode_record(records).alias("value"),
        *schemas.RECORD_COLUMNS,
    )


def batch_start(time_col: str = "received_at", seconds: int = 10):
    """Start of the epoch-aligned arrival batch of ``seconds`` holding a row."""
    return floor_to_interval(time_col, seconds)


def spread_batch(df: DataFrame, n: int = 2) -> DataFrame:
    """Spread a batch over ``n`` partitions before publishing."""
    return df.repartition(n)
