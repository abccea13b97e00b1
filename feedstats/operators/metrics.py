"""The dashboard's results: last-minute counts, all-time counts and shares,
and per-minute series.

All of them aggregate already-resolved store rows (see ``store``). Counts of a
dimension table count distinct milliseconds per value, not posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstats import schemas
from feedstats.functions.timecols import floor_to_interval, lookback_start, to_instant

DEFAULT_LOOKBACK_SECONDS = 60
MINUTE = 60


def recent_rows(df: DataFrame, as_of=None, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Rows with ``as_of - lookback <= created <= as_of`` (both ends inclusive)."""
    end = F.current_timestamp() if as_of is None else to_instant(as_of)
    start = lookback_start(as_of, lookback_seconds)
    return df.filter((F.col("created") >= start) & (F.col("created") <= end))


def counts_by(df: DataFrame, dimension: str) -> DataFrame:
    """Per value: ``timestamp`` = latest ``created``, ``count`` = rows."""
    return df.groupBy(dimension).agg(
        F.max("created").alias("timestamp"),
        F.count(F.lit(1)).alias("count"),
    )


def recent_counts_by(df: DataFrame, dimension: str, as_of=None, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Counts per value over the look-back window; values without rows are absent."""
    return counts_by(recent_rows(df, as_of, lookback_seconds), dimension)


def recent_total(df: DataFrame, as_of=None, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Exactly one row: latest ``created`` and row count in the window; (NULL, 0) when empty."""
    return recent_rows(df, as_of, lookback_seconds).agg(
        F.max("created").alias("timestamp"),
        F.count(F.lit(1)).alias("count"),
    )


def shares(counts: DataFrame, dimension: str) -> DataFrame:
    """The counts with each value's percentage of the total, to one decimal.

    Rounded half away from zero on exact integers:
    ``pct = ((2000 * count + total) div (2 * total)) / 10``. ``counts`` holds
    one row per dimension value (platforms, languages), so the total is a
    window over that small table rather than a join.
    """
    total = F.sum("count").over(Window.partitionBy())
    with_total = counts.withColumn("_total", total)
    tenths = F.expr("(`count` * 2000 + _total) div (_total * 2)")
    return with_total.select(*counts.columns, (tenths.cast("double") / F.lit(10.0)).alias("pct"))


def type_series(types: DataFrame) -> DataFrame:
    """Per minute holding stored type rows: one count per type, stacked.

    ``regular``, ``retweet``, ``reply`` and ``quote`` are NULL when the type
    has no row in that minute; ``stack_total`` sums the non-NULL ones.
    """
    minute = floor_to_interval("created", MINUTE).alias("minute")
    cols = {
        "regular": schemas.REGULAR,
        "retweet": schemas.RETWEET,
        "reply": schemas.REPLY,
        "quote": schemas.QUOTE,
    }
    agg = types.groupBy(minute).agg(
        *[F.sum(F.when(F.col("type") == F.lit(label), F.lit(1))).cast("long").alias(name) for name, label in cols.items()]
    )
    total = sum((F.coalesce(F.col(n), F.lit(0)) for n in cols), F.lit(0))
    return agg.select("minute", *cols, total.cast("long").alias("stack_total"))


def minute_counts(df: DataFrame) -> DataFrame:
    """Rows per epoch-aligned minute of ``created`` (NULL times ignored)."""
    return (
        df.filter(F.col("created").isNotNull())
        .groupBy(floor_to_interval("created", MINUTE).alias("minute"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fill_minutes(counts: DataFrame) -> DataFrame:
    """Per-minute counts from the first to the last minute, 0 where empty.

    The minute range comes from a one-row aggregate; its size is the time
    span in minutes, not the number of rows.
    """
    bounds = counts.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    minutes = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute")
    )
    return minutes.join(counts, "minute", "left").select(
        "minute", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def count_as_text(df: DataFrame, column: str = "count") -> DataFrame:
    """The chart payload form: the count also as text, as the charts receive it."""
    return df.withColumn(f"{column}_text", F.col(column).cast("string"))


def recent_type_counts(types: DataFrame, as_of=None, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Stored type rows per type in the look-back window: ``type, timestamp, count``."""
    return recent_counts_by(types, "type", as_of, lookback_seconds).select("type", "timestamp", "count")


def recent_tweet_count(posts: DataFrame, as_of=None, lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS) -> DataFrame:
    """Stored posts in the look-back window: one row ``timestamp, count``."""
    return recent_total(posts, as_of, lookback_seconds)


def platform_counts(platforms: DataFrame) -> DataFrame:
    """All-time rows and latest time per platform."""
    return counts_by(platforms, "platform")


def language_counts(languages: DataFrame) -> DataFrame:
    """All-time rows and latest time per language."""
    return counts_by(languages, "language")


def platform_share(counts: DataFrame) -> DataFrame:
    """Each platform's percentage of all rows, to one decimal."""
    return shares(counts, "platform").select("platform", "count", "pct")


def language_share(counts: DataFrame) -> DataFrame:
    """Each language's percentage of all rows, to one decimal."""
    return shares(counts, "language").select("language", "count", "pct")


def tweet_count_series(posts: DataFrame) -> DataFrame:
    """Per-minute stored posts from the first to the last minute, 0 where empty."""
    return fill_minutes(minute_counts(posts))
