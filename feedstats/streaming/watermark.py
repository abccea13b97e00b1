"""Type rows counted per exact time under an event-time watermark.

Rows are grouped by their exact ``created`` and ``type`` and each group is
emitted once, when the watermark (the newest ``created`` seen minus the
delay) has passed it; rows arriving after their group's time fell behind the
watermark are dropped. This trades completeness for bounded state, unlike
the live dashboard queries, which never drop a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstats.streaming.runner import with_trigger

WATERMARK_DELAY = "10 seconds"


def watermarked_type_counts(type_rows: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``created``, ``type``, ``count`` per exact time and type, final groups only."""
    timed = type_rows.filter(F.col("created").isNotNull())
    return timed.withWatermark("created", delay).groupBy("created", "type").agg(F.count(F.lit(1)).alias("count"))


def start_watermarked_type_counts(
    type_rows: DataFrame, folder: str, checkpoint: str, delay: str = WATERMARK_DELAY, trigger_seconds: int | None = 0
) -> StreamingQuery:
    """Append each final group to a Parquet folder (exactly once, file sink)."""
    writer = (
        watermarked_type_counts(type_rows, delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    if trigger_seconds != 0:
        writer = with_trigger(writer, trigger_seconds)
    return writer.start()
