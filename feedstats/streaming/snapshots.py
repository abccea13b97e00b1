"""Result snapshots written by streaming queries, one per micro-batch.

A query whose result is small and fully re-emitted (complete mode) writes
each micro-batch's result tagged with its batch id. Readers take the
newest batch. A batch replayed after a failure writes the same rows again,
which readers collapse, so nothing is ever overwritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats.sources import fs

EPOCH = "epoch"


def append_snapshot(result: DataFrame, folder: str, epoch: int) -> None:
    """Append ``result`` as the snapshot of micro-batch ``epoch``."""
    result.withColumn(EPOCH, F.lit(int(epoch)).cast("long")).write.mode("append").partitionBy(EPOCH).parquet(folder)


def read_latest(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of the newest snapshot (older than ``before`` when given)."""
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    rows = spark.read.schema(full).parquet(folder)
    if before is not None:
        rows = rows.filter(F.col(EPOCH) < F.lit(int(before)))
    newest = rows.agg(F.max(EPOCH).alias("_newest"))
    return rows.join(newest, rows[EPOCH] == newest["_newest"]).select(*schema.fieldNames()).distinct()

