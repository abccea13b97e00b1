"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedstats.session import run_folder


class RunTables:
    """Tables of one run, each written once and read back.

    Later steps read what was written, so a lost executor costs only the tasks
    it was running, and every reader sees the same rows.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``benchmark``, ``labels``, ``conversations``) under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored_place() -> Column:
    """Where a row lies in the Parquet files that a table was read from.

    Spark numbers the files of a table as it writes them, so rows that were
    written in order of some value come back in that order.
    """
    return F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
