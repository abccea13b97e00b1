"""Read the feed's tables, in batch or as streams.

A table lives under a root folder either as one Parquet file
(``<root>/<name>.parquet``) or as a folder of Parquet files
(``<root>/<name>.parquet/``, as Spark writes it, or ``<root>/<name>/``,
possibly split into ``batch_id=N`` parts). Reads always
use the declared schema, so nothing is inferred and a stream can start before
any file exists.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from feedstats import schemas
from feedstats.sources import fs


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet``, a file or a folder, under ``root``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def _schema(name: str, schema):
    if schema is not None:
        return schema
    return schemas.SCHEMAS[name]


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Batch read of table ``name`` under ``root``; a missing table is an error."""
    schema = _schema(name, schema)
    single = table_path(root, name)
    if fs.exists(spark, single):
        return spark.read.schema(schema).parquet(single)
    folder = posixpath.join(root.rstrip("/"), name)
    if fs.exists(spark, folder):
        return spark.read.schema(schema).parquet(folder)
    raise FileNotFoundError(f"no table {name}: neither {single} nor {folder} exists")


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` under ``root`` as an unbounded stream of new files.

    A single-file table is streamed by watching its folder for files of that
    name; a folder table is streamed as a whole.
    """
    schema = _schema(name, schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = table_path(root, name)
    if fs.is_file(spark, single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(single if fs.exists(spark, single) else posixpath.join(root.rstrip("/"), name))


def read_statuses(spark: SparkSession, root: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw status feed with its declared nested schema, in batch or as a stream."""
    if streaming:
        return stream_table(spark, root, "raw_statuses", max_files_per_trigger=max_files_per_trigger)
    return read_table(spark, root, "raw_statuses")
