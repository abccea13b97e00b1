"""Small file-system helpers over the Hadoop FileSystem the session uses.

They work for any scheme the cluster is configured for (local, HDFS, object
stores), so jobs never assume a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing file."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole content of a small text file, or None when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all.

    The content is written under a hidden sibling name and then renamed to
    ``path``, which must not exist yet. Nothing is overwritten or removed.
    """
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    parent = hpath.getParent()
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f".{hpath.getName()}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not publish {path}")


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the entries of ``folder`` that start with ``prefix``."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.getPath().getName().startswith(prefix))
