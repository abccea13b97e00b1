"""Store tables that are compacted while streams keep writing to them.

A table has two layers. Each micro-batch adds a *batch*, a folder of its own
that counts from the moment its name is in the table's log. ``compact`` merges
batches into *runs*, which hold one row per key. The store's manifest names the
runs and, for each stream, the last micro-batch that they hold; readers combine
the runs with the batches after that one and need nothing older.

* A manifest covers all tables and is replaced as a whole, so readers see the
  old or the new version. A compaction that stops half-way has replaced nothing.
* A stream finishes its micro-batches in order, so one number tells which of
  them are merged. Batches added during a compaction come after it and stay.
* A micro-batch that is repeated after a failure has the number of its first
  attempt and counts once.
* Runs keep the order of the writes, so an older write of a post that arrives
  late loses to a newer one, wherever the two are.
* A run is merged again only when the new rows are at least a quarter of its own.
  Run sizes thus grow by factors: a table has few runs, and a compaction seldom
  rewrites the large ones.

Merged batches and replaced runs stay in place for a retention job to expire.
Run one compaction of a store at a time; a second one at the same time does
its work in vain but loses nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedstats import schemas
from feedstats.functions.timecols import to_store_precision
from feedstats.operators import fanout
from feedstats.operators.decode import decode_messages
from feedstats.operators.store import collapse_by_key, latest_by_key
from feedstats.sources import fs, versioned
from feedstats.streaming.runner import with_trigger

MANIFEST = "manifest"
GROWTH = 4


def _schema(table: str) -> T.StructType:
    return schemas.POST_WRITE if table == schemas.POSTS_TABLE else schemas.stored_dimension_schema(table)


def _resolve(rows: DataFrame, table: str) -> DataFrame:
    """One row per key: a post's last write, and each dimension row once."""
    if table != schemas.POSTS_TABLE:
        return collapse_by_key(rows, schemas.DIMENSIONS[table])
    order = ["batch_id", "seq"]
    columns = [c for c in _schema(table).names if c != "tweet_id"]
    return latest_by_key(rows, ["tweet_id"], order, columns).withColumn("created", to_store_precision("created")).select(_schema(table).names)


def _read_manifest(spark: SparkSession, store: str) -> dict:
    """``runs``: per table, ``[path, rows]`` from the oldest to the newest; ``merged``: per table and stream, its last merged micro-batch."""
    text = versioned.current_path(spark, store, MANIFEST)
    return json.loads(text) if text else {"runs": {}, "merged": {}}


def _later_batches(spark: SparkSession, store: str, table: str, manifest: dict) -> dict[tuple[str, int], str]:
    """Paths of the batches that no run holds, by stream and number."""
    merged = manifest["merged"].get(table, {})
    found: dict[tuple[str, int], str] = {}
    for name in fs.list_names(spark, f"{store}/{table}/log", ""):
        if name.startswith("."):
            continue
        stream, number, _ = name.split("_")
        if int(number) > merged.get(stream, -1):
            found.setdefault((stream, int(number)), f"{store}/{table}/batches/{name}")
    return found


def add_batch(rows: DataFrame, store: str, table: str, stream: str, number: int) -> None:
    """Add micro-batch ``number`` of ``stream`` to a table.

    ``rows`` has the table's columns, for posts also ``batch_id`` and ``seq``,
    which order a post's writes. Rows without a key are left out.
    """
    name = f"{stream}_{number:012d}_{uuid.uuid4().hex}"
    _resolve(rows, table).write.parquet(f"{store}/{table}/batches/{name}")
    fs.write_new_text(rows.sparkSession, f"{store}/{table}/log/{name}", "")


def _stream_id(batch: DataFrame) -> str:
    """The id that a query keeps in its checkpoint, also over restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def start_writes(writes: DataFrame, store: str, table: str, checkpoint: str, trigger_seconds: int | None = 10) -> StreamingQuery:
    """Add a stream of a table's writes to the store."""
    add = lambda batch, number: add_batch(batch, store, table, _stream_id(batch), number)
    return with_trigger(writes.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger_seconds).start()


def start_fanout(messages: DataFrame, store: str, checkpoint: str, trigger_seconds: int | None = 10) -> StreamingQuery:
    """Add a topic stream's messages to all four tables; ``seq`` orders a post's writes."""

    def add(batch: DataFrame, number: int) -> None:
        facts = fanout.message_facts(decode_messages(batch)).persist()
        try:
            add_batch(fanout.post_rows(facts).withColumn("batch_id", F.lit(0).cast("long")), store, schemas.POSTS_TABLE, _stream_id(batch), number)
            for table in schemas.DIMENSIONS:
                add_batch(fanout.build_dimension(facts, table), store, table, _stream_id(batch), number)
        finally:
            facts.unpersist()

    return with_trigger(messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger_seconds).start()


def read_store_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table as it stands: one row per key."""
    manifest = _read_manifest(spark, store)
    paths = [path for path, _ in manifest["runs"].get(table, [])] + list(_later_batches(spark, store, table, manifest).values())
    rows = spark.read.schema(_schema(table)).parquet(*paths) if paths else spark.createDataFrame([], _schema(table))
    return _resolve(rows, table).drop("batch_id", "seq")


def compact(spark: SparkSession, store: str) -> None:
    """Merge the batches that every table has now into runs, then point readers at them."""
    manifest = _read_manifest(spark, store)
    for table in schemas.STORE_TABLES:
        batches = _later_batches(spark, store, table, manifest)
        if not batches:
            continue
        read = lambda paths: spark.read.schema(_schema(table)).parquet(*paths)
        runs, paths = manifest["runs"].setdefault(table, []), list(batches.values())
        rows = read(paths).count()
        while runs and runs[-1][1] <= GROWTH * rows:
            path, held = runs.pop()
            paths.append(path)
            rows += held
        run = f"{store}/{table}/runs/{uuid.uuid4().hex}"
        _resolve(read(paths), table).write.parquet(run)
        runs.append([run, read([run]).count()])
        merged = manifest["merged"].setdefault(table, {})
        for stream, number in batches:
            merged[stream] = max(number, merged.get(stream, -1))
    versioned.switch(spark, store, MANIFEST, json.dumps(manifest))
