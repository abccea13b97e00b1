"""Deal records to weighted shards by rendezvous hashing.

Every record draws a score for each shard from its key and the shard's number,
and goes to the shard with the greatest score. A shard that is added takes
records only into itself, one that is removed gives up only its own, and a
change of weight moves no more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedstats.llm.storage import read_corpus_table

SHARDS = 16
# Parts of a shard that are numbered side by side.
PARTS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this key; a shard's expected share is its weight's. A null key is a key like others."""
    if not weights or min(weights) <= 0:
        raise ValueError("give at least one shard, and weights above 0")
    draw = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
    scores = [F.struct((F.lit(-float(w)) / F.ln(draw(i))).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``slot``.

    A shard's rows are dealt to ``PARTS`` parts by key; the parts' sizes give
    each its first number, so that no task numbers a whole shard.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(PARTS)))
    sizes = rows.groupBy(shard, "_part").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(shard, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy(shard, "_part").orderBy(key)
    numbered = rows.withColumn("_row", F.row_number().over(within)).join(firsts, [shard, "_part"])
    return numbered.withColumn("slot", (F.col("_first") + F.col("_row") - 1).cast("long")).drop("_part", "_first", "_row")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal ``docs`` to shards of equal weight by ``doc_id``.

    Returns ``doc_id, size`` (bytes of the text and one more) ``, text_crc32,
    law`` (``key``: the id and the number of shards alone decide) ``, shard,
    slot, grown_shard`` (with one shard more). A null text counts as empty;
    rows that repeat a ``doc_id`` go to one shard, in slots of their own. Other
    columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"), shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_document_table(spark: SparkSession, root: str) -> DataFrame:
    """Shards of the table ``documents``."""
    return shard_documents(read_corpus_table(spark, root, "documents"))
