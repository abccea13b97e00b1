"""Rendezvous shards: balance, stability and slots."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from feedstats.llm.sharding import shard_document_table, shard_documents, shard_of
from feedstats.llm.storage import read_corpus_table


def test_documents(spark, sf01):
    rows = shard_document_table(spark, sf01).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in read_corpus_table(spark, sf01, "documents").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 30 < len(slots) < 100


def test_weights_set_the_shares(spark):
    counts = Counter(r[0] for r in spark.range(30_000).select(shard_of(F.col("id"), [1, 2, 3])).collect())
    assert all(abs(counts[i] / 30_000 - w / 6) < 0.02 for i, w in enumerate([1, 2, 3]))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (1, "é", 5), (None, "x", 5)], "doc_id long, text string, shard int")
    rows = shard_documents(docs).collect()
    assert sorted(r.size for r in rows) == [1, 1, 2, 3] and len({(r.shard, r.slot) for r in rows}) == 4
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    assert shard_documents(docs.limit(0)).count() == 0
