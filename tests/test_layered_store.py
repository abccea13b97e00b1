"""A store compacted between writes, against the same writes resolved at once."""

import random

import pytest
from compare import spark_rows

from feedstats import schemas
from feedstats.operators.store import collapse_by_key, latest_posts
from feedstats.sources.tables import read_table
from feedstats.streaming import layered_store


def post(tweet_id, batch_id, seq, language):
    return tuple({"tweet_id": tweet_id, "batch_id": batch_id, "seq": seq, "language": language}.get(c) for c in schemas.POST_WRITE.names)


def add(spark, store, number, *rows, stream="s"):
    layered_store.add_batch(spark.createDataFrame(rows, schemas.POST_WRITE), store, "posts", stream, number)


def languages(spark, store):
    return {r.tweet_id: r.language for r in layered_store.read_store_table(spark, store, "posts").collect()}


def test_late_and_repeated_writes(spark, scratch):
    assert languages(spark, scratch) == {}
    add(spark, scratch, 0, post(1, 5, 50, "de"), post(2, 5, 51, "en"), post(None, 5, 52, "fr"))
    layered_store.compact(spark, scratch)
    add(spark, scratch, 0, post(1, 5, 50, "de"), post(2, 5, 51, "en"))  # the same micro-batch again
    assert not layered_store._later_batches(spark, scratch, "posts", layered_store._read_manifest(spark, scratch))
    add(spark, scratch, 1, post(1, 4, 40, "es"), post(2, 6, 1, None), post(3, 4, 41, "it"))
    for _ in range(2):
        assert languages(spark, scratch) == {1: "de", 2: None, 3: "it"}
        layered_store.compact(spark, scratch)
    add(spark, scratch, 0, post(1, 7, 1, "pt"), stream="other")
    assert languages(spark, scratch) == {1: "pt", 2: None, 3: "it"}


def test_writes_during_an_interrupted_compaction(spark, scratch, monkeypatch):
    add(spark, scratch, 0, post(1, 0, 0, "de"))
    layered_store.compact(spark, scratch)
    add(spark, scratch, 1, post(2, 1, 1, "en"))

    def write_then(action):
        def switch(*args):
            add(spark, scratch, 2, post(3, 2, 2, "fr"))
            action(*args)
        return switch

    def stop(*args):
        raise KeyboardInterrupt

    switch = layered_store.versioned.switch
    monkeypatch.setattr(layered_store.versioned, "switch", write_then(stop))
    with pytest.raises(KeyboardInterrupt):
        layered_store.compact(spark, scratch)
    assert languages(spark, scratch) == {1: "de", 2: "en", 3: "fr"}
    monkeypatch.setattr(layered_store.versioned, "switch", write_then(switch))
    layered_store.compact(spark, scratch)
    assert languages(spark, scratch) == {1: "de", 2: "en", 3: "fr"}


def test_any_order_of_batches_and_compactions(spark, odd, scratch):
    rng = random.Random(3)
    tables = {"posts": "post_writes", **schemas.MARK_TABLES}
    for table, source in tables.items():
        rows = read_table(spark, odd, source)
        for number, part in enumerate(rng.sample(range(4), 4)):
            layered_store.add_batch(rows.where(f"pmod(batch_id, 4) = {part}"), scratch, table, "s", number)
            if rng.random() < 0.4:
                layered_store.compact(spark, scratch)
    for table, source in tables.items():
        rows = read_table(spark, odd, source)
        want = latest_posts(rows) if table == "posts" else collapse_by_key(rows, schemas.DIMENSIONS[table])
        assert spark_rows(layered_store.read_store_table(spark, scratch, table)) == spark_rows(want)


def test_runs_are_merged_by_size(spark, scratch):
    sizes = []
    for number in range(6):
        add(spark, scratch, number, *(post(1000 * number + i, number, i, "en") for i in range(60 if number == 0 else 2)))
        layered_store.compact(spark, scratch)
        sizes.append([rows for _, rows in layered_store._read_manifest(spark, scratch)["runs"]["posts"]])
    assert sizes == [[60], [60, 2], [60, 4], [60, 6], [60, 8], [60, 10]]
    assert len(languages(spark, scratch)) == 70
