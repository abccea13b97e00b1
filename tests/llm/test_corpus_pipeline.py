"""The pipeline's stages, one after the other, on documents with odd rows among them."""

import corpus_pipeline
from feedstats.llm.mixing import mix, plan_mix
from feedstats.llm.storage import RunTables


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    good = lambda seed: " ".join(f"{chr(97 + (seed * i) % 26)}{chr(97 + i % 7)}{'ing' if i % 3 else 'er'}" for i in range(1, 60)) + "."
    rows = [(1000 + i, good(i), "en", "made up", 5, "x") for i in range(1, 6)]
    rows += [(2000, rows[0][1], None, None, None, None), (2001, None, "en", "s", 0, "x"), (2002, "", None, "s", 0, None), (2003, "short", "en", None, 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "node"]
        docs = RunTables(spark, "test").keep(docs, "stage")
        assert {r.doc_id for r in docs.collect()} >= {1001, 1002, 1003, 1004, 1005}
    assert {r.doc_id for r in docs.collect()} == {1001, 1002, 1003, 1004, 1005}
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()} == {1001, 1002, 1003, 1004, 1005}


def test_tokens_lie_in_the_order_of_the_mix(spark, sf001):
    rows = [(i, f"word{i} " * (1 + i % 5), "big" if i % 10 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    order = [r.doc_id for r in mix(docs, plan_mix(spark, docs)).orderBy("reading.place").collect()]
    mixed = RunTables(spark, "test").keep(corpus_pipeline.mix_sources(spark, docs, sf001), "mixed")
    stored = corpus_pipeline.write_tokens(spark, mixed, sf001).orderBy("start").collect()
    assert [r.doc_id for r in stored] == order != sorted(order) and len(order) > 400
