"""The quality classifier on held-out labels and odd rows."""

from feedstats.llm.quality_classifier import choose_labels, classify_document_table, classify_documents
from feedstats.llm.storage import read_corpus_table


def test_held_out_accuracy(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = classify_document_table(spark, root).join(read_corpus_table(spark, root, "labels"), "doc_id").where("held_out").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert sum(right[0]) / len(right[0]) > 0.85 and sum(right[1]) / len(right[1]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "x y " * 50_000), (4, "b"), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (4, 1), (9, 1)], "doc_id long, quality int")
    assert classify_documents(spark, docs, labels).count() == 6
    assert {r.score for r in classify_documents(spark, docs, labels.limit(0)).collect()} == {0.5}
    assert classify_documents(spark, docs.limit(0), labels).count() == 0


def test_labels_are_chosen_evenly_up_to_the_limit(spark):
    labels = spark.range(10_000).selectExpr("id as doc_id", "cast(id % 2 as int) as label")
    chosen = choose_labels(labels, 3000).toPandas()
    assert len(chosen) == chosen.doc_id.nunique() == 3000
    assert 0.45 < chosen.label.mean() < 0.55 and 4500 < chosen.doc_id.mean() < 5500
    assert choose_labels(labels, 20_000).count() == 10_000
