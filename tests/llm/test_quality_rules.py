"""Rule measures against plain Python, and the label model's verdicts against labels."""

import re
from collections import Counter

from feedstats.llm.quality_rules import fit_label_model, keep_good_documents, score_document_quality, score_quality
from feedstats.llm.storage import read_corpus_table


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_documents(spark, sf01):
    docs, labels = (read_corpus_table(spark, sf01, t) for t in ("documents", "labels"))
    rows = {r.doc_id: r for r in score_document_quality(spark, sf01).collect()}
    assert {d: r[1:7] for d, r in rows.items()} == {r.doc_id: measures(r.text) for r in docs.collect()}
    marked = [(rows[r.doc_id], r.quality) for r in labels.collect() if not rows[r.doc_id].base_failed]
    assert all(r.kept for r, quality in marked if quality == 1)
    assert sum(r.kept for r, quality in marked if quality == 0) < 0.1 * sum(quality == 0 for _, quality in marked)
    assert {r.doc_id for r in keep_good_documents(docs).select("doc_id").collect()} == {d for d, r in rows.items() if r.kept}


def test_odd_rows(spark):
    texts = [None, "", " \n\v", "a b c d e f g h a b c d e f g h", "x " * 60_000, "é ü\n\nß\nß\n", "a a a a a a a a a"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, measures int")
    assert {r.doc_id: r[1:7] for r in score_quality(spark, docs).collect()} == dict(enumerate(map(measures, texts)))
    assert score_quality(spark, docs.limit(0)).count() == 0 and keep_good_documents(docs).columns == docs.columns


def test_label_model_finds_the_reliable_rule():
    # The third rule votes at random; the other two agree.
    patterns = {(1, 1, 1): 400, (1, 1, -1): 400, (-1, -1, 1): 100, (-1, -1, -1): 100}
    odds, ratio = fit_label_model(patterns)
    assert odds > 1 and ratio[0, 0] < -2 and abs(ratio[2, 0]) < 0.3
