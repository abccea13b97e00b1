"""Tempered source weights and what the mix makes of them."""

import math
from collections import Counter

import pytest

from feedstats.llm.mixing import fit_exponent, mix, plan_mix

SCHEMA = "doc_id long, text string, source string"


def shares_of(spark, *shares):
    return spark.createDataFrame([(s,) for s in shares], "share double")


def test_exponent_meets_the_entropy_and_the_limit(spark):
    shares = shares_of(spark, 0.7, 0.2, 0.1)
    a = fit_exponent(shares, entropy=0.95)
    weights = [s**a / sum(t**a for t in (0.7, 0.2, 0.1)) for s in (0.7, 0.2, 0.1)]
    assert -sum(w * math.log(w) for w in weights) / math.log(3) == pytest.approx(0.95, abs=1e-5)
    assert 7 ** (1 - fit_exponent(shares, max_repetition=2.0)) == pytest.approx(2, abs=1e-4)
    assert fit_exponent(shares_of(spark, 0.5, 0.5), max_repetition=2.0) == pytest.approx(0, abs=1e-6)


def test_mix_reaches_its_weights_and_keeps_every_document(spark):
    rows = [(i, "a b c d", "large") for i in range(6000)] + [(10_000 + i, "a b", "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(spark, docs, max_repetition=1.5)
    mixed = mix(docs, plan).collect()
    assert {r.doc_id for r in mixed} == {r[0] for r in rows}
    tokens = Counter()
    for r in mixed:
        tokens[r.source] += len(r.text.split())
    assert tokens["small"] == pytest.approx(1.5 * 6000, rel=0.02) and tokens["large"] == 24_000
    half = Counter(r.source for r in mixed if r.reading.place < 0.5)
    assert half["small"] == pytest.approx(2250, rel=0.06) and half["large"] == pytest.approx(3000, rel=0.06)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "x y", None), (3, "x y", None), (None, "z", "b")], SCHEMA)
    assert {r.doc_id for r in mix(docs, plan_mix(spark, docs)).collect()} == {1, 2, 3, None}
    assert mix(docs.limit(0), plan_mix(spark, docs.limit(0))).count() == 0
