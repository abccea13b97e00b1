"""The hidden Markov model against plain counts and sums over all state paths."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np

from feedstats.llm.markov_lm import Model, expected_counts, log_likelihood, score_document_table, score_documents
from feedstats.llm.storage import read_corpus_table


def check_base(rows, docs):
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None]
    held = lambda d: zlib.crc32(str(d).encode()) % 10 == 0
    count = Counter(w for d, t in docs if not held(d) for w in split(t))
    n, v = count.total(), len(count)
    for d, t in docs:
        r, words = rows[d], split(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(d), len(words), sum(w in count for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel_tol=1e-9)


def test_documents(spark, sf01):
    docs = [tuple(r) for r in read_corpus_table(spark, sf01, "documents").select("doc_id", "text").collect()]
    rows = {r.doc_id: r for r in score_document_table(spark, sf01).collect()}
    check_base(rows, docs)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "a A b"), (7, "x " * 30_000), (8, "É é")]
    frame = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, chunk long, symbols string")
    check_base({r.doc_id: r for r in score_documents(spark, frame).collect()}, docs)
    assert score_documents(spark, frame.limit(0)).count() == 0


def test_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(3)
    model = Model(rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2), rng.dirichlet(np.ones(3), 2).T)
    symbols, first = np.array([0, 2, 1, 1, 0, 2, 2]), np.array([0, 4, 5, 7])
    starts, moves, emitted, logs = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2)), []
    for a, b in itertools.pairwise(first):
        own, paths = symbols[a:b], list(itertools.product(range(2), repeat=b - a))
        p = [model.start[q[0]] * np.prod([model.emit[s, k] for s, k in zip(own, q)]) * np.prod([model.move[i, j] for i, j in itertools.pairwise(q)]) for q in paths]
        logs.append(np.log10(sum(p)))
        for weight, q in zip(np.array(p) / sum(p), paths):
            starts[q[0]] += weight
            for i, j in itertools.pairwise(q):
                moves[i, j] += weight
            for s, k in zip(own, q):
                emitted[s, k] += weight
    assert np.allclose(log_likelihood(symbols, first, model), logs)
    assert all(np.allclose(x, y) for x, y in zip(expected_counts(symbols, first, model), (starts, moves, emitted)))
