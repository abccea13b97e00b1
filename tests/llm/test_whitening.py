"""Whitened embeddings against the eigenvectors of the covariance matrix."""

import numpy as np
import pytest

from feedstats.llm import whitening
from feedstats.llm.storage import read_corpus_table


def check(rows, out, components=32):
    """Compare with a plain decomposition of the usable ``rows`` (id, vector)."""
    used = [(i, v) for i, v in rows if v is not None and len(v) == len(rows[0][1]) and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in used], dtype=float)).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    e, vectors = np.linalg.eigh(centred.T @ centred / n)
    e, vectors = e[::-1], vectors[:, ::-1]
    k = min(components, int((e > e[0] * 1e-12).sum()))
    assert len(out) == n * k and {r.n for r in out} == {n}
    want = centred @ vectors[:, :k] / np.sqrt(e[:k])
    got = np.zeros_like(want)
    place = {i: at for at, (i, _) in enumerate(used)}
    for r in out:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.identity_error < 1e-8 and abs(r.explained / (e[r.component - 1] / e.sum()) - 1) < 1e-8
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    deviation = {i: int(d) for (i, _), d in zip(used, np.square(n * x - x.sum(axis=0)).sum(axis=1))}
    assert all(r.deviation == deviation[r.vec_id] for r in out)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_embedding_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_corpus_table(spark, root, "embeddings").select("vec_id", "embedding").collect()]
    check(sorted(rows, key=lambda r: r[1] is None), whitening.whiten_embedding_table(spark, root).collect())


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((60, 12)) * 2.0 ** -np.arange(12)
    vectors[:, 5], vectors[:, 7] = 3.0, vectors[:, 0]  # a constant dimension and a repeated one
    vectors[40:] = vectors[0]
    rows = list(enumerate(vectors.tolist())) + [(100, None), (101, [None] * 12), (102, [float("nan")] * 12), (103, [1.0] * 11 + [float("inf")]), (104, [1.0]), (105, [])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, vector string, n int")
    check(rows, whitening.whiten(table).collect())
    check(rows, whitening.whiten(table, 3).collect(), 3)
    for few in ("vec_id = 1", "vec_id >= 40 AND vec_id < 50", "vec_id = 100", "vec_id = 105", "false"):
        assert whitening.whiten(table.where(few)).count() == 0


@pytest.mark.parametrize("width", [1, 3, 8, 40])
def test_factors_of_any_matrix(width):
    x = np.random.default_rng(width).standard_normal((90, 20)) @ np.diag([*np.linspace(9, 1, 15), *[0] * 5])
    v, b = whitening.bidiagonalise(lambda w: x.T @ (x @ w), 20, width)
    assert np.allclose(v.T @ v, np.eye(20)) and np.allclose(b.T @ b, v.T @ x.T @ x @ v, atol=1e-8)
    assert np.allclose(np.linalg.svd(b)[1][:15], np.linalg.svd(x)[1][:15])
    assert width > 1 or np.allclose(np.tril(b, -1), 0, atol=1e-6) and np.allclose(np.triu(b, 2), 0, atol=1e-6)
