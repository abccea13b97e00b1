"""Whiten embeddings by the singular vectors of their centred rows.

The rows X are never gathered. Golub-Kahan-Lanczos bidiagonalisation multiplies
them by a few vectors V, then their transpose by the result U, and so on, with
every new vector made orthogonal to all earlier ones. It works on ``WIDTH``
vectors at a time, so 64 dimensions take 8 passes over the rows in place of 64.
U has a value for every row and is not kept either: it always equals X times
some small matrix W, and a pass computes it anew. What comes out is a small
upper bidiagonal matrix of blocks, whose singular value decomposition gives the
components and their deviations.

Entries count in steps of 1/64, as whole numbers, so that sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedstats.llm.storage import read_corpus_table

STEPS = 64
OFFSET = 1_000_000
WIDTH = 8
COMPONENTS = 32
_LARGEST = 2.0**40  # entries beyond it count as not finite
_LEAST = 1e-10  # deviations below this share of the largest are rounding errors


def _whole_rows(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a batch's usable vectors, and their entries as whole numbers."""
    vectors = batch.column(1)
    at = np.flatnonzero(np.asarray(vectors.value_lengths().fill_null(-1)) == size)
    entries = np.asarray(vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(at), size)
    usable = (np.abs(entries) < _LARGEST).all(axis=1)  # false for null, NaN and infinity
    return at[usable], np.floor(STEPS * entries[usable]).astype(np.int64) + OFFSET


@dataclass
class Centre:
    """The mean of ``n`` usable vectors of ``size`` entries, as exact sums."""

    size: int
    n: int
    sums: list[int]

    def distance(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: as 64-bit numbers where they fit, else as Python's own."""
        fits = self.n * (int(np.abs(x).max(initial=0)) + 1) < 1 << 62
        return x.astype(np.int64 if fits else object) * self.n - np.array(self.sums, dtype=np.int64 if fits else object)


def find_centre(rows: DataFrame) -> Centre:
    """The mean of ``rows``; vectors of another length than most are not usable."""
    lengths = rows.where("vector IS NOT NULL").groupBy(F.size("vector").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if not most or not most.size:
        return Centre(0, 0, [])
    size = most.size

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole_rows(batch, size)[1]
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1)), pa.array([*x.sum(axis=0).tolist(), len(x)], pa.int64())], ["place", "value"])

    sums = rows.mapInArrow(add_up, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    *sums, n = [int(row.value) for row in sorted(sums.collect())] or [0]  # one row for each dimension
    return Centre(size, n, sums)


def sum_over_rows(rows: DataFrame, centre: Centre, product: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum of ``product`` over all stretches of centred rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shape)
        for batch in batches:
            held += product(centre.distance(_whole_rows(batch, centre.size)[1]).astype(np.float64) / centre.n)
        yield pa.RecordBatch.from_arrays([pa.array(range(held.size)), pa.array(held.ravel())], ["place", "value"])

    sums = rows.mapInArrow(multiply, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(shape)
    out.flat[[row.place for row in sums]] = [row.value for row in sums]
    return out


def _apart(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """``new`` without its parts along the orthonormal columns ``old``; twice, as once leaves rounding errors."""
    for _ in range(2):
        new = new - old @ (old.T @ new)
    return new


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], size: int, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal ``V`` and the bidiagonal ``B`` of blocks with ``X V = U B`` for some orthonormal ``U``.

    ``multiply`` takes a few columns W and returns Xᵀ(X W).
    """
    rng = np.random.default_rng(0)
    v = np.linalg.qr(rng.standard_normal((size, min(width, size))))[0]
    w, back = np.empty((size, 0)), np.empty((size, 0))  # U = X w, and Xᵀ U
    b, scale = np.empty((0, 0)), None
    while True:
        # U: the new columns of V times X, apart from earlier columns of U.
        new = v[:, b.shape[1]:]
        product, fresh, along = multiply(new), new, np.zeros((w.shape[1], new.shape[1]))
        for _ in range(2):
            part = w.T @ product
            fresh, product, along = fresh - w @ part, product - back @ part, along + part
        squares, turn = np.linalg.eigh((fresh.T @ product + product.T @ fresh) / 2)
        scale = scale or max(squares.max(), 1e-300)
        real = squares > scale * _LEAST**2
        root = np.sqrt(squares[real])
        w, back = np.hstack([w, fresh @ turn[:, real] / root]), np.hstack([back, product @ turn[:, real] / root])
        b = np.block([[b, along], [np.zeros((len(root), b.shape[1])), root[:, None] * turn[:, real].T]])
        if v.shape[1] == size:
            return v, b
        # V: the new columns of U times Xᵀ, apart from earlier columns of V; made up where those are used up.
        count = min(width, size - v.shape[1])
        made_up = rng.standard_normal((size, count)) * np.sqrt(scale) * 1e-13
        following = _apart(np.hstack([back[:, back.shape[1] - len(root):], made_up]), v)
        left = np.linalg.svd(following, full_matrices=False)[0][:, :count]
        v = np.hstack([v, np.linalg.qr(_apart(left, v))[0]])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project the vectors of ``embeddings`` (``vec_id, embedding``) on their main components, each scaled to variance 1.

    Returns for every row and component ``vec_id, component`` (from 1, by
    falling variance) ``, n`` (rows used) ``, deviation`` (summed squares of n
    times the row's distance from the mean; null where that exceeds a long)
    ``, whitened, explained`` (the component's share of all variance)
    ``, identity_error`` (how far the results' covariance is from the identity).

    Left out are null vectors, those with null, infinite or NaN entries or
    entries of 2**40 and more, and those of another length than most. Repeated
    rows and null ids count like all others. Directions without variance give
    no component, so equal vectors, a single one or none give no rows. Other
    columns are not read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    centre = find_centre(rows)
    n = centre.n
    spread = sum_over_rows(rows, centre, lambda x: np.array([[np.square(x).sum()]]), (1, 1))[0, 0] if n else 0
    if spread == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    v, b = bidiagonalise(lambda w: sum_over_rows(rows, centre, lambda x: x.T @ (x @ w), w.shape), centre.size)
    _, lengths, turned = np.linalg.svd(b, full_matrices=False)
    lengths = lengths[:components]
    lengths = lengths[lengths > lengths[0] * _LEAST]
    k = len(lengths)
    project = (turned[:k] @ v.T).T / (lengths / np.sqrt(n))
    explained = np.square(lengths) / spread
    error = float(np.abs(sum_over_rows(rows, centre, lambda x: (x @ project).T @ (x @ project), (k, k)) / n - np.eye(k)).max())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, whole = _whole_rows(batch, centre.size)
            distance = centre.distance(whole)
            if len(at) and int(np.abs(distance).max()) ** 2 * centre.size >= 1 << 63:
                distance = distance.astype(object)
            deviation = [d if d < 1 << 63 else None for d in np.square(distance).sum(axis=1).tolist()]
            times = np.repeat(np.arange(len(at)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at[times])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))), pa.array(np.full(len(times), n)),
                pa.array(deviation, pa.int64()).take(pa.array(times)), pa.array((distance.astype(np.float64) / n @ project).ravel()),
                pa.array(np.tile(explained, len(at))), pa.array(np.full(len(times), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(write, schema)


def whiten_embedding_table(spark: SparkSession, root: str) -> DataFrame:
    """Whitened rows of the table ``embeddings``."""
    return whiten(read_corpus_table(spark, root, "embeddings"))
