"""A quality classifier: naive Bayes support vectors over word n-grams.

Each text is the set of its words and word pairs, hashed to a fixed number of
features. A feature's indicator is scaled by the log ratio of how often it
occurs in good and in bad labelled texts, and a linear model with hinge loss is
fitted to the scaled features by dual coordinate descent. The labelled texts
are dealt to groups of bounded size; each group fits a model of its own, and
the models are averaged, so more labels mean more groups, not a longer fit.

Texts of one kind of junk share shapes rather than words, so a word that is
capitalised throughout or carries symbols also counts as its shape.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedstats.llm.storage import RunTables, read_corpus_table
from feedstats.llm.words import blocks, mix, split_words

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
GROUP_ROWS = 4000
MAX_LABELS = 200_000
EPOCHS = 8
PENALTY = 0.1
THRESHOLD = 0.3

_SHAPE = np.full(256, ord("a"), dtype=np.uint8)
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")
_SHAPE[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def text_features(texts: list[bytes | None]) -> list[np.ndarray]:
    """Each text's distinct features, in ascending order."""
    words = split_words(texts)
    exact = words.hashes(lower=True)
    ends = words.end
    # First, second and last two characters by kind.
    at = lambda i: _SHAPE[words.buf[np.clip(i, words.start, ends - 1)]].astype(np.uint64)
    shape = mix((at(words.start) << np.uint64(24)) | (at(words.start + 1) << np.uint64(16)) | (at(ends - 2) << np.uint64(8)) | at(ends - 1))
    pair = mix(exact[:-1] * np.uint64(3) + exact[1:])
    shapes = mix(shape[:-1] * np.uint64(5) + shape[1:])
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = np.concatenate([exact[a:b], shape[a:b], pair[a:max(a, b - 1)], shapes[a:max(a, b - 1)]])
        out.append(np.unique((own >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)))
    return out


def _pack(features: np.ndarray) -> bytes:
    """Ascending features as compressed steps from one to the next."""
    return zlib.compress(np.diff(features, prepend=np.int32(0)).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), dtype=np.int32), dtype=np.int32)


def fit_hinge(features: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, epochs: int = EPOCHS, penalty: float = PENALTY) -> np.ndarray:
    """Weights (the last one is the bias) of a linear model on scaled indicators, by dual coordinate descent.

    Every text's features are scaled to length 1; ``penalty`` bounds the weight
    of a single text, with both labels given the same weight in total.
    """
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(labels))
    share = np.clip(np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean()), 1e-3, None)
    most = penalty * 50 * 0.5 / share
    scaled = [ratio[f] / max(np.linalg.norm(ratio[f]), 1e-9) for f in features]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            f, x, y = features[i], scaled[i], labels[i]
            slope = y * (weights[f] @ x + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), most[i])
            if new != dual[i]:
                weights[f] += (new - dual[i]) * y * x
                bias += (new - dual[i]) * y
                dual[i] = new
    return np.append(weights, bias)


def learn_quality(spark: SparkSession, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratios, and model weights with the bias last, from rows ``doc_id, text, label`` (0 or 1).

    Rows without a label are left out. Only sums over the fixed feature space
    come to the driver.
    """
    tables = RunTables(spark, "quality-classifier")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            packed = pa.array([_pack(f) for f in text_features(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), packed], ["doc_id", "label", "features"])

    rows = labelled.where("label in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"), F.col("text").cast("binary").alias("text"))
    rows = tables.keep(rows.mapInArrow(extract, "doc_id long, label int, features binary"), "features")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, FEATURES), dtype=np.int64)
        for batch in batches:
            for label, packed in zip(batch.label, batch.features):
                seen[label, _unpack(packed)] += 1
        feature = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"feature": feature, "bad": seen[0, feature], "good": seen[1, feature]})

    totals = rows.select("label", "features").mapInPandas(count, "feature int, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    seen = np.ones((2, FEATURES))
    seen[0, totals.feature] += totals.bad
    seen[1, totals.feature] += totals.good
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())

    groups = -(-rows.count() // GROUP_ROWS)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "label"])
        weights = fit_hinge([_unpack(f) for f in group.features], group.label.to_numpy() * 2.0 - 1, ratio)
        feature = np.flatnonzero(weights)
        return pd.DataFrame({"feature": feature, "weight": weights[feature]})

    fitted = rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(max(groups, 1)))).applyInPandas(fit, "feature int, weight double").groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(FEATURES + 1)
    weights[fitted.feature] = fitted.weight / max(groups, 1)
    return ratio, weights


def score_texts(docs: DataFrame, ratio: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every text: above one half on the good side of the model, near 0 or 1 beyond its margin."""
    ratio, weights = ratio.astype(np.float32), weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            margins = [weights[f] @ ratio[f] / max(np.linalg.norm(ratio[f]), 1e-9) + weights[-1] for f in text_features(texts)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(1 / (1 + np.exp(-3 * np.array(margins, dtype=np.float64))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def choose_labels(labels: DataFrame, most: int) -> DataFrame:
    """All rows of ``labels``, or ``most`` of them, chosen by a hash of ``doc_id`` over the whole table.

    Each task passes on only rows from a share of the hash's range that holds
    one to two times ``most`` rows.
    """
    parts = max(labels.count() // most, 1)
    draw = F.xxhash64("doc_id", F.lit("label"))
    return labels.where(F.pmod(draw, F.lit(parts)) == 0).orderBy(draw).limit(most)


def classify_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learnt from ``labels`` (``doc_id, quality``).

    The model learns from up to ``max_labels`` labels, few enough to send to
    every task, so that the texts stay where they are.

    Only the texts are looked at, and labels of held-out documents are not
    used. A null or empty text has no features and gets the model's bias as
    its score; without any labels all scores are one half. Repeated rows are
    scored one by one.
    """
    labels = labels.where(~held_out(F.col("doc_id"), 5)).select("doc_id", F.col("quality").alias("label")).where("label in (0, 1)")
    labels = choose_labels(labels, max_labels)
    ratio, weights = learn_quality(spark, docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return score_texts(docs, ratio, weights).select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def classify_document_table(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the table ``documents``, learnt from the table ``labels``."""
    return classify_documents(spark, read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "labels"))
