"""Document quality by weak supervision: rules vote, a label model weighs them.

Each rule looks at one measurement of a text and votes *good*, *bad* or
abstains. No rule has to be right: expectation-maximisation over all documents
estimates how often each rule casts each vote on good and on bad documents, and
a document's posterior probability of being good follows from its votes. Only
the number of documents per vote pattern leaves the executors, at most
``3 ** number of rules`` counts.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from feedstats.llm.storage import RunTables, read_corpus_table
from feedstats.llm.words import BLOCK_BYTES, Words, split_words, window_starts, windows

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_small", "n_marked", "n_digits")


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(chars)] = 1
    return table


_SYMBOL = _bytes_in(b"#*$%&|<>")
_CAPITAL = _bytes_in(bytes(range(ord("A"), ord("Z") + 1)))
_SMALL = _bytes_in(bytes(range(ord("a"), ord("z") + 1)))
_DIGIT = _bytes_in(b"0123456789")
_MARK = _bytes_in(b"!?;:,.#*$%&|<>")
# Bytes that begin a code point within a word.
_CODE_POINT = _bytes_in(bytes(b for b in range(256) if not 0x80 <= b < 0xC0 and b not in b" \t\n\v\f\r"))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, its words that lie in a window of eight words found at least twice in it."""
    at = window_starts(words, REPEAT_WORDS)
    found = windows(words.hashes(), REPEAT_WORDS)[at]
    text = words.text_of[at]
    found = found ^ (text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    inside = np.zeros(int(words.first[-1]) + 1, dtype=np.int64)
    if len(twice):
        starts = at[np.isin(found, twice)]
        inside[starts] += 1
        np.subtract.at(inside, starts + REPEAT_WORDS, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(inside[:-1]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _repeated_lines(text: bytes | None) -> tuple[int, int]:
    """Lines with a word: how many, and how many equal an earlier line."""
    lines = [line for line in (text or b"").split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def measure_texts(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """All ``MEASURES`` of each text."""
    words = split_words(texts)
    begins = np.concatenate([[0], np.cumsum([len(t or b"") + 1 for t in texts])[:-1]]) + 1
    count = lambda table: np.add.reduceat(table[words.buf], begins, dtype=np.int64)
    marked = np.concatenate([[0], np.cumsum(_MARK[words.buf[words.end - 1]], dtype=np.int64)])
    lines = np.array([_repeated_lines(t) for t in texts], dtype=np.int64)
    return {
        "n_words": np.diff(words.first),
        "word_chars": count(_CODE_POINT),
        "n_symbols": count(_SYMBOL),
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": _repeated_words(words),
        "n_lines": lines[:, 0],
        "n_capitals": count(_CAPITAL),
        "n_small": count(_SMALL),
        "n_marked": np.diff(marked[words.first]),
        "n_digits": count(_DIGIT),
    }


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    parts, block, held = [], [], 0
    values = texts.to_pylist()
    for i, text in enumerate(values):
        block.append(text)
        held += len(text or b"")
        if held >= BLOCK_BYTES or i == len(values) - 1:
            parts.append(measure_texts(block))
            block, held = [], 0
    return pa.StructArray.from_arrays([pa.array(np.concatenate([p[m] for p in parts]) if parts else [], pa.int64()) for m in MEASURES], list(MEASURES))


def text_measures(text: Column) -> Column:
    """A struct of all ``MEASURES`` of a text; a null text has zeros."""
    return _measures(text.cast("binary"))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on measures ``m``: 1 good, -1 bad, 0 abstains."""
    share = lambda part, whole: F.try_divide(m[part].cast("double"), m[whole].cast("double"))
    symbols, marks = share("n_symbols", "n_words"), share("n_marked", "n_words")
    capitals = F.try_divide(m["n_capitals"].cast("double"), (m["n_capitals"] + m["n_small"]).cast("double"))
    length, lines = share("word_chars", "n_words"), share("n_dup_lines", "n_lines")
    repeats, digits = share("n_repeat_words", "n_words"), share("n_digits", "word_chars")
    return {
        "few symbols": _vote(symbols, symbols < 0.02, symbols > 0.1),
        "mostly small letters": _vote(capitals, capitals < 0.15, capitals > 0.3),
        "marks end few words": _vote(marks, marks < 0.3, marks > 0.5),
        "usual word length": _vote(length, length.between(3, 9), (length < 2.5) | (length > 14)),
        "lines not repeated": _vote(lines, lines < 0.05, lines > 0.25),
        "passages not repeated": _vote(repeats, repeats < 0.02, repeats > 0.2),
        "few digits": _vote(digits, digits < 0.05, digits > 0.2),
    }


def fit_label_model(patterns: Mapping[tuple[int, ...], int], turns: int = 200, weight: float = 5.0) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns and their numbers of documents.

    Returns the log odds of a good document and, per rule and vote (bad,
    abstain, good), the log of how much likelier that vote is on a good
    document. The start takes a document as bad if more than one vote in ten
    is. ``weight`` documents of each kind on which every rule is right two
    times in three are added, which keeps the two kinds from changing places
    and defines the result for few or no documents.
    """
    votes = np.array(list(patterns), dtype=np.int64).reshape(len(patterns), -1) + 1
    n = np.array(list(patterns.values()), dtype=np.float64)
    rules = votes.shape[1]
    prior = weight * np.array([[[4, 1, 1], [1, 1, 4]]]).repeat(max(rules, 1), axis=0) / 6  # rule, kind (bad, good), vote
    good = np.where((votes == 0).any(axis=1), 0.1, 0.95)
    one_hot = np.eye(3)[votes]
    for _ in range(turns):
        kinds = np.stack([n * (1 - good), n * good])
        cast = np.einsum("kp,prv->rkv", kinds, one_hot) + prior[:rules]
        ratio = np.log(cast / cast.sum(axis=2, keepdims=True))
        odds = np.log((kinds[1].sum() + weight) / (kinds[0].sum() + weight))
        ratio = ratio[:, 1] - ratio[:, 0]
        new = 1 / (1 + np.exp(-(odds + np.take_along_axis(ratio, votes.T, axis=1).sum(axis=0))))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return float(odds), ratio


def fit_quality(measured: DataFrame) -> Column:
    """Learn from the column ``measures`` of all rows; the posterior of being good as a column over it."""
    votes = rule_votes(F.col("measures"))
    names = [f"v{i}" for i in range(len(votes))]
    patterns = measured.select(*(v.cast("int").alias(n) for v, n in zip(votes.values(), names))).groupBy(*names).count().collect()
    odds, ratio = fit_label_model({tuple(r)[:-1]: r["count"] for r in patterns} or {(0,) * len(names): 0})
    total = F.lit(odds)
    for vote, (bad, none, good) in zip(votes.values(), ratio.tolist()):
        total = total + F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
    return 1 / (1 + F.exp(-total))


def fails_base(m: Column) -> Column:
    """Too short, or too much of the text is in repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def score_quality(spark: SparkSession, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``kept`` and ``posterior``.

    A null, empty or blank text has no words, so it fails the base rules. Rows
    that repeat are scored one by one. Other columns are not read.
    """
    measured = RunTables(spark, "quality-rules").keep(docs.select("doc_id", text_measures(F.col("text")).alias("measures")), "measures")
    posterior, failed = fit_quality(measured), fails_base(F.col("measures"))
    return measured.select(
        "doc_id", *(F.col(f"measures.{m}").alias(m) for m in MEASURES[:5]), failed.alias("base_failed"),
        (~failed & (posterior >= threshold)).alias("kept"), posterior.alias("posterior"),
    )


def keep_good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules accept, with their own columns."""
    measured = docs.select(F.struct(*docs.columns).alias("row"), text_measures(F.col("text")).alias("measures"))
    posterior = fit_quality(measured.select("measures"))
    return measured.where(~fails_base(F.col("measures")) & (posterior >= threshold)).select("row.*")


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based quality of the table ``documents``."""
    return score_quality(spark, read_corpus_table(spark, root, "documents"))
