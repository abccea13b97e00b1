"""A hidden Markov language model, trained over the whole corpus.

The corpus is first written as chunks of token numbers, each chunk with its own
list of distinct words. A word's count over all chunks is a sum over these
lists, so a frequent word costs one row per chunk, not one per occurrence.

The model's states emit symbols: a frequent word is a symbol of its own, and
all others share the symbols of their form (ending and length), from which the
word is then drawn by its smoothed count. Baum-Welch runs on stretches of the
training documents: each task sums the expected counts of its chunks, and their
totals, of a fixed size, make the next model. Scoring runs the scaled forward
recursion over whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedstats.llm.storage import RunTables, read_corpus_table
from feedstats.llm.words import blocks, mix, split_words

CHUNK_TOKENS = 1_000_000
STATES = 10
TURNS = 8
STRETCH = 128
# A word is a symbol of its own from one in so many training tokens on; no more words than this can be.
FREQUENT = 4000
FORMS = 1024
SMOOTHING = 0.1

_END_WORD = np.uint64(0x5DEECE66D)
_LOWER_BYTE = np.arange(256, dtype=np.uint8)
_LOWER_BYTE[ord("A"):ord("Z") + 1] += 32

CHUNK_SCHEMA = "chunk long, doc_ids binary, training binary, first binary, tokens binary, words array<long>, forms binary, counts array<long>"
SYMBOL_SCHEMA = "doc_ids binary, training binary, first binary, symbols binary, n_known binary, base binary, spelled binary"


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and form of every token, with an end after each text, and the first token of each text."""
    words = split_words(texts)
    last = lambda back: _LOWER_BYTE[words.buf[np.maximum(words.end - back, words.start)]].astype(np.uint64)
    size = np.minimum(words.end - words.start, 12).astype(np.uint64) >> np.uint64(2)
    forms = mix((last(1) << np.uint64(16)) | (last(2) << np.uint64(8)) | size) % np.uint64(FORMS)
    ends = words.first[1:]
    return np.insert(words.hashes(lower=True), ends, _END_WORD), np.insert(forms, ends, 0).astype(np.uint16), words.first + np.arange(len(words.first))


def write_chunks(docs: DataFrame, training: Column, tables: RunTables) -> DataFrame:
    """The corpus as chunks of about ``CHUNK_TOKENS`` tokens, by ``CHUNK_SCHEMA``; ``counts`` are of training tokens."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        part, held, parts = TaskContext.get().partitionId() << 32, 0, []

        def row(number: int) -> pa.RecordBatch:
            ids, train, hashes, forms, sizes = (np.concatenate(x) for x in zip(*parts))
            words, place, tokens = np.unique(hashes, return_index=True, return_inverse=True)
            counts = np.bincount(tokens[np.repeat(train, sizes)], minlength=len(words))
            first = np.concatenate([[0], np.cumsum(sizes)])
            return pa.RecordBatch.from_pydict({
                "chunk": [part + number], "doc_ids": [ids.tobytes()], "training": [train.tobytes()], "first": [first.astype(np.int64).tobytes()],
                "tokens": [tokens.astype(np.int32).tobytes()], "words": pa.array([words.view(np.int64)]), "forms": [forms[place].tobytes()], "counts": pa.array([counts]),
            })

        number = 0
        for rows, texts in blocks(batches, "text"):
            hashes, forms, first = _tokens(texts)
            ids = rows.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            parts.append((ids, rows.column(1).to_numpy(zero_copy_only=False), hashes, forms, np.diff(first)))
            held += len(hashes)
            if held >= CHUNK_TOKENS:
                yield row(number)
                number, held, parts = number + 1, 0, []
        if parts:
            yield row(number)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), training.alias("training"), F.col("text").cast("binary").alias("text"))
    return tables.keep(rows.mapInArrow(write, CHUNK_SCHEMA), "chunks")


def count_words(chunks: DataFrame, tables: RunTables) -> DataFrame:
    """The training count over all chunks of each of a chunk's words: ``chunk, totals``, in the order of ``words``.

    Of the chunks that hold a word, one has its count as it is and the others
    have it negated, so that distinct words can be counted.
    """
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select("chunk", "at", "w.words", "w.counts")
    same = Window.partitionBy("words")
    total = F.sum("counts").over(same)
    sign = F.when(F.row_number().over(same.orderBy("chunk")) == 1, 1).otherwise(-1)
    totals = entries.select("chunk", F.struct("at", (total * sign).alias("n")).alias("e"))
    return tables.keep(totals.groupBy("chunk").agg(F.array_sort(F.collect_list("e")).alias("e")).select("chunk", F.col("e.n").alias("totals")), "totals")


@dataclass
class Lexicon:
    """What scoring a single word needs: corpus totals, the frequent words and the sizes of the forms."""

    tokens: int
    distinct: int
    frequent: np.ndarray  # sorted hashes
    form_tokens: np.ndarray
    form_distinct: np.ndarray

    @property
    def symbols(self) -> int:
        return FORMS + len(self.frequent)


def build_lexicon(chunks: DataFrame, counted: DataFrame) -> Lexicon:
    """From the chunks, and the chunks with their ``totals``; only sums of fixed size and the frequent words come to the driver."""
    tokens = chunks.select(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).agg(F.sum("n")).first()[0] or 0
    least = max(tokens / FREQUENT, 1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, frequent = np.zeros((2, FORMS), dtype=np.int64), []
        for batch in batches:
            for i in range(batch.num_rows):
                words, totals, forms = batch.column(0)[i].values.to_numpy(), batch.column(1)[i].values.to_numpy(), np.frombuffer(batch.column(2)[i].as_py(), np.uint16)
                own = totals > 0
                frequent.append(words[own & (totals >= least)])
                rare = own & (totals < least)
                sums[0] += np.bincount(forms[rare], totals[rare], FORMS).astype(np.int64)
                sums[1] += np.bincount(forms[rare], minlength=FORMS)
        words = np.concatenate([*frequent, np.empty(0, np.int64)])
        key = np.concatenate([np.arange(2 * FORMS), words])
        yield pa.RecordBatch.from_pydict({"word": np.repeat([False, True], [2 * FORMS, len(words)]), "key": key.astype(np.int64), "n": np.concatenate([sums.ravel(), np.ones(len(words), np.int64)])})

    rows = counted.select("words", "totals", "forms").mapInArrow(tally, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(2 * FORMS, dtype=np.int64)
    forms = rows[~rows.word.astype(bool)]
    sums[forms.key.to_numpy(dtype=np.int64)] = forms.n
    frequent = np.sort(rows.key[rows.word.astype(bool)].to_numpy(dtype=np.int64))
    return Lexicon(int(tokens), int(sums[FORMS:].sum()) + len(frequent), frequent, sums[:FORMS], sums[FORMS:])


def to_symbols(counted: DataFrame, lexicon: Lexicon, tables: RunTables) -> DataFrame:
    """Chunks as symbols, with what each document's words add to its scores, by ``SYMBOL_SCHEMA``."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                words, totals = row["words"].values.to_numpy(), np.abs(row["totals"].values.to_numpy())
                forms, tokens, first = (np.frombuffer(row[n].as_py(), t) for n, t in (("forms", np.uint16), ("tokens", np.int32), ("first", np.int64)))
                place = np.searchsorted(lexicon.frequent, words)
                own = np.isin(words, lexicon.frequent)
                symbol = np.where(own, FORMS + place, forms).astype(np.uint16)
                base = np.log10((totals + SMOOTHING) / (lexicon.tokens + SMOOTHING * (lexicon.distinct + 1)))
                spelled = np.log10((totals + SMOOTHING) / (lexicon.form_tokens[forms] + SMOOTHING * (lexicon.form_distinct[forms] + 1)))
                add = lambda per_word: np.add.reduceat(per_word[tokens], first[:-1]).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": [row["doc_ids"].as_py()], "training": [row["training"].as_py()], "first": [row["first"].as_py()], "symbols": [symbol[tokens].tobytes()],
                    "n_known": [add((totals > 0).astype(np.int64))], "base": [add(base)], "spelled": [add(np.where(own, 0.0, spelled))],
                })

    return tables.keep(counted.select("doc_ids", "training", "first", "tokens", "words", "forms", "totals").mapInArrow(convert, SYMBOL_SCHEMA), "symbols")


@dataclass
class Model:
    """Start and transition probabilities of the states, and the symbols they emit (by symbol, then state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _by_length(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of the sequences, longest first, and how many are longer than each step."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    longer = len(sizes) - np.cumsum(np.bincount(sizes))[:-1] if len(sizes) else np.empty(0, np.int64)
    return order, longer


def log_likelihood(symbols: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """log10 probability of each sequence, by the forward recursion with a rescaling at every step."""
    order, longer = _by_length(first)
    begin, total, state = first[:-1][order], np.zeros(len(order)), None
    for step, n in enumerate(longer):
        state = (model.start if step == 0 else state[:n] @ model.move) * model.emit[symbols[begin[:n] + step]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(symbols: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over all sequences (the forward-backward pass).

    All sequences take a step together, and what belongs to a step lies together.
    """
    order, longer = _by_length(first)
    begin, at = first[:-1][order], np.concatenate([[0], np.cumsum(longer)])
    symbols = symbols[np.concatenate([begin[:n] + step for step, n in enumerate(longer)])] if len(longer) else symbols
    seen = model.emit[symbols]
    states, moves, emitted = np.empty_like(seen), np.zeros(model.move.shape), np.zeros(model.emit.shape)
    for step, n in enumerate(longer):
        own = slice(at[step], at[step + 1])
        states[own] = model.start if step == 0 else states[at[step - 1]:at[step - 1] + n] @ model.move
        states[own] *= seen[own]
        scale = 1 / states[own].sum(axis=1, keepdims=True)
        states[own] *= scale
        seen[own] *= scale
    after = seen[:0]
    for step in range(len(longer) - 1, -1, -1):
        own = slice(at[step], at[step + 1])
        moves += states[at[step]:at[step] + len(after)].T @ after
        after_own = seen[own]
        back = after @ model.move.T
        states[at[step]:at[step] + len(after)] *= back
        after_own[:len(after)] *= back
        after = after_own
    for k in range(len(model.start)):
        emitted[:, k] = np.bincount(symbols, states[:, k], len(model.emit))
    return states[:len(order)].sum(axis=0, dtype=np.float64), moves * model.move, emitted


def _stretches(symbols: np.ndarray, first: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The training documents' symbols, cut into sequences of at most ``STRETCH``."""
    sizes = np.diff(first)
    kept, sizes = symbols[np.repeat(training, sizes)], sizes[training]
    begins = np.cumsum(sizes) - sizes
    cuts = -(-sizes // STRETCH)
    within = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    return kept, np.append(np.repeat(begins, cuts) + within * STRETCH, len(kept))


def train(stored: DataFrame, lexicon: Lexicon, states: int = STATES, turns: int = TURNS) -> Model:
    """Baum-Welch from a fixed random start; every turn reads all training documents."""
    rng = np.random.default_rng(0)
    size = lexicon.symbols
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), rng.dirichlet(np.full(states, 2.0), size))
    model.emit /= model.emit.sum(axis=0)
    shapes = [(states,), (states, states), (size, states)]
    for _ in range(turns):
        now = Model(*(p.astype(np.float32) for p in (model.start, model.move, model.emit)))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros(s) for s in shapes]
            for batch in batches:
                for i in range(batch.num_rows):
                    symbols, first, training = (np.frombuffer(batch.column(n)[i].as_py(), t) for n, t in (("symbols", np.uint16), ("first", np.int64), ("training", bool)))
                    if training.any():
                        for total, more in zip(sums, expected_counts(*_stretches(symbols, first, training), now)):
                            total += more
            flat = np.concatenate([s.ravel() for s in sums])
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(flat[at])], ["at", "n"])

        rows = stored.select("symbols", "first", "training").mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        flat = np.zeros(sum(int(np.prod(s)) for s in shapes))
        flat[rows["at"].to_numpy(dtype=np.int64)] = rows.n
        start, move, emit = (part.reshape(s) + SMOOTHING for part, s in zip(np.split(flat, np.cumsum([np.prod(s) for s in shapes])[:-1].astype(int)), shapes))
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_documents(spark: SparkSession, docs: DataFrame, parts: int = 10) -> DataFrame:
    """Score all texts by a model that learns from those whose id's checksum is no multiple of ``parts``.

    Returns ``doc_id, held_out, n_tokens`` (words and one end) ``, n_known``
    (tokens seen in training) ``, train_tokens, base_score`` (log10 probability
    by smoothed word counts alone) ``, score`` (by the model). A null or empty
    text is one end token. A null ``doc_id`` is learnt from; repeated rows are
    learnt from and scored one by one. Other columns are not read.
    """
    tables = RunTables(spark, "markov-lm")
    training = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts != 0, F.lit(True))
    chunks = write_chunks(docs, training, tables)
    counted = chunks.join(count_words(chunks, tables), "chunk")
    lexicon = build_lexicon(chunks, counted)
    stored = to_symbols(counted, lexicon, tables)
    model = train(stored, lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[i].as_py(), kind)
                ids, first = read("doc_ids", np.int64), read("first", np.int64)
                total = log_likelihood(read("symbols", np.uint16), first, model) + read("spelled", np.float64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, mask=ids == np.iinfo(np.int64).min), pa.array(~read("training", bool)), pa.array(np.diff(first)), pa.array(read("n_known", np.int64)),
                    pa.array(np.full(len(ids), lexicon.tokens)), pa.array(read("base", np.float64)), pa.array(total),
                ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return stored.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_document_table(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of the table ``documents``."""
    return score_documents(spark, read_corpus_table(spark, root, "documents"))
