"""Token ids of documents, kept as grammar-compressed blocks.

Documents are put in ascending ``doc_id`` order, encoded, and written in blocks
as a table of binary columns. Each block has a grammar of its own, made by
Re-Pair: frequent pairs of neighbouring symbols are replaced by new symbols,
again and again, until that no longer shortens the block much. Pairs never
cross a document's end, and every symbol's expansion length is stored, so any
document can be decoded without the rest of its block.

Columns of a block, all integers little-endian:

* ``part, block``: its place in the order of blocks; ``total``: its number of ids
* ``doc_ids`` int64, ``lengths`` uint32 (ids per document), ``firsts`` uint32
  (where each document begins in ``symbols``)
* ``rules`` uint16, two symbols for each new one, the first of which is
  ``n_ids``; ``expanded`` uint32, the ids that each new symbol stands for
* ``symbols`` uint16
"""

from __future__ import annotations

import functools
import itertools
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from feedstats.llm.pieces import PieceMemory, expand
from feedstats.llm.storage import read_corpus_table
from feedstats.llm.words import Words, blocks, split_words
from feedstats.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 2_000_000
MIN_PAIRS = 16
PAIRS_A_TURN = 2048
MIN_GAIN = 0.01
JOINED_PIECES = 32
SYMBOLS = 1 << 16
NO_PAIR = 0xFFFFFFFF  # two equal symbols, which are never replaced

BLOCK_SCHEMA = "part int, block int, n_ids int, total long, doc_ids binary, lengths binary, firsts binary, rules binary, expanded binary, symbols binary"

_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("total", pa.int64()),
    *((name, pa.binary()) for name in ("doc_ids", "lengths", "firsts", "rules", "expanded", "symbols")),
])


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer splits a text before a white-space character that stands
    alone between two words, and between a letter and a punctuation mark, so
    the text can be cut there and the pieces encoded apart. Longer runs of
    white space stay inside a piece.
    """

    # How byte-level vocabularies write a space and the control characters \t to \r.
    WHITE = "\u0120\u0109\u010a\u010b\u010c\u010d"

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.n_ids = self.tokenizer.get_vocab_size()
        if self.n_ids >= SYMBOLS - PAIRS_A_TURN:
            raise ValueError(f"{path}: the ids must leave room for new symbols below {SYMBOLS}")
        self.spaced = np.zeros(self.n_ids, dtype=bool)  # ids of tokens that begin with white space
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token[0] in self.WHITE]] = True
        self.wide = np.zeros(256, dtype=bool)  # first bytes of white space beyond ASCII's usual six
        self.wide[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
        self.letter, self.mark = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
        self.letter[list(string.ascii_letters.encode())] = True
        self.mark[list(b".,;:!?)#$*")] = True
        self.memory = PieceMemory(np.uint16)

    def _learn(self, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new pieces, whose bytes lie in a row in ``text``, and how many each has.

        Pieces with white space at their front only go through the tokenizer
        many at a time: each begins at a token that begins with white space.
        """
        begins = np.cumsum(sizes) - sizes
        white = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
        words = white[begins] & (np.add.reduceat(white, begins, dtype=np.int64) == 1) & (sizes > 1)
        joined = expand(np.flatnonzero(words), begins, sizes, text).tobytes()
        cuts = np.append(0, np.cumsum(sizes[words]))
        cuts = np.append(cuts[:-1:JOINED_PIECES], cuts[-1]).tolist()
        runs = [joined[a:b].decode() for a, b in itertools.pairwise(cuts)]
        apart = [text[a:a + n].tobytes().decode() for a, n in zip(begins[~words].tolist(), sizes[~words].tolist())]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(runs + apart, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint16, lengths.sum())
        end = lengths[:len(runs)].sum()
        first, held = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
        first[words] = np.flatnonzero(self.spaced[ids[:end]])
        held[words] = np.diff(first[words], append=end)
        held[~words] = lengths[len(runs):]
        first[~words] = end + np.cumsum(held[~words]) - held[~words]
        return expand(np.arange(len(sizes)), first, held, ids), held

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Ids of each text, given in UTF-8; a null text has none."""
        words = split_words(texts)
        sizes = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
        ends = np.cumsum(sizes + 1)
        text_of = words.text_of
        alone = (words.start[1:] - words.end[:-1] == 1) & (text_of[1:] == text_of[:-1]) & ~self.wide[words.buf[words.start[1:]]]
        marks = np.flatnonzero(self.letter[words.buf[:-1]] & self.mark[words.buf[1:]]) + 1
        begin = np.sort(np.concatenate([(ends - sizes)[sizes > 0], words.start[1:][alone] - 1, marks]))
        owner = np.searchsorted(ends, begin)
        end = np.minimum(np.append(begin[1:], len(words.buf)), ends[owner])
        pieces = Words(words.buf, begin, end, np.searchsorted(owner, np.arange(len(texts) + 1)))
        learn = lambda new: self._learn(expand(new, begin, end - begin, words.buf), (end - begin)[new])
        ids, held = self.memory.encode(pieces.hashes(), learn)
        return np.split(ids, np.append(0, np.cumsum(held))[pieces.first[1:-1]])


def _frequent_pairs(pairs: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the most frequent ``pairs``, given as ``left << 16 | right``, that can be replaced at once.

    No symbol is the left one of a pair and the right one of another, so no two
    of their places overlap. ``NO_PAIR`` doesn't count.
    """
    n_symbols, pairs = len(pairs) + 1, np.sort(pairs)
    pairs = pairs[:np.searchsorted(pairs, np.uint32(NO_PAIR))]
    # A pair that is frequent enough fills MIN_PAIRS places in a row.
    often = pairs[MIN_PAIRS - 1:][pairs[MIN_PAIRS - 1:] == pairs[:1 - MIN_PAIRS]]
    begins = np.flatnonzero(np.concatenate([[True], often[1:] != often[:-1]])) if len(often) else np.empty(0, np.int64)
    counts = np.diff(np.append(begins, len(often))) + MIN_PAIRS - 1
    first = np.argsort(-counts, kind="stable")[:2 * PAIRS_A_TURN]
    lefts, rights, chosen, gained = set(), set(), [], 0
    for pair, count in zip(often[begins[first]].tolist(), counts[first].tolist()):
        left, right = pair >> 16, pair & 0xFFFF
        if left != right and left not in rights and right not in lefts and len(chosen) < most:
            lefts.add(left)
            rights.add(right)
            chosen.append(pair)
            gained += count
    return np.array(chosen if gained >= MIN_GAIN * n_symbols else [], dtype=np.uint32)


def compress(symbols: np.ndarray, ends: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the shortened ``symbols``, the places in them where documents end (now ``ends``), and the pair behind each new symbol."""
    rules = np.empty(0, dtype=np.uint32)
    while True:
        pairs = symbols[:-1].astype(np.uint32)
        pairs <<= 16
        pairs |= symbols[1:]
        pairs[ends[:-1]] = NO_PAIR
        chosen = _frequent_pairs(pairs, min(PAIRS_A_TURN, SYMBOLS - n_ids - len(rules)))
        if not len(chosen):
            return symbols, ends, rules
        # The new symbols in a table with a row for each left symbol and a column for each right one.
        lefts, rights = np.unique(chosen >> 16), np.unique(chosen & 0xFFFF)
        row, column = np.zeros(SYMBOLS, dtype=np.int32), np.zeros(SYMBOLS, dtype=np.int32)
        row[lefts], column[rights] = np.arange(len(lefts)) * len(rights), np.arange(len(rights))
        new = np.zeros(len(lefts) * len(rights), dtype=np.uint16)
        new[row[chosen >> 16] + column[chosen & 0xFFFF]] = n_ids + len(rules) + np.arange(len(chosen))
        left, right = np.zeros(SYMBOLS, dtype=bool), np.zeros(SYMBOLS, dtype=bool)
        left[lefts], right[rights] = True, True
        maybe = left[symbols[:-1]]
        maybe &= right[symbols[1:]]
        maybe[ends[:-1]] = False
        at = np.flatnonzero(maybe)
        to = new[row[symbols[at]] + column[symbols[at + 1]]]
        at, to = at[to > 0], to[to > 0]
        symbols = symbols.copy()
        symbols[at] = to
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, ends = symbols[keep], ends - np.searchsorted(at, ends)
        rules = np.concatenate([rules, chosen])


def write_block(part: int, block: int, doc_ids: list[int], ids: list[np.ndarray], n_ids: int) -> dict:
    """A row of ``BLOCK_SCHEMA`` that holds the ids of some documents."""
    lengths = np.array([len(i) for i in ids], dtype=np.uint32)
    symbols, ends, rules = compress(np.concatenate(ids), np.cumsum(lengths, dtype=np.int64) - 1, n_ids)
    sizes = np.ones(n_ids + len(rules), dtype=np.uint32)
    for i, rule in enumerate(rules.tolist(), n_ids):
        sizes[i] = sizes[rule >> 16] + sizes[rule & 0xFFFF]
    firsts = np.concatenate([[0], ends[:-1] + 1]).astype(np.uint32)
    pairs = np.stack([rules >> 16, rules & 0xFFFF], axis=1).astype("<u2")
    binary = {"doc_ids": np.array(doc_ids, dtype="<i8"), "lengths": lengths, "firsts": firsts, "rules": pairs, "expanded": sizes[n_ids:], "symbols": symbols}
    return {"part": part, "block": block, "n_ids": n_ids, "total": int(lengths.sum())} | {k: v.tobytes() for k, v in binary.items()}


class BlockReader:
    """Decodes the documents of one block, any of them by itself."""

    def __init__(self, row: dict) -> None:
        read = lambda name, kind: np.frombuffer(row[name], dtype=kind)
        self.doc_ids, self.lengths = read("doc_ids", "<i8"), read("lengths", "<u4")
        self.symbols, self.firsts = read("symbols", "<u2"), np.append(read("firsts", "<u4"), len(row["symbols"]) // 2).astype(np.int64)
        n_ids, rules, expanded = row["n_ids"], read("rules", "<u2").reshape(-1, 2), read("expanded", "<u4")
        self.sizes = np.concatenate([np.ones(n_ids, dtype=np.int64), expanded])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.flat = np.empty(int(self.sizes.sum()), dtype=np.uint16)
        self.flat[:n_ids] = np.arange(n_ids)
        begins, sizes, flat = self.begins.tolist(), self.sizes.tolist(), self.flat
        for new, (a, b) in enumerate(rules.tolist(), n_ids):
            at, middle = begins[new], begins[new] + sizes[a]
            flat[at:middle] = flat[begins[a]:begins[a] + sizes[a]]
            flat[middle:at + sizes[new]] = flat[begins[b]:begins[b] + sizes[b]]

    def document(self, i: int) -> np.ndarray:
        """Ids of the block's ``i``-th document."""
        return expand(self.symbols[self.firsts[i]:self.firsts[i + 1]], self.begins, self.sizes, self.flat)


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, as it remembers pieces.

    Spark runs a task on each core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def write_token_blocks(docs: DataFrame, tokenizer: str, folder: str, order: Column | None = None) -> DataFrame:
    """Encode all documents, write their blocks to ``folder``, a new folder, and return the table read back.

    ``tokenizer`` is the path of a tokenizer file, at the same place on every
    machine. Each document ends with ``END_ID``; a null or empty text is that id
    alone. Rows that repeat a ``doc_id`` stay, side by side; null ids come
    first and are written as -1. With ``order``, documents are written in
    ascending order of that column instead. Other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        part, block, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        row = lambda: pa.RecordBatch.from_pylist([write_block(part, block, doc_ids, ids, encoder.n_ids)], schema=_ARROW)
        for batch, texts in blocks(batches, "text"):
            doc_ids += batch.column(0).to_pylist()
            fresh = [np.append(i, np.uint16(END_ID)) for i in encoder.encode(texts)]
            ids += fresh
            held += sum(map(len, fresh))
            if held >= BLOCK_IDS:
                yield row()
                block, held, doc_ids, ids = block + 1, 0, [], []
        if ids:
            yield row()

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    ordered = docs.select(doc_id.alias("doc_id"), F.col("text").cast("binary").alias("text"), (doc_id if order is None else order).alias("at"))
    ordered = ordered.repartitionByRange("at").sortWithinPartitions("at").select("doc_id", "text")
    ordered.mapInArrow(write, BLOCK_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(folder)


def read_token_blocks(stored: DataFrame) -> DataFrame:
    """Decode every document: ``doc_id, start`` (ids of all documents before it) ``, n_tokens, ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that has written blocks before needs its encoder's memory now.
        _encoder.cache_clear()
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                reader = BlockReader(block)
                lengths = reader.lengths.astype(np.int64)
                sums = [zlib.crc32(reader.document(i).astype("<u4").tobytes()) for i in range(len(lengths))]
                starts = block["before"] + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays([pa.array(reader.doc_ids), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each block of millions of ids, so a single running sum will do.
    before = F.sum("total").over(Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored.select("part", "block", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(offsets, ["part", "block"]).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of the table ``documents``, written and read back: one row per document.

    ``tokenizer`` defaults to ``TOKENIZER`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    return store_tokens(spark, read_corpus_table(spark, root, "documents"), tokenizer)


def store_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, order: Column | None = None) -> DataFrame:
    """Write the ids of ``docs`` to a new folder of the run and decode them again."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_blocks(write_token_blocks(docs, path, f"{run_folder(spark, 'tokens')}/blocks", order))
