"""Encode texts with a word-level BPE vocabulary, and decode the ids.

The tokenizer file says how a text is normalised and cut into words. The merges
happen here, on many words at once: their symbols lie in one flat array, and in
every round each word replaces its pair of lowest rank. Pairs are looked up by
binary search in the sorted keys of all merges.

Ids and decoded texts equal those of the library that the file is made for.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from feedstats.llm.pieces import PieceMemory, expand
from feedstats.llm.storage import read_corpus_table
from feedstats.llm.words import BLOCK_BYTES, blocks, split_words

TOKENIZER = "word_bpe_49k.json"

# White space beyond ASCII. ASCII white space cuts the bytes of a text before.
_WIDE_SPACE = r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
_CHARS = 512  # byte-level vocabularies write each byte as a character below this
_NONE = np.int64(1) << 40


class MergeTable:
    """The merges of a BPE vocabulary as sorted arrays."""

    def __init__(self, model: dict) -> None:
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only plain BPE vocabularies with word ends are supported")
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        # A character at a word's end is a symbol of its own, written at _CHARS and up.
        self.symbol = np.full(2 * _CHARS, -1, dtype=np.int64)
        # Characters that stand side by side in some token. No merge crosses any other place.
        self.together = np.zeros((_CHARS, 2 * _CHARS), dtype=bool)
        for token, i in vocab.items():
            codes = [ord(c) for c in token.removesuffix(suffix)]
            if codes and suffix and token.endswith(suffix):
                codes[-1] += _CHARS
            if len(codes) == 1:
                self.symbol[codes[0]] = i
                if not suffix:
                    self.symbol[codes[0] + _CHARS] = i
            for a, b in itertools.pairwise(codes):
                self.together[a, b] = True
                if not suffix:
                    self.together[a, b + _CHARS] = True

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.rank[at], _NONE)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        codes[np.cumsum(sizes) - 1] += _CHARS
        word = np.repeat(np.arange(len(words)), sizes)
        # Stretches that no token leaves are merged as if they were words, so a long word needs few rounds.
        opens = np.ones(len(codes), dtype=bool)
        opens[1:] = codes[:-1] >= _CHARS
        inner = np.flatnonzero(~opens)
        opens[inner] = ~self.together[codes[inner - 1], codes[inner]]
        ids, stretch = self._merge(self.symbol[codes], np.cumsum(opens) - 1)
        return ids, np.bincount(word[opens][stretch], minlength=len(words))

    def _merge(self, symbols: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each run of equal ``group`` numbers until no pair is left; returns the symbols and their groups."""
        rank = np.full(len(symbols), _NONE)  # of the pair that begins at a symbol
        inner = np.flatnonzero(group[:-1] == group[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.diff(group, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(group)))
            ended = least == _NONE
            done.append((symbols[ended], group[ended]))
            symbols, group, rank, least = symbols[~ended], group[~ended], rank[~ended], least[~ended]
            at = np.flatnonzero(rank == least)
            # Three equal symbols in a row are two pairs that overlap: the left one goes first.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, group, rank = symbols[keep], group[keep], rank[keep]
            new = at - np.arange(len(at))
            new = np.concatenate([new, new[new > 0] - 1])
            rank[new] = _NONE
            new = new[new < len(symbols) - 1]
            new = new[group[new] == group[new + 1]]
            rank[new] = self._ranks(symbols[new], symbols[new + 1])
        symbols, group = (np.concatenate(part) for part in zip(*done)) if done else (symbols, group)
        order = np.argsort(group, kind="stable")
        return symbols[order], group[order]


class WordEncoder:
    """Encodes texts by cutting them at white space; equal stretches between are encoded once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        saved = json.loads(self.tokenizer.to_str())
        self.merges = MergeTable(saved["model"])
        self.special = {token["content"]: token["id"] for token in saved["added_tokens"]}
        self.cut = re.compile("|".join([*(f"({re.escape(token)})" for token in self.special), _WIDE_SPACE]))
        self.memory = PieceMemory(np.int32)

    @functools.cached_property
    def written(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every token after a space, as begins and sizes in one array of bytes."""
        tokens = [(" " + (self.tokenizer.id_to_token(i) or "")).encode() for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return np.cumsum(sizes) - sizes, sizes, np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has. No piece holds ASCII white space."""
        parts, owner = [], []
        for i, piece in enumerate(pieces):
            for part in filter(None, self.cut.split(piece)):
                parts.append(part)
                owner.append(i)
        marks = [i for i, part in enumerate(parts) if part in self.special]
        plain = np.delete(np.arange(len(parts)), marks)
        text = self.tokenizer.normalizer.normalize_str(" ".join(parts[i] for i in plain))
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        begins = np.cumsum([len(part) + 1 for part in text.split(" ")])
        part_of = plain[np.searchsorted(begins, [span[0] for _, span in words], side="right")]
        ids, sizes = self.merges.encode([word for word, _ in words])
        part_of = np.concatenate([np.repeat(part_of, sizes), np.array(marks, dtype=np.int64)])
        ids = np.concatenate([ids, np.array([self.special[parts[i]] for i in marks], dtype=np.int64)])
        order = np.argsort(part_of, kind="stable")
        return ids[order].astype(np.int32), np.bincount(np.array(owner, dtype=np.int64)[part_of], minlength=len(pieces))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        words = split_words(texts)
        data = words.buf.tobytes()
        piece = lambda i: data[words.start[i]:words.end[i]].decode()
        ids, sizes = self.memory.encode(words.hashes(), lambda fresh: self._learn([piece(i) for i in fresh]))
        ends = np.concatenate([[0], np.cumsum(sizes)])[words.first]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, as it remembers pieces."""
    return WordEncoder(path)


def _portions(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``BLOCK_BYTES``, cut at spaces only."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES) if len(text) - at > BLOCK_BYTES else -1
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` (``array<int>``) of every row of ``docs`` (``doc_id, text``).

    ``tokenizer`` is the path of a tokenizer file, at the same place on every
    machine. No ids are added to a text's own; a null or empty text has none.
    Repeated rows and null ids stay as they are, and other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for rows, texts in blocks(batches, "text"):
            long = len(texts[-1] or b"") > BLOCK_BYTES  # only the last text of a block can be
            ids = encoder.encode(texts[:-1] if long else texts)
            if long:
                ids.append(np.concatenate([encoder.encode([part])[0] for part in _portions(texts[-1])]))
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text`` to rows ``doc_id, ids``: the tokens as the vocabulary writes them, with a space between."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, sizes, flat = _encoder(tokenizer).written
        for batch in batches:
            texts = []
            for ids in batch.column(1):
                ids = np.asarray(ids.values)
                parts = [expand(ids[i:i + BLOCK_BYTES], begins, sizes, flat).tobytes() for i in range(0, len(ids), BLOCK_BYTES)]
                texts.append(b"".join(parts)[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def digest_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode texts, and sum up both: ``doc_id, n_tokens, ids_sha256`` (of the ids with spaces between) ``, decoded_sha256``."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), digest(F.col("text")).alias("decoded_sha256"),
    )


def digest_document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token digests of the table ``documents``.

    ``tokenizer`` defaults to ``TOKENIZER`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    return digest_tokens(read_corpus_table(spark, root, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
