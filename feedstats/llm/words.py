"""Words of many texts at once, as numpy arrays over one byte buffer.

Spark deals the documents out; inside a task each Arrow batch is cut into
blocks of half a megabyte (a longer text is a block of its own), and a block's
words are found and hashed without a Python loop over words.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``, so a UTF-8
word stays whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Odd multiplier of the rolling hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_EXACT = np.random.default_rng(20240506).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, BLOCK_BYTES + BLOCK_BYTES // 4)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = np.uint64(_BASE_INVERSE)
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: byte spans in ``buf`` and each text's range of words."""

    buf: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # text i has the words first[i] up to first[i + 1]

    @property
    def text_of(self) -> np.ndarray:
        """Number of the text each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` treats A-Z as a-z."""
        values = _LOWER if lower else _EXACT
        powers, inverses = _power_tables(len(self.buf) + 1)
        total = np.empty(len(self.buf) + 1, dtype=np.uint64)
        total[0] = 0
        np.cumsum(values[self.buf] * powers[: len(self.buf)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverses[self.start])


def split_words(texts: list[bytes | None], between: Callable[[np.ndarray], np.ndarray] = _WHITE.__getitem__) -> Words:
    """Find the words of ``texts``; a null text has none.

    ``between`` marks the bytes that lie between words; newlines must be among them.
    """
    buf = np.frombuffer(b"\n" + b"\n".join(t or b"" for t in texts) + b"\n", dtype=np.uint8)
    white = between(buf)
    start = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    end = np.flatnonzero(~white[:-1] & white[1:]) + 1
    ends = np.cumsum([len(t or b"") + 1 for t in texts], dtype=np.int64)
    first = np.concatenate([[0], np.searchsorted(start, ends, side="right")]).astype(np.int64)
    return Words(buf, start, end, first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each word on.

    The last ``size - 1`` positions are cut off; windows that cross from one
    text into the next are the caller's to leave out (see ``window_starts``).
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out *= np.uint64(_BASE)
        out += hashes[j:j + n]
    return mix(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Word positions at which a window of ``size`` words lies within one text."""
    keep = np.ones(int(words.first[-1]), dtype=bool)
    last = words.first[1:]
    for back in range(1, size):
        at = last - back
        keep[at[at >= words.first[:-1]]] = False
    return np.flatnonzero(keep)


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut record batches into slices whose ``text`` column holds about ``size`` bytes.

    Yields each slice with its texts as a list. No text is cut.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
        at, held = 0, 0
        for i, value in enumerate(texts):
            held += len(value or b"") + 1
            if held >= size:
                yield batch.slice(at, i + 1 - at), texts[at:i + 1]
                at, held = i + 1, 0
        if at < len(texts):
            yield batch.slice(at), texts[at:]
