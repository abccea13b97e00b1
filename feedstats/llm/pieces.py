"""Token ids of pieces of text that a worker has met before, found by the pieces' hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def expand(rows: np.ndarray, begins: np.ndarray, sizes: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """Put ``flat[begins[r]:begins[r] + sizes[r]]`` for each ``r`` of ``rows`` in a row."""
    size = sizes[rows]
    ends = np.cumsum(size)
    return flat[np.repeat(begins[rows] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class PieceMemory:
    """Ids by 64-bit hash, as arrays, so that a million pieces take some tens of megabytes.

    A hash's place in the table is given by its first bits; if that is taken, it
    has the next free one. With more than ``most`` pieces the memory starts
    afresh, which bounds it and changes no result.
    """

    def __init__(self, kind: type, most: int = 1_000_000) -> None:
        self.kind, self.most = kind, most
        self._forget()

    def _forget(self) -> None:
        self._make_table(16)
        self.begins, self.sizes = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=self.kind)

    def _make_table(self, bits: int) -> None:
        self.bits = bits
        self.hashes = np.zeros(1 << bits, dtype=np.uint64)  # 0: a free place
        self.row = np.zeros(1 << bits, dtype=np.int32)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, -1 for those not in the table."""
        at = self._places(hashes)
        held = self.hashes[at]
        rows = np.where(held == hashes, self.row[at], -1)
        left = np.flatnonzero((held != hashes) & (held != 0))
        at = at[left]
        while len(left):
            at = (at + 1) & (len(self.hashes) - 1)
            held, sought = self.hashes[at], hashes[left]
            hit = held == sought
            rows[left[hit]] = self.row[at[hit]]
            on = ~hit & (held != 0)
            left, at = left[on], at[on]
        return rows

    def _add(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Put distinct hashes that are not in the table there."""
        at = self._places(hashes)
        while len(hashes):
            free = self.hashes[at] == 0
            self.hashes[at[free]] = hashes[free]
            # Of several hashes for one free place, the last has got it.
            placed = self.hashes[at] == hashes
            self.row[at[placed]] = rows[placed]
            hashes, rows, at = hashes[~placed], rows[~placed], (at[~placed] + 1) & (len(self.hashes) - 1)

    def _make_room(self, pieces: int) -> None:
        """Keep at least three of eight places free."""
        bits = self.bits
        while 8 * pieces > 5 << bits:
            bits += 1
        if bits > self.bits:
            used = self.hashes != 0
            hashes, rows = self.hashes[used], self.row[used]
            self._make_table(bits)
            self._add(hashes, rows)

    def encode(self, hashes: np.ndarray, learn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and how many each piece has.

        ``learn`` gets the positions of pieces that are new, each once, and
        returns their ids in the same form.
        """
        if len(self.sizes) > self.most:
            self._forget()
        hashes = np.maximum(hashes, np.uint64(1))
        rows = self._find(hashes)
        new = np.flatnonzero(rows < 0)
        if len(new):
            distinct, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            ids, sizes = learn(new[first])
            fresh = len(self.sizes) + np.arange(len(sizes))
            rows[new] = fresh[inverse]
            self._make_room(len(self.sizes) + len(sizes))
            self._add(distinct, fresh)
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        return expand(rows, self.begins, self.sizes, self.ids), self.sizes[rows]
