"""Remembered pieces of text."""

import numpy as np

from feedstats.llm.pieces import PieceMemory


def test_each_piece_is_learned_once_however_close_the_hashes():
    rng = np.random.default_rng(2)
    # The last 2,000 hashes, made up for this test, compete for the last place of the table and go on at its front.
    known = np.concatenate([rng.integers(1, 2**64, 60_000, dtype=np.uint64), np.uint64(2**64 - 1) - np.arange(2_000, dtype=np.uint64)])
    learned = []
    memory = PieceMemory(np.int32)
    for _ in range(8):
        hashes = rng.choice(known, 40_000)

        def learn(new):
            learned.extend(hashes[new].tolist())
            sizes = (hashes[new] % np.uint64(4)).astype(np.int64)
            return np.repeat((hashes[new] % np.uint64(1_000_003)).astype(np.int32), sizes), sizes

        ids, sizes = memory.encode(hashes, learn)
        assert (sizes == hashes % np.uint64(4)).all()
        assert (ids == np.repeat(hashes % np.uint64(1_000_003), sizes)).all()
    assert len(learned) == len(set(learned)) > 50_000
