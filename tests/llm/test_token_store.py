"""Stored token ids against the tokenizer's own."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedstats.llm import token_store
from feedstats.llm.storage import read_corpus_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER)


def expected(rows):
    tokenizer, start, out = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def test_equals_the_tokenizer_on_the_documents(spark, sf01):
    rows = [tuple(r) for r in read_corpus_table(spark, sf01, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, token_store.store_document_tokens(spark, sf01).collect())) == expected(rows)


def test_odd_rows(spark):
    texts = [None, "", " ", "a", " a", "a ", "a  b", "a   b", "a \n  b", "a\t \tb", "a  b", "!!! it's 12 <|endoftext|> x", "x " * 40_000, "ß\n\nß ß", "a\n b \nc"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, part int, symbols string")
    assert sorted(map(tuple, token_store.store_tokens(spark, docs).collect())) == expected(rows)
    assert token_store.store_tokens(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_white_space_never_changes_the_ids(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(["a", "be", "1", ".", " ", " ", "\n", "\t", " ", "é"]) for _ in range(30)) for _ in range(200)]
    tokenizer = Tokenizer.from_file(PATH)
    assert [i.tolist() for i in token_store.PieceEncoder(PATH).encode([t.encode() for t in texts])] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_encoded_together_keep_their_ids():
    rng = random.Random(3)
    parts = ["a", "Be", "12", "'s", ".", "\n", "é", "<|endoftext|>", "日本"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 5))).strip("\n") for _ in range(9)) + rng.choice(["", " ", "\n"]) for _ in range(800)]
    encoder, tokenizer = token_store.PieceEncoder(PATH), Tokenizer.from_file(PATH)
    for some in (texts[:400], texts[300:]):
        assert [i.tolist() for i in encoder.encode([t.encode() for t in some])] == [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]


def test_blocks_shrink_and_open_at_any_document():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 50_000, 12).astype(np.uint16) for _ in range(40)]
    docs = [np.concatenate([phrases[i] for i in rng.integers(0, 40, n)]) for n in rng.integers(1, 60, 300)]
    row = token_store.write_block(0, 0, list(range(300)), docs, 50_257)
    assert len(row["symbols"]) < 2 * sum(map(len, docs)) / 4
    reader = token_store.BlockReader(row)
    assert all((reader.document(i) == docs[i]).all() for i in (299, 0, 150))


def test_tasks_keep_to_their_core(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    token_store._encoder.cache_clear()
    token_store._encoder(PATH)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
