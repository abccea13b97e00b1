"""Merged token ids and decoded texts against the tokenizer's own."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from feedstats.llm import word_bpe
from feedstats.llm.storage import read_corpus_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER)
ODD = [
    None, "", " ", "\n\t", "a", " A ", "don't 'tis CAN'T've '", "1234 x12y3", "<|endoftext|>", "É<|startoftext|><|endoftext|> <|endoftext|", "aaa aaaaa aaaaaaaa",
    "Éé ́a", "a b ́c　　d", "a\x1cb\x1fc\x85d\x00e", "ΑΣ ΑΣΑ İI ß", "日本語のテキスト、タイ語ภาษาไทย", "😍😍😍😍😍😍😍😍😍 👩‍👩‍👧", "</w> w</w>", "!!!...!?!",
]


def library_digests(rows):
    tokenizer = Tokenizer.from_file(PATH)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = [e.ids for e in tokenizer.encode_batch([text or "" for _, text in rows], add_special_tokens=False)]
    return [(key, len(i), digest(" ".join(map(str, i))), digest(tokenizer.decode(i, skip_special_tokens=False))) for (key, _), i in zip(rows, ids)]


def test_equals_the_library_on_the_documents(spark, sf01):
    rows = [tuple(r) for r in read_corpus_table(spark, sf01, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, word_bpe.digest_document_tokens(spark, sf01).collect())) == sorted(library_digests(rows))


def test_odd_rows(spark):
    rng = random.Random(5)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60_000))  # one word
    texts = ODD + ODD[:4] + [letters, "Many words, and é. " * 70_000]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, ids string, n_tokens int")
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(map(tuple, word_bpe.digest_tokens(docs, PATH).collect()), key=key) == sorted(library_digests(rows), key=key)
    assert word_bpe.digest_tokens(docs.limit(0), PATH).count() == 0


@pytest.mark.parametrize("seed", range(10))
def test_any_mixture_of_characters(seed):
    rng = random.Random(seed)
    parts = ["a", "Be", "the", "ing", "1", "'s", "'", ".", " ", "\n", " ", "é", "́", "Σ", "日", "<|endoftext|>", "<", "_", "-"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    encoder, tokenizer = word_bpe.WordEncoder(PATH), Tokenizer.from_file(PATH)
    encoder.memory.most = 200  # forget often
    for some in (texts[:200], texts[100:]):
        assert [i.tolist() for i in encoder.encode([t.encode() for t in some])] == [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]
