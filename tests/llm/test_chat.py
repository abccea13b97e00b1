"""Formatted conversations against their turns."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feedstats.llm.chat import PART, conversation_digests, format_conversations, read_conversations


def test_odd_texts_come_back(spark):
    # Made-up turns that contain marks, escapes and odd white space.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|turn:user|>\n", None, "", "a<", "|>b", "é" * 9, "<|turn:assistant|>x<|end|>", "$1 \\ \\|"]
    rows = [(c, i, "assistant" if (i + c) % 2 else "user", t) for c in (1, 2) for i, t in enumerate(texts)] + [(3, 0, None, "x"), (4, 0, "a|>b<|", "y"), (None, 0, "user", "z")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv][1:5] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))


def test_attachments_become_numbered_placeholders(spark):
    rows = [(1, 0, "user", [("text", "see <|", None, 0), ("image", None, "a.png", 576), ("audio", None, "b.wav", 40)]), (1, 1, "assistant", [("text", "ok", None, 0)]), (1, 2, "user", [("document", None, "c.pdf", None), ("image", None, "a.png", 576)]), (2, 0, "user", None)]
    out = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>"))
    one, two = out.orderBy("conv_id").collect()
    assert one.formatted == "<|turn:user|>see <\\|<|image:1|><|audio:2|><|end|><|turn:assistant|>ok<|end|><|turn:user|><|document:3|><|image:4|><|end|>"
    assert [tuple(a) for a in one.attachments] == [(1, "image", "a.png", 576), (2, "audio", "b.wav", 40), (3, "document", "c.pdf", None), (4, "image", "a.png", 576)]
    assert one.expanded_tokens == 1192 and two.formatted == "<|turn:user|><|end|>" and two.attachments == []
    assert [r.learned for r in read_conversations(out).orderBy("conv_id").collect()] == [["ok"], []]


def test_unknown_part_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", [("video", None, "x", 1)])], f"conv_id long, turn long, role string, parts array<{PART}>")
    with pytest.raises(Exception, match="unknown part type"):
        format_conversations(turns).collect()
    assert format_conversations(turns.limit(0)).count() == 0
