"""Repaired conversations against a search over all edits."""

import hashlib
import random
import re

import pytest

from feedstats.llm import turn_repair
from feedstats.llm.storage import read_corpus_table

WHITE = " \t\n\v\f\r"


def plain_repair(rows):
    """Every way to edit (turn, role, text), kept by the roles' initials so far and cut to the best for each last role."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, ways = set(), [], {"": (0, "", [])}

    def put(into, role, way):
        into[role] = min(into.get(role, way), way)

    def insert(ways):
        for _ in range(3):
            for last, (cost, audit, out) in list(ways.items()):
                role = "a" if last == "u" else "u"
                put(ways, role, (cost + 2, audit + "I", out + [{"u": "user", "a": "assistant"}[role] + ":"]))
        return ways

    ways = insert(ways)
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        after = {}
        for last, (cost, audit, out) in ways.items():
            put(after, last, (cost + 3, audit + "D", out))
            if fault in ("", "truncated"):
                for new, name in (("s", "system"), ("u", "user"), ("a", "assistant")):
                    if re.fullmatch("s?u?|s?u?(au)*|s?(ua)*", last + new) and not (last == "" and new == "a") and last + new not in ("as", "us", "ss", "sa"):
                        if role[:1] == new:
                            put(after, new, (cost + (fault != ""), audit + "K", out + [f"{role}:{text}"]))
                        elif new != "s":
                            put(after, new, (cost + 2 + (fault != ""), audit + "R", out + [f"{name}:{text}"]))
        ways = insert(after)
    cost, audit, out = min(way for last, way in ways.items() if last in ("", "a"))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def check(spark, conversations):
    """Made-up conversations, as lists of (turn, role, text)."""
    rows = [(i, *row, "x", 1) for i, turns in enumerate(conversations) for row in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, seen int")
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_conversations(table).collect()}
    assert got == {i: plain_repair(turns) for i, turns in enumerate(conversations) if turns}


def test_random_conversations(spark):
    rng = random.Random(1)
    texts = ["Yes.", "No!", "why", "", " \n", "Well? \t", "a", "B.", "日本."]
    turn = lambda: (rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", " "]), rng.choice(texts))
    check(spark, [[turn() for _ in range(rng.randint(1, 9))] for _ in range(1500)])


def test_long_conversations(spark, monkeypatch):
    rng = random.Random(2)
    some = lambda roles, n: [(i, roles[i % len(roles)] if rng.random() < 0.9 else rng.choice(["user", "system", "tool"]), f"{i}" + rng.choice(["."] * 9 + [""])) for i in range(n)]
    check(spark, [some(["user", "assistant"], 3000), some(["user"], 700), some(["assistant"], 700), some(["system"], 600), some(["assistant", "user", "user"], 256), some(["tool"], 257)])


def test_rows_that_are_no_turns(spark):
    table = spark.createDataFrame([(1, 0, None, None), (1, None, None, None), (None, 1, None, "Hello."), (None, 2, "assistant", None)], "conv_id long, turn long, role string, text string")
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table).collect()}
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "", empty)
    assert (got[None].blank, got[None].cost, got[None].audit) == (1, 6, "DD")
    assert turn_repair.repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_conversation_tables(spark, request, folder):
    table = read_corpus_table(spark, request.getfixturevalue(folder), "conversations")
    held = {}
    for conv_id, *row in table.fillna({"role": " ", "text": " "}).select("conv_id", "turn", "role", "text").collect():
        held.setdefault(conv_id, []).append(tuple(row))
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_conversations(table.fillna({"role": " ", "text": " "})).collect()}
    assert got == {i: plain_repair(turns) for i, turns in held.items()}
