"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with the assistant's. Each turn may be
kept (K), get another role (R) or be deleted (D), and empty turns may be
inserted (I). Of the cheapest repairs, the one whose letters come first in ASCII
order is taken.

The search is a depth-first branch and bound. It runs over stretches of
``STRETCH`` turns: what precedes a stretch is represented by the best edits for
each role it may end with, at most four. So a conversation of any length is
read as a stream, with a few running digests in place of its texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

STRETCH = 256
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow an initial
FULL = {"", "a"}  # where a conversation may end
# Costlier by more than this, a way to end a stretch never becomes the best one:
# two inserted turns lead from any other to the same role, or three delete what only a beginning can keep.
SLACK = 2 * COST["I"] + COST["D"]


@functools.lru_cache(maxsize=10_000)
def _steps(turn: str) -> dict[str, list[tuple[str, str, int]]]:
    """What can be done with a turn after each role: letter, role that follows, cost."""
    out = {role: [("D", role, COST["D"])] for role in NEXT}
    if turn != "!":
        extra = TRUNCATED * turn.endswith("~")
        for role in NEXT:
            for new in NEXT[role]:
                if turn[0] == new:
                    out[role].append(("K", new, COST["K"] + extra))
                elif new in ROLES:
                    out[role].append(("R", new, COST["R"] + extra))
    return out


def _with_inserted(rest: dict[str, int]) -> dict[str, int]:
    """Lower the costs where one or two inserted turns lead to a cheaper role."""
    for _ in range(2):
        rest = {role: min([cost, *(COST["I"] + rest[new] for new in NEXT[role] if new in ROLES)]) for role, cost in rest.items()}
    return rest


@functools.lru_cache(maxsize=100_000)
def search(turns: tuple[str, ...], last: str, closing: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of ``turns`` after a turn with the initial ``last``, as cost and letters by the initial they end with.

    A turn is its role's initial with ``~`` behind it if it is truncated, or
    ``!`` if it must go. ``closing`` wants the best full ending only.
    """
    steps = [_steps(turn) for turn in turns]
    # Least cost of what is still to come after a turn and a role, leaving the letters aside.
    bounds = [_with_inserted({role: 0 if not closing or role in FULL else 1 << 40 for role in NEXT})]
    for step in reversed(steps):
        bounds.append(_with_inserted({role: min(cost + bounds[-1][new] for _, new, cost in step[role]) for role in NEXT}))
    bounds.reverse()
    limit = bounds[0][last] + (0 if closing else SLACK)
    best: dict[tuple[int, str], tuple[int, str]] = {}  # for every place and role, the best edits that lead there
    incumbent = (1 << 60, "")
    stack = [(0, last, 0, "")]
    while stack:
        at, role, cost, letters = stack.pop()
        if cost + bounds[at][role] > min(limit, incumbent[0] + SLACK * (not closing)) or (at, role) in best and best[at, role] <= (cost, letters):
            continue
        best[at, role] = (cost, letters)
        if at == len(turns) and (not closing or role in FULL):
            incumbent = min(incumbent, (cost, letters))
        following = [(at, new, cost + COST["I"], letters + "I") for new in NEXT[role] if new in ROLES]
        if at < len(turns):
            following += [(at + 1, new, cost + more, letters + letter) for letter, new, more in steps[at][role]]
        # The first in ASCII order is looked at first, so of equally cheap repairs the first found is the one wanted.
        stack += sorted(following, key=lambda node: node[3], reverse=True)
    return {role: found for (at, role), found in best.items() if at == len(turns) and (not closing or role in FULL)}


class Repair:
    """One conversation, turn by turn."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before = 0, None
        self.least = self.most = None
        self.distinct = 0
        self.held: list[tuple[str, str, str]] = []
        # By the last role's initial: cost, letters and the digest of the repaired turns.
        self.ways = {"": (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None) -> None:
        if role is None and text is None:
            return
        role, text = role or "", text or ""
        if turn is not None and turn != self.most:
            self.least, self.most, self.distinct = turn if self.least is None else self.least, turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        initial = role[:1] if role[:1] in NEXT and role else "?"
        if len(self.held) == STRETCH:
            self._advance(closing=False)
        self.held.append(("!" if fault in ("blank", "duplicate") else initial + "~" * (fault == "truncated"), role, text))

    def _advance(self, closing: bool) -> None:
        shape, ways = tuple(turn[0] for turn in self.held), {}
        for last, (cost, letters, _) in self.ways.items():
            for role, (more, own) in search(shape, last, closing).items():
                way = (cost + more, letters + own, last, own)
                ways[role] = min(ways.get(role, way), way)
        if closing:
            ways = dict([min(ways.items(), key=lambda item: item[1])])
        self.ways = {role: (cost, letters, self._write(last, own)) for role, (cost, letters, last, own) in ways.items()}
        self.held = []

    def _write(self, last: str, letters: str) -> hashlib._hashlib.HASH:
        """The digest of the turns repaired so far with those of this stretch, one turn to a line."""
        digest, first = self.ways[last][2].copy(), last == ""
        turns = iter(self.held)
        for letter in letters:
            _, role, text = next(turns) if letter != "I" else ("", "", "")
            if letter == "D":
                continue
            last = role[0] if letter == "K" else NEXT[last][-1]
            digest.update(("" if first else "\n").encode() + f"{role if letter == 'K' else ROLES[last]}:{text}".encode())
            first = False
        return digest

    def result(self) -> dict:
        self._advance(closing=True)
        (cost, letters, digest), = self.ways.values()
        gaps = self.most - self.least + 1 - self.distinct if self.distinct else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": letters, "repaired_sha256": digest.hexdigest()}


SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``); one row for each.

    Returns ``conv_id, gaps`` (turn numbers missing between the first and the
    last) ``, blank, duplicate, truncated`` (turns by their first fault)
    ``, illegal`` (neighbouring roles out of order) ``, cost, audit`` (letters of
    the edits) ``, repaired_sha256`` (``role:text`` of the repaired turns, one
    to a line).

    Turns stand by ``turn``, nulls first, equal ones by role and text. A null
    or empty text is blank, and a turn whose role begins with none of s, u and
    a can't be kept as it is. A row with neither role nor text is no turn; a
    conversation of only such rows has an empty repair. Null ids form one
    conversation. Other columns are not read.
    """
    visible = r"[^\x20\x09-\x0D]"
    end = F.regexp_extract("text", visible + r"(?=[\x20\x09-\x0D]*\z)", 0)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    # Dealt out once: the windows and the order below need no other exchange.
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id").withColumn("seen", seen)
    fault = F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("fault", F.when(F.col("text").isNull(), "blank").otherwise(fault))
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen").drop("seen")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (field.split() for field in SCHEMA.split(", "))])
        current, open_, done = None, None, []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if open_ is None or conv_id != current:
                    if open_:
                        done.append({"conv_id": current} | open_.result())
                    current, open_ = conv_id, Repair()
                open_.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
        if open_:
            yield pa.RecordBatch.from_pylist([{"conv_id": current} | open_.result()], schema=schema)

    return rows.mapInArrow(repair, SCHEMA)
