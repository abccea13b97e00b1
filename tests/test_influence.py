"""Account scores against a solution by linear equations."""

import numpy as np
import pytest

from feedstats.operators.influence import influence
from feedstats.plans import status_reports


def solve(accounts, links):
    at = {a: i for i, a in enumerate(sorted(accounts))}
    n, move = len(at), np.zeros((len(at), len(at)))
    for a, b in links:
        move[at[b], at[a]] = 1
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    return {a: (sum(t == a for _, t in links), scores[i]) for a, i in at.items()}


def check(rows, accounts, links):
    want = solve(accounts, links)
    assert {r.user_id: r.replied_by for r in rows} == {a: n for a, (n, _) in want.items()}
    assert all(abs(r.score / want[r.user_id][1] - 1) < 1e-3 for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_of_the_statuses(spark, request, folder):
    root = request.getfixturevalue(folder)
    accounts, links = set(), set()
    for r in status_reports.statuses(spark, root).select("user.id", "in_reply_to_user_id").collect():
        target = None if r[1] == -1 else r[1]
        accounts |= {r[0], target} - {None}
        if None not in (r[0], target) and r[0] != target:
            links.add((r[0], target))
    check(status_reports.influential_accounts(spark, root).collect(), accounts, links)


def test_circles_and_hubs(spark):
    links = {(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), *((i, 1) for i in range(10, 60)), (7, 8), (7, 1), (8, 9)}
    accounts = {a for link in links for a in link} | {100}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    check(influence(frame([(a,) for a in accounts], "user_id long"), frame(list(links), "source long, target long")).collect(), accounts, links)
    alone = influence(frame([(1,), (2,)], "user_id long"), frame([], "source long, target long")).collect()
    assert [(r.replied_by, r.score) for r in alone] == [(0, 0.5)] * 2
    assert influence(frame([], "user_id long"), frame([], "source long, target long")).count() == 0
