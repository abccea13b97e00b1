"""Conversations joined by quotes, and messages repaired for the store."""

import datetime as dt
import random

import pytest

from feedstats.operators.components import connected_components
from feedstats.plans import store_reports
from feedstats.plans.sql import reference_sql


def groups(links):
    """Sets of joined ids, by merging them one link at a time."""
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    return group


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_threads_equal_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    posts = {r.tweet_id: r for r in store_reports.latest_posts(spark, root).collect()}
    linked = groups((i, r.quoted_status_id) for i, r in posts.items() if r.quoted_status_id not in (None, -1, i))
    want = set()
    for ids in {id(g): g for g in linked.values()}.values():
        stored = [i for i in ids if i in posts]
        times = [posts[i].created for i in stored if posts[i].created]
        if len(stored) > 1:
            want.add((min(stored), len(stored), min(times, default=None), max(times, default=None)))
    assert set(map(tuple, store_reports.quote_threads(spark, root).collect())) == want


def test_chains_circles_and_stars(spark):
    rng = random.Random(4)
    order = rng.sample(range(1000), 300)
    links = list(zip(order, order[1:])) + [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2003), (None, 7)] + [(3000 + i, 5000) for i in range(90)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups((a, b) for a, b in links if a is not None and a != b)
    assert found == {i: min(g) for i, g in want.items()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
