"""Store reports against their DuckDB statements, on the sample and odd tables."""

import pytest

from compare import assert_same, duck
from feedstats.plans import store_reports
from feedstats.plans.sql import reference_sql

REPORTS = [
    "collapse_tweet_types",
    "collapse_platform_types",
    "collapse_languages",
    "latest_posts",
    "recent_type_counts",
    "recent_post_count",
    "platform_counts",
    "language_counts",
    "platform_share",
    "language_share",
    "type_series",
    "post_count_series",
    "refresh_dashboard",
    "platform_minute_series",
    "language_minute_series",
    "hourly_post_summary",
    "trending_words",
]


def test_shares_sum_to_100(spark, sf01):
    rows = store_reports.language_share(spark, sf01).collect()
    assert abs(sum(r.pct for r in rows) - 100.0) <= 0.05 * len(rows) + 1e-9


def test_recent_post_count_empty_window(spark, sf001):
    rows = store_reports.recent_post_count(spark, sf001, as_of="2000-01-01T00:00:00").collect()
    assert [(r.timestamp, r["count"]) for r in rows] == [(None, 0)]


def test_collapse_is_idempotent(spark, sf01):
    from feedstats.operators.store import collapse_by_key

    once = store_reports.collapse_platform_types(spark, sf01)
    twice = collapse_by_key(once, "platform")
    assert sorted(once.collect()) == sorted(twice.select("platform", "created").collect())


def test_uncollapsed_counts_count_every_storable_write(spark, sf01):
    from compare import duck

    got = {r.platform: r["count"] for r in store_reports.platform_counts(spark, sf01, collapse=False).collect()}
    want = dict(
        duck(sf01)
        .execute("SELECT platform, count(*) FROM platform_marks WHERE created IS NOT NULL AND platform <> '' GROUP BY platform")
        .fetchall()
    )
    assert got == want
    collapsed = {r.platform: r["count"] for r in store_reports.platform_counts(spark, sf01).collect()}
    assert all(collapsed[k] <= v for k, v in got.items())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_store_write_health_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(store_reports.store_write_health(spark, root), duck(root), reference_sql("store_write_health"))
