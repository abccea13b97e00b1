"""Reports read only the columns and the times that they need."""

import pytest

from feedstats.plans import store_reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", ["recent_post_count", "post_count_series", "refresh_dashboard", "dashboard_payload", "store_write_health"])
def test_counting_posts_reads_no_texts(spark, sf001, report):
    assert "tweet_text" not in plan_of(getattr(store_reports, report)(spark, sf001))


def test_last_minute_counts_push_their_time_bound(spark, sf001):
    plan = plan_of(store_reports.recent_type_counts(spark, sf001))
    assert "GreaterThanOrEqual(created" in plan and "LessThan(created" in plan


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError, match="post_writes"):
        store_reports.recent_post_count(spark, scratch)
