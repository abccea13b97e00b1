"""Topic reports against their DuckDB statements, on the sample and odd tables."""

import pytest
from pyspark.sql import functions as F
from feedstats.plans import topic_reports
from feedstats.plans.sql import reference_sql

REPORTS = [
    "decode_messages",
    "classify_types",
    "classify_types_strict",
    "extract_platforms",
    "build_tweet_types",
    "build_platform_types",
    "build_languages",
    "reject_messages",
    "hourly_reject_rates",
    "type_counts_uncollapsed",
    "late_messages",
    "late_message_minutes",
    "redelivered_posts",
    "dashboard_from_topic",
    "backfill_store",
]


def test_backfill_store_is_repeatable(spark, sf001, scratch):
    first = sorted(topic_reports.backfill_store(spark, sf001, target=scratch).collect())
    second = sorted(topic_reports.backfill_store(spark, sf001, target=scratch).collect())
    assert first == second


def test_types_equal_union_of_filters(spark, sf001):
    from feedstats.operators import classify

    decoded = topic_reports.decoded_messages(spark, sf001)
    one_scan = classify.tweet_types(decoded, keep=[]).select("created", "type")
    union = (
        classify.retweets(decoded)
        .unionByName(classify.replies(decoded))
        .unionByName(classify.quotes(decoded))
        .unionByName(classify.regular_tweets(decoded))
    )
    assert sorted(one_scan.collect(), key=repr) == sorted(union.collect(), key=repr)
    plan = one_scan._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
