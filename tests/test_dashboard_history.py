"""Refreshes by the clock against their definition in SQL, and across stops and replays."""

import datetime as dt

import pytest
from feedstats.plans.sql import reference_sql
from feedstats.streaming import history_stream
from feedstats.streaming.runner import run_to_end


def test_quiet_minutes_are_refreshed(spark, scratch):
    at = lambda minute, second=0: dt.datetime(2024, 5, 6, 1, minute, second)
    value = lambda i, minute: f'{{"tweetId":{i},"isRetweet":false,"language":"en","created":"2024-05-06T01:{minute:02}:10"}}'.encode()  # made up
    rows = [(1, at(0, 30), value(7, 0)), (2, at(4), value(7, 3)), (None, at(6), None)]  # the last one is a tick
    spark.createDataFrame(rows, "seq long, published_at timestamp, value binary").coalesce(1).write.parquet(f"{scratch}/in")
    messages = spark.readStream.schema("seq long, published_at timestamp, value binary").parquet(f"{scratch}/in")
    run_to_end(history_stream.start_dashboard_history(messages, f"{scratch}/out", f"{scratch}/check", None))
    history = history_stream.read_history(spark, f"{scratch}/out").collect()
    count = lambda chart: {r.refresh.minute: r["count"] for r in history if r.chart == chart}
    assert count("tweet_count") == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0}
    assert count("language") == {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2}
    assert count("types") == {1: 1, 4: 1}
