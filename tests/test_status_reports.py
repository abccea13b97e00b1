"""Status reports against DuckDB statements, sketches against exact answers."""

import json

import pytest

from compare import assert_same, duck
from feedstats.plans import status_reports
from feedstats.plans.sql import reference_sql

REPORTS = [
    "flatten_statuses",
    "track_keywords",
    "term_minute_counts",
    "recent_type_counts_from_statuses",
    "batch_row_index",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(status_reports, name)(spark, root)
    assert_same(df, duck(root), reference_sql(name))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_statuses_round_trip(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    out = status_reports.backfill_statuses(spark, root, target=scratch)
    rows = {r.seq: r for r in out.collect()}
    con = duck(root)
    want = {r[0]: r for r in con.execute(reference_sql("track_keywords")).fetchall()}
    assert set(rows) == set(want)
    flat = {r.seq: r for r in status_reports.flatten_statuses(spark, root).collect()}
    for seq, r in rows.items():
        f = flat[seq]
        assert r.key == str(f.tweet_id)
        for c in ["tweet_id", "user", "is_retweet", "reply_user_id", "quoted_status_id", "country_code", "source", "text", "language", "created"]:
            assert r[c] == f[c], (seq, c)
        obj = json.loads(r.value)
        assert list(obj) == ["tweetId", "user", "isRetweet", "replyUserId", "quotedStatusId", "countryCode", "source", "text", "language", "created"]
        assert obj["created"].endswith("Z")
    # a rerun replaces the topic's content rather than appending to it
    again = status_reports.backfill_statuses(spark, root, target=scratch)
    assert again.count() == len(rows)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_lag_quantiles_within_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.hour.replace(tzinfo=None): r for r in status_reports.ingest_lag_quantiles(spark, root).collect()}
    con = duck(root)
    lags = con.execute(
        "SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS h, "
        "(epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag FROM raw_statuses"
    ).fetchall()
    by_hour = {}
    for h, lag in lags:
        by_hour.setdefault(h, []).append(lag)
    assert set(got) == set(by_hour)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        r = got[h]
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert est in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_users_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.lang: r.users for r in status_reports.approx_distinct_users_per_language(spark, root).collect()}
    exact = dict(duck(root).execute('SELECT lang, count(DISTINCT "user".id) FROM raw_statuses GROUP BY lang').fetchall())
    assert set(got) == set(exact)
    for lang, n in exact.items():
        assert abs(got[lang] - n) <= 0.05 * n


def test_guess_language_holdout_accuracy(spark, sf01):
    out = status_reports.guess_language(spark, sf01)
    rows = out.collect()
    held = [r for r in rows if r.lang is not None and r.lang != "und"]
    assert held
    assert sum(r.lang == r.predicted for r in held) >= 0.9 * len(held)
    codes = {r[0] for r in duck(sf01).execute("SELECT DISTINCT lang FROM raw_statuses WHERE lang IS NOT NULL AND lang <> 'und' AND seq % 10 <> 0").fetchall()}
    assert {r.predicted for r in rows} <= codes
    seqs = {r[0] for r in duck(sf01).execute("SELECT seq FROM raw_statuses WHERE seq % 10 = 0 AND lang <> 'und' OR lang IS NULL OR lang = 'und'").fetchall()}
    assert {r.seq for r in rows} == seqs


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_term_share_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(status_reports.term_share(spark, root), duck(root), reference_sql("term_share"))
