"""Edge cases of labels, platforms, JSON decoding and store resolution, on
rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats import schemas
from feedstats.functions.text import extract_platform
from feedstats.operators import classify, keywords, store
from feedstats.operators.decode import decode_messages

TYPE_CASES = [
    (False, -1, -1, {"Regular tweet"}),
    (False, 5, -1, {"Reply", "Regular tweet"}),
    (False, -1, 7, {"Quote", "Regular tweet"}),
    (False, 5, 7, {"Reply", "Quote", "Regular tweet"}),
    (True, -1, -1, {"Retweet", "Regular tweet"}),
    (True, 5, -1, {"Retweet", "Reply", "Regular tweet"}),
    (True, -1, 7, {"Retweet", "Quote", "Regular tweet"}),
    (True, 5, 7, {"Retweet", "Reply", "Quote"}),
    (True, None, None, {"Retweet"}),
    (None, -1, None, {"Regular tweet"}),
    (None, None, None, set()),
]


def test_type_labels_overlap(spark):
    rows = [(i, rt, rp, q, dt.datetime(2024, 1, 1)) for i, (rt, rp, q, _) in enumerate(TYPE_CASES)]
    df = spark.createDataFrame(rows, "seq long, is_retweeted boolean, reply_user_id long, quoted_status_id long, created timestamp")
    got = {}
    for r in classify.tweet_types(df).collect():
        got.setdefault(r.seq, set()).add(r.type)
    for i, (*_, want) in enumerate(TYPE_CASES):
        assert got.get(i, set()) == want, TYPE_CASES[i]


def test_strict_regular_only_for_plain_posts(spark):
    rows = [(i, rt, rp, q, dt.datetime(2024, 1, 1)) for i, (rt, rp, q, _) in enumerate(TYPE_CASES)]
    df = spark.createDataFrame(rows, "seq long, is_retweeted boolean, reply_user_id long, quoted_status_id long, created timestamp")
    regular = {r.seq for r in classify.tweet_types(df, strict=True).filter("type = 'Regular tweet'").collect()}
    assert regular == {0}


PLATFORM_CASES = [
    ('<a href="a">R&amp;D</a>', "R&amp;D"),
    ('<a href="a">A</a> <a href="b">B</a>', 'A</a> <a href="b">B'),
    ("web", ""),
    ("", ""),
    ('<a href="a"></a>', ""),
    ('<A HREF="a">Up</A>', ""),
    ('<a rel="x" href="a">Z</a>', ""),
    ('<a href="a">line\nbreak</a>', ""),
    ('<a href="a">  Padded Name </a>', "  Padded Name "),
    (None, None),
]


def test_platform_extraction(spark):
    df = spark.createDataFrame([(s,) for s, _ in PLATFORM_CASES], "source string")
    got = [r[0] for r in df.select(extract_platform("source")).collect()]
    assert got == [want for _, want in PLATFORM_CASES]


# Message values made up for the test, including deliberately malformed ones.
JSON_CASES = [
    ('{"tweetId":1,"user":"a","created":"2024-05-06T00:00:00.581278"}', 1, "a", dt.datetime(2024, 5, 6, 0, 0, 0, 581278)),
    ('{"tweetId":"x","user":7,"created":"2024-05-06 00:00:01"}', None, "7", dt.datetime(2024, 5, 6, 0, 0, 1)),
    ('{"tweetId":2,"created":"2024-05-06T00:02"}', 2, None, dt.datetime(2024, 5, 6, 0, 2)),
    ('{"tweetId":3,"created":"2024-05-06T00:00:00.123456789"}', 3, None, dt.datetime(2024, 5, 6, 0, 0, 0, 123456)),
    ('{"tweetId":4,"created":"2024-05-06T02:00:00+02:00"}', 4, None, dt.datetime(2024, 5, 6, 0, 0)),
    ('{"tweetId":5,"created":"2024-05-06T00:00:00Z"}', 5, None, dt.datetime(2024, 5, 6, 0, 0)),
    ('{"tweetId":6,"created":"not-a-time"}', 6, None, None),
    ('{"TweetId":7,"Created":"2024-05-06T00:00:00"}', None, None, None),
    ('  {"tweetId":8}  ', 8, None, None),
    ('{"tweetId":1553000000000000001}', 1553000000000000001, None, None),
    ('{"tweetId":9,"user":"b","created":"2024-05-06T0', None, None, None),
    ('[{"tweetId":10}]', None, None, None),
    ("{}", None, None, None),
    ("", None, None, None),
    ("not json", None, None, None),
    (None, None, None, None),
]


def test_decode_is_permissive(spark):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, (v, *_) in enumerate(JSON_CASES)]
    df = spark.createDataFrame(rows, "seq long, value binary")
    got = {r.seq: r for r in decode_messages(df).collect()}
    for i, (_, tid, user, created) in enumerate(JSON_CASES):
        r = got[i]
        assert (r.tweet_id, r.user, r.created) == (tid, user, created), JSON_CASES[i]
    assert decode_messages(df).columns == ["seq"] + schemas.STORED_COLUMNS


def test_latest_by_key_replaces_every_column(spark):
    rows = [
        (1, "a", "en", dt.datetime(2024, 1, 1, 0, 0, 0, 1500), 0, 10),
        (1, None, None, dt.datetime(2024, 1, 1, 0, 5), 1, 5),
        (2, "b", "es", dt.datetime(2024, 1, 1), 0, 3),
        (2, "b", "es", dt.datetime(2024, 1, 1), 0, 3),
        (None, "c", "fr", None, 2, 1),
    ]
    df = spark.createDataFrame(rows, "tweet_id long, user string, language string, created timestamp, batch_id long, seq long")
    for c in ["is_retweeted", "reply_user_id", "quoted_status_id", "country_code", "source", "tweet_text"]:
        df = df.withColumn(c, F.lit(None).cast("boolean" if c == "is_retweeted" else "long" if c.endswith("_id") else "string"))
    got = {r.tweet_id: r for r in store.latest_posts(df).collect()}
    assert set(got) == {1, 2}
    assert got[1].user is None and got[1].created == dt.datetime(2024, 1, 1, 0, 5)
    assert got[2].created == dt.datetime(2024, 1, 1)
    again = store.latest_posts(store.latest_posts(df).withColumn("batch_id", F.lit(0)).withColumn("seq", F.lit(0)))
    assert sorted(again.collect()) == sorted(store.latest_posts(df).collect())


def test_collapse_merges_milliseconds_and_drops_rejects(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 100)
    rows = [(t0, "Web", 0), (t0.replace(microsecond=900), "Web", 1), (t0, "web", 0), (t0, "", 0), (None, "Web", 0), (t0, None, 2)]
    df = spark.createDataFrame(rows, schemas.mark_schema("platform"))
    got = sorted(tuple(r) for r in store.collapse_by_key(df, "platform").collect())
    assert got == [("Web", dt.datetime(2024, 1, 1)), ("web", dt.datetime(2024, 1, 1))]
    assert store.rejected_marks(df, "platform").count() == 3


@pytest.mark.parametrize("others", [0, 1500])
def test_keyword_matching(spark, others):
    # Terms and texts made up for the test.
    terms = spark.createDataFrame(
        [(1, "nimbusphone", True), (2, " #NimbusPhone ", True), (3, "nimbus phone", True), (4, "zephyr", False), (5, "???", True), (6, "Café", True)]
        + [(100 + i, f"other term {i}", True) for i in range(others)],
        "term_id long, term string, active boolean",
    )
    texts = [
        (1, "My NimbusPhone!"),
        (2, "nimbusphones are great"),
        (3, "the nimbus phone, again"),
        (4, "nimbus and phone"),
        (5, "zephyr pad"),
        (6, "un café noir"),
        (7, "un cafe noir"),
        (8, "#nimbusphone nimbus phone"),
        (9, "x" * 3000 + " nimbusphone " + "y " * 3000),
        (10, None),
        (11, ""),
    ]
    df = spark.createDataFrame(texts, "seq long, text string")
    out = keywords.track_keywords(df, terms)
    assert out.columns == ["seq", "text", "term_ids"]
    got = {r.seq: list(r.term_ids) for r in out.collect()}
    assert got == {1: [1, 2], 3: [3], 6: [6], 8: [1, 2, 3], 9: [1, 2]}
    assert keywords.track_keywords(df, terms.limit(0)).count() == 0


def test_keyword_matching_cuts_each_text_once(spark, sf001):
    from feedstats.plans import status_reports

    plan = status_reports.term_minute_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(lower(text") == 1
