"""Streams on small inputs built here: the hand-worked topic, restarts,
replays, the watermark and moving post counts."""

import datetime as dt
import os
import tempfile


from feedstats import schemas
from feedstats.operators import metrics
from feedstats.sources import topic
from feedstats.streaming import live, watermark
from feedstats.streaming.runner import run_to_end

# Topic messages made up for the test, in seq order; the last is malformed.
HAND_MESSAGES = [
    '{"tweetId":1,"isRetweet":false,"replyUserId":-1,"quotedStatusId":-1,"source":"<a href=\\"u\\">Phone</a>","language":"en","created":"2024-01-01T00:00:30"}',
    '{"tweetId":2,"isRetweet":true,"replyUserId":-1,"quotedStatusId":-1,"source":"<a href=\\"u\\">Phone</a>","language":"en","created":"2024-01-01T00:01"}',
    '{"tweetId":3,"isRetweet":false,"replyUserId":9,"quotedStatusId":-1,"source":"<a href=\\"u\\">Web</a>","language":"es","created":"2024-01-01T00:01:10.000100"}',
    '{"tweetId":4,"isRetweet":false,"replyUserId":-1,"quotedStatusId":8,"source":"<a href=\\"u\\">Web</a>","language":"es","created":"2024-01-01T00:01:10.000900"}',
    '{"tweetId":5,"isRetweet":true,"replyUserId":9,"quotedStatusId":8,"source":"<a href=\\"u\\">Phone</a>","language":"fr","created":"2024-01-01T00:01:20"}',
    '{"tweetId":1,"isRetweet":false,"replyUserId":-1,"quotedStatusId":-1,"source":"<a href=\\"u\\">Phone</a>","language":"en","created":"2024-01-01T00:01:30"}',
    '{"tweetId":6,"isRetweet":false,"replyUserId":-1,"quotedStatusId":-1,"source":"web","language":"en","created":"2024-01-01T00:01:40"}',
    "not json",
]


def _messages(spark, rows):
    data = [(seq, "t", 0, seq, None, v.encode("utf-8"), dt.datetime(2024, 1, 1)) for seq, v in rows]
    return spark.createDataFrame(data, schemas.MESSAGE)


def _write_files(folder, name, pieces):
    """Write each DataFrame of ``pieces`` as one more file of table ``name``."""
    for part in pieces:
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))
    return folder


def _split(spark, rows, sizes):
    out, i = [], 0
    for n in sizes:
        out.append(_messages(spark, rows[i : i + n]))
        i += n
    return out


def test_watermark_drops_late_rows(spark, scratch):
    base = dt.datetime(2024, 1, 1, 0, 0)
    batches = [[0, 0, 5], [30], [31], [1, 25, 50]]
    folder = os.path.join(scratch, "src", "type_marks")
    for i, secs in enumerate(batches):
        rows = [(base + dt.timedelta(seconds=s), "Retweet", i) for s in secs]
        spark.createDataFrame(rows, schemas.mark_schema("type")).coalesce(1).write.mode("append").parquet(folder)
    from feedstats.sources.tables import stream_table

    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    src = stream_table(spark, os.path.join(scratch, "src"), "type_marks", max_files_per_trigger=1)
    run_to_end(watermark.start_watermarked_type_counts(src, out, ck, trigger_seconds=None))
    got = {r.created.second: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {0: 2, 5: 1, 25: 1, 30: 1, 31: 1}


def test_post_count_series_follows_moves(spark, scratch):
    t = lambda m, s=0: dt.datetime(2024, 1, 1, 0, m, s)
    cols = [c.name for c in schemas.POST_WRITE.fields]

    def write(tweet_id, created, batch_id, seq):
        row = {c: None for c in cols}
        row.update(tweet_id=tweet_id, created=created, batch_id=batch_id, seq=seq)
        return tuple(row[c] for c in cols)

    first = [write(1, t(0), 0, 1), write(2, t(0, 30), 0, 2), write(3, t(3), 0, 3), write(None, t(1), 0, 4)]
    second = [write(1, t(2), 1, 5), write(2, None, 1, 6), write(3, t(3), 0, 3)]
    folder = os.path.join(scratch, "src", "post_writes")
    for rows in (first, second):
        spark.createDataFrame(rows, schemas.POST_WRITE).coalesce(1).write.mode("append").parquet(folder)
    from feedstats.sources.tables import read_table, stream_table
    from feedstats.operators.store import latest_posts

    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    src = stream_table(spark, os.path.join(scratch, "src"), "post_writes", max_files_per_trigger=1)
    run_to_end(live.start_post_count_series(src, out, ck, None))
    got = sorted(tuple(r) for r in live.read_post_count_series(spark, out).collect())
    batch = metrics.fill_minutes(metrics.minute_counts(latest_posts(read_table(spark, os.path.join(scratch, "src"), "post_writes"))))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert got == [(t(2), 1), (t(3), 1)]


def test_post_counts_ignore_repeated_and_empty_batches(spark, scratch):
    t = lambda m: dt.datetime(2024, 1, 1, 0, m)
    batch = lambda *rows: spark.createDataFrame(rows, "tweet_id long, created timestamp, batch_id long, seq long")
    batches = [batch((1, t(0), 5, 1), (2, t(0), 5, 2), (None, t(1), 5, 3)), batch((1, t(2), 6, 1), (2, t(3), 4, 9)), batch((2, t(1), 7, 1)).limit(0)]
    for epoch, again in enumerate((1, 2, 1)):
        for _ in range(again):
            live._add_moves(batches[epoch], epoch, scratch)
    assert [tuple(r) for r in live.read_post_count_series(spark, scratch).orderBy("minute").collect()] == [(t(0), 1), (t(1), 0), (t(2), 1)]


def test_live_counts_restart_from_checkpoint(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    pieces = [
        [(t0, "Web", 0), (t0, "Phone", 0)],
        [(t0, "Web", 0), (t0 + dt.timedelta(seconds=1), "Web", 1)],
        [(t0 - dt.timedelta(hours=5), "Phone", 2), (None, "Web", 2), (t0, "", 2)],
    ]
    folder = os.path.join(scratch, "src", "platform_marks")
    from feedstats.sources.tables import stream_table

    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for rows in pieces:
        spark.createDataFrame(rows, schemas.mark_schema("platform")).coalesce(1).write.mode("append").parquet(folder)
        src = stream_table(spark, os.path.join(scratch, "src"), "platform_marks", max_files_per_trigger=1)
        run_to_end(live.start_dimension_counts(src, "platform", out, ck, None))
    got = {r.platform: (r.timestamp, r["count"]) for r in live.read_dimension_counts(spark, out, "platform").collect()}
    assert got == {"Web": (t0 + dt.timedelta(seconds=1), 2), "Phone": (t0, 2)}
