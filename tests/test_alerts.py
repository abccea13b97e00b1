"""Spike alerts of a stream in several parts, against their definition in plain Python."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from feedstats.streaming import alerts
from feedstats.streaming.runner import run_to_end

START = dt.datetime(2024, 5, 6)
SCHEMA = "text string, received_at timestamp"


def expected(counts, last):
    """``counts``: mentions per minute since the start, by term."""
    found = set()
    for term, n in counts.items():
        for m in range(30, last + 1):
            before = [n.get(i, 0) for i in range(m - 30, m)]
            if n.get(m, 0) > statistics.mean(before) + 3 * statistics.pstdev(before):
                found.add((term, START + dt.timedelta(minutes=m), n[m], statistics.mean(before)))
    return found


def test_alerts_come_once_after_their_minute(spark, scratch):
    rng = random.Random(2)
    terms = spark.createDataFrame([(1, "phone", True), (2, "Watch", True), (3, "tablet", False)], "term_id long, term string, active boolean")
    rows, counts = [], {1: {}, 2: {}}
    for minute in range(100):
        phones = 0 if 40 <= minute < 75 else rng.choice([1, 2, 3]) + 9 * (minute in (10, 35, 90))
        watches = int(minute in (31, 62, 99))
        counts[1][minute], counts[2][minute] = phones, watches
        for text in ["a phone"] * phones + ["watch, watch"] * watches + ["tablet", None, ""]:  # made up
            rows.append((text, START + dt.timedelta(minutes=minute, seconds=rng.randrange(60))))

    def run(part):
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        run_to_end(alerts.start_spike_alerts(stream, terms, F.lit(START), f"{scratch}/out", f"{scratch}/check", None))
        return [tuple(r) for r in alerts.read_alerts(spark, f"{scratch}/out").collect()]

    want = expected(counts, 99)
    assert {w[0] for w in want} == {1, 2}
    for low, high in ((0, 36), (36, 63), (63, 100)):
        minute = lambda row: (row[1] - START).seconds // 60
        found = run([r for r in rows if low <= minute(r) < high])
        # The newest minute isn't over yet.
        over = {w for w in want if w[1] < START + dt.timedelta(minutes=high - 1)}
        assert len(found) == len(over) and set(found) == over
    found = run([(None, START + dt.timedelta(hours=3))])
    assert len(found) == len(want) and set(found) == want


def test_no_statuses(spark, scratch):
    assert alerts.read_alerts(spark, f"{scratch}/none").count() == 0
