"""Only valid JSON objects and ISO date-times are decoded."""

from feedstats.operators.decode import decode_messages


def decoded(spark, values):
    rows = spark.createDataFrame([(i, v if v is None else v.encode()) for i, v in enumerate(values)], "seq long, value binary")
    return [r for r in decode_messages(rows).orderBy("seq").collect()]


def test_invalid_json_gives_nulls(spark):
    # Made-up message values.
    bad = ['{"tweetId":1} xyz', "{'tweetId':1}", '{"tweetId":1},{"tweetId":2}', "[1]", "", None, "{", '"x"']
    bad += ['{"tweetId":1}]', '{"tweetId":1}] xyz', '{"tweetId":1}],[{"tweetId":2}', '{"tweetId":1},']
    assert [r.tweet_id for r in decoded(spark, [*bad, ' {"tweetId":1}\n'])] == [None] * len(bad) + [1]


def test_only_iso_date_times_are_times(spark):
    created = ['1714953600', '"2024"', '"2024-05-06"', '"12:30"', '"2024-05-06 01:02"', '"2024-05-06T01:02:03.123456789Z"', '"2024-05-06T03:02:03+02:00"', '"2024-05-06T03:02:04+02"']
    rows = decoded(spark, [f'{{"tweetId":1,"created":{c}}}' for c in created])
    assert all(r.tweet_id == 1 for r in rows)
    assert [r.created and r.created.isoformat() for r in rows[:4]] == [None] * 4
    assert [r.created.strftime("%M:%S.%f") for r in rows[4:]] == ["02:00.000000", "02:03.123456", "02:03.000000", "02:04.000000"]


def test_a_filter_does_not_repeat_the_parse(spark):
    rows = spark.createDataFrame([(1, b"{}")], "seq long, value binary")
    plan = decode_messages(rows).where("tweet_id > 1 and language = 'en'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") == 1
