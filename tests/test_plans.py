"""Physical plans: column pruning at the scans, one parse per message, no
row-at-a-time Python, and bounded broadcasts."""

from feedstats.plans import store_reports, topic_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_counts_read_two_columns(spark, sf01):
    plan = _plan(store_reports.platform_counts(spark, sf01))
    assert "ReadSchema: struct<created:timestamp,platform:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_type_labels_parse_each_message_once(spark, sf01):
    plan = _plan(topic_reports.classify_types(spark, sf01))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<seq:bigint,value:binary>" in plan
    assert "Union" not in plan


def test_last_minute_counts_have_no_python(spark, sf01):
    for df in (store_reports.recent_type_counts(spark, sf01), store_reports.recent_post_count(spark, sf01)):
        plan = _plan(df)
        assert "Python" not in plan


def test_shares_need_no_join(spark, sf01):
    plan = _plan(store_reports.language_share(spark, sf01))
    assert "Join" not in plan and plan.count("FileScan") == 1
