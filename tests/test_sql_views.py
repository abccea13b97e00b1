"""The registered views hold the resolved store tables."""

from feedstats.plans import sql_views, store_reports


def test_views_equal_the_store_tables(spark, sf01):
    sql_views.register_store_views(spark, sf01)
    for view, report in (
        ("posts", store_reports.latest_posts),
        ("tweet_types", store_reports.collapse_tweet_types),
        ("platform_types", store_reports.collapse_platform_types),
        ("languages", store_reports.collapse_languages),
    ):
        expected = report(spark, sf01)
        assert spark.table(view).select(expected.columns).exceptAll(expected).isEmpty()
        assert spark.table(view).count() == expected.count()
