"""The store's tables as Spark SQL views, for readers who write SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedstats.plans import store_reports
from feedstats.session import prepare


def register_store_views(spark: SparkSession, root: str) -> None:
    """Register the resolved store tables of ``root`` as temporary views:
    ``posts``, ``tweet_types``, ``platform_types`` and ``languages``."""
    prepare(spark)
    store_reports.stored_posts(spark, root).createOrReplaceTempView("posts")
    for table in ("tweet_types", "platform_types", "languages"):
        store_reports.stored_dimension(spark, root, table).createOrReplaceTempView(table)
