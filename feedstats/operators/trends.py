"""What stored posts talk about: words whose share of the posts rises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.text import tokens
from feedstats.functions.timecols import floor_to_interval

# Parts of a text that are not words: links up to the next white space, and mentions.
LINK_PATTERN = r"https?://\S*"
MENTION_PATTERN = r"@[\p{L}\p{N}_]*"
RETWEET_MARK = "rt"


def post_words(text: Column | str) -> Column:
    """The distinct words of a post, without links, mentions and the retweet mark."""
    plain = F.regexp_replace(F.regexp_replace(text, LINK_PATTERN, " "), MENTION_PATTERN, " ")
    return F.array_remove(F.array_distinct(tokens(plain)), RETWEET_MARK)


def rising_words(posts: DataFrame, top: int = 10) -> DataFrame:
    """Per hour of ``created``, the ``top`` words whose share of the posts rose most.

    A word's share is the part of the hour's posts that hold it, and its rise is
    what that gained on the hour before. An hour is left out when the hour before
    has no posts. Rises are compared as whole numbers, over the common
    denominator of both hours, and equal ones are ordered by word.
    """
    timed = posts.where("created is not null").select(floor_to_interval("created", 3600).alias("hour"), "tweet_text")
    totals = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("total"))
    hour_before = F.col("hour") - F.expr("INTERVAL 1 HOUR")
    totals_before = totals.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("total").alias("total_before"))

    counts = timed.select("hour", F.explode(post_words("tweet_text")).alias("word")).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("posts"))
    last = Window.partitionBy("word").orderBy("hour")
    before = F.when(F.lag("hour").over(last) == hour_before, F.lag("posts").over(last)).otherwise(F.lit(0))
    shares = counts.withColumn("before", before).join(totals, "hour").join(totals_before, "hour")

    exact = lambda name: F.col(name).cast("decimal(18,0)")
    gain = exact("posts") * exact("total_before") - exact("before") * exact("total")
    order = Window.partitionBy("hour").orderBy(F.desc("gain"), "word")
    ranked = shares.withColumn("gain", gain).where("gain > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    rise = F.col("posts") / F.col("total") - F.col("before") / F.col("total_before")
    return ranked.select("hour", "rank", "word", "posts", rise.alias("rise"))
