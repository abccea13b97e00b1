"""Connected components of links between ids."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.session import run_folder


def step_tables(df: DataFrame, job: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a step's rows to a new table of this run of ``job`` and reads them back."""
    spark = df.sparkSession
    folder, number = run_folder(spark, job), itertools.count()

    def keep(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return keep


def _jump(parents: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Point every node at the end of its chain of parents; each turn halves the chains."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        moved = (F.col("higher") != F.col("root")).alias("moved")
        parents = keep(parents.select("node", "root").join(above, "root").select("node", F.col("higher").alias("root"), moved))
        if parents.where("moved").isEmpty():
            return parents.select("node", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every id in ``links`` (``a, b``): ids with the same root are joined by some chain of links.

    Every id takes its smallest neighbour as its parent, unless it is smaller
    itself, and follows the parents up to a root. Links between roots are the
    links of the next turn, which has half as many ids at most. Links of an id
    with itself and nulls join nothing. Each step is written to the shared
    checkpoint folder, so a lost executor costs one step only.
    """
    keep = step_tables(links, "components")
    links = keep(links.select("a", "b").where("a <> b").distinct())
    members = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("root"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = _jump(keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root"))), keep)
        higher = parents.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        members = keep(members.join(higher, "root", "left").select("node", F.coalesce("higher", "root").alias("root")))
        of = lambda end: parents.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        roots = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = keep(roots.where("a <> b").distinct())
    return members
