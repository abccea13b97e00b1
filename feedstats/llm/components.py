"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, functions as F

from feedstats.llm.storage import RunTables


def connected_components(links: DataFrame, tables: RunTables, name: str) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, root``.

    ``links`` has the columns ``a, b``; direction, repeats and self-links do
    not matter. Alternates two steps until every component is a star around its smallest node: each node
    passes its larger neighbours on to its smallest neighbour, then its smaller
    ones. Every step is a grouped minimum and a join, so no component ever
    gathers in one task, and the number of rounds grows with the logarithm of
    the size of the largest component.
    """
    edges = tables.keep(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct(),
        f"{name}-0",
    )
    for turn in itertools.count(1):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = (
            both.where("v > u").join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).where("hi > lo").distinct()
        )
        low = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = (
            edges.join(low, "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.hi", "e.lo").where("hi > lo").distinct()
        )
        edges = tables.keep(edges, f"{name}-{turn}")
        if _all_stars(edges):
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one link only, up to a node without further links up."""
    ends = edges.select(F.col("hi").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("lo", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where("up > 1 or (up = 1 and down = 1)").isEmpty()
