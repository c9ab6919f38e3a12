"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.staging import staged


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each `a` of edges(a, b), itself included."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each `a` of distinct edges(a, b) has one `b`, which is never an `a` itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return not nodes.agg(F.count_if(F.expr("ups > 1 or ups = 1 and least = 0"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of links(a, b) to the smallest node it reaches: (node, component).

    Alternates two steps until only stars are left: larger neighbours of a node are
    linked to its smallest neighbour, then smaller ones. Each step is a minimum
    per node and a join, so a node with very many links never meets in one task.
    Nulls and links of a node to itself are ignored.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a is not null and b is not null and a > b").distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = large.join(_smallest(large), "a")
        small = (small.select("a", F.col("least").alias("b"))
                 .union(small.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a > b").distinct())
        edges = staged(small, "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
