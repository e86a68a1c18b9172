"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node that is larger than it to the smallest node near it."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.join(smallest, "a").where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
    )


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges run from larger a to smaller b."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    Alternates two steps that only need the smallest neighbour of each node,
    which Spark combines before the shuffle, so a node with very many
    neighbours is no burden. The number of repetitions grows with the
    logarithm of the longest chain.
    """
    now = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges"
    )
    digest = None
    while True:
        now = stored(_towards_smaller(_towards_smallest(now)), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if seen[0] == 0 or seen == digest:
            break
        digest = seen
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(now.select("b", "b").distinct())
