"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephyslake.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Connects each node's neighbours b, and the node a itself, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(smallest, "a")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node (node) of the edges (a, b) can reach, as component.

    Works in rounds that turn every component into a star around its smallest node: neighbours
    larger than a node move to its smallest neighbour, then smaller ones do. The number of rounds
    grows with the logarithm of the longest path. Loops and repeated edges do no harm; edges with a
    null end are ignored.
    """
    larger = F.greatest("a", "b").alias("a")
    smaller = F.least("a", "b").alias("b")
    edges = stored(edges.filter("a IS NOT NULL AND b IS NOT NULL").select(larger, smaller).filter("a != b").distinct())
    state = None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both_ways).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        joined = _to_smallest(large)
        small = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(joined.select("a", F.col("least").alias("b")))
        edges = stored(small.filter("a != b").distinct())
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
