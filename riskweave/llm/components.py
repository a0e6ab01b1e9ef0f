"""Connected components of a link table, with every step a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.context import written


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them, the node included."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    moved = joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node that it reaches.

    Alternates two steps until nothing moves: larger neighbours are tied to the
    smallest neighbour, then smaller ones are.  Each round writes its links, which
    never outgrow the ones before, so chains and stars of any length end in few
    rounds without a node's neighbours being gathered in one place.
    """
    current = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tied = _towards_smallest(both, larger_only=True).distinct()
        current = written(_towards_smallest(tied, larger_only=False).filter("a != b").distinct(), "links")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())
