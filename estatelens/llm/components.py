"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node, only larger or only smaller ones, to its smallest."""
    around = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        around = around.union(edges.select("a", "b"))
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    if larger:
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
    linked = around.join(smallest, "node")
    if larger:
        return linked.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    return linked.where("other != least").select(F.col("least").alias("a"), F.col("other").alias("b")).union(
        smallest.select(F.col("least").alias("a"), F.col("node").alias("b")))


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Each node that has an edge (``a``, ``b``), with the smallest node that it is connected to.

    Stars are formed round ever smaller nodes until nothing changes, which takes about
    as many rounds as the logarithm of the longest path.  A node with very many
    neighbours is a common join key, whose rows adaptive execution divides.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())

    def print_of(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("a").cast("double"))).first())

    current = scratch.keep(ordered(edges))
    before = print_of(current)
    while True:
        following = scratch.keep(ordered(_stars(ordered(_stars(current, larger=True)), larger=False)))
        after = print_of(following)
        scratch.drop(current)
        current = following
        if after == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before = after
