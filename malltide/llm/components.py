"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from malltide.llm.common import stored


def _towards_smallest(edges: DataFrame, below_only: bool) -> DataFrame:
    """Link each node's neighbours (the smaller ones, or the larger ones) to its smallest neighbour."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    around = down if below_only else down.union(down.select("other", "node"))
    smallest = around.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("of"), F.least("node", "low").alias("low"))
    linked = around.join(smallest, F.col("node") == F.col("of"))
    if below_only:
        moved = linked.select(F.col("other").alias("a"), F.col("low").alias("b")).union(smallest.select("of", "low"))
    else:
        moved = linked.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two steps (Kiveris et al., 2014): each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. No node's
    neighbours are ever gathered, and the number of rounds grows with the
    logarithm of the longest path. Every round is stored.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = stored(edges.select("a", "b").where("a != b"), "links")
    before, after = None, state(now)
    while after != before and after[0]:
        now = stored(_towards_smallest(_towards_smallest(now, False), True), "links")
        before, after = after, state(now)
    return now.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).union(
        now.select(F.least("a", "b"), F.least("a", "b")).distinct())
