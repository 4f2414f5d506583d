"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.scratch import Scratch


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (or only the larger ones) to the least node around it."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = links.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); a component is named by its least node.

    Every round at least halves long paths, and a node with very many neighbours costs one
    row per neighbour.  The rounds stop when all links lead straight to a least node.
    """
    step = 0
    current = scratch.save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-{step}")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, step = state, step + 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        current = scratch.save(_point_to_least(_point_to_least(both, True), False), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
