"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import drop, keep


def _stars(links: DataFrame) -> DataFrame:
    """One pass over links (node, low) with low < node, after which each node
    points closer to the smallest node of its component.

    First every node's larger neighbours move to its smallest neighbour, then
    every node's smaller neighbours do.  Both steps keep components as they are.
    """
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    nearest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
    large = (both.join(nearest, "node").where("low > node")
             .select(F.col("low").alias("node"), F.col("m").alias("low")).distinct())
    nearest = large.groupBy("node").agg(F.min("low").alias("m"))
    moved = (large.join(nearest, "node").where("low > m")
             .select(F.col("low").alias("node"), F.col("m").alias("low")))
    return moved.unionByName(nearest.withColumnRenamed("m", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest node.

    ``links`` has two id columns; order, repeats and self-links do not matter.
    The number of passes grows with the logarithm of the longest chain.  Hot
    nodes are combined before shuffling, and their joins can be split.  The
    result reads a table of its own, and ``links`` is not read again.
    """
    a, b = links.columns
    current = keep(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .where("node > low").distinct())
    seen = None
    while True:
        summary = current.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % 1_000_003)).first()
        if summary == seen:
            break
        seen, before = summary, current
        current = keep(_stars(before))
        drop(before)
    lows = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select("node", F.col("low").alias("component")).unionByName(lows)
