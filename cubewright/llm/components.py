"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.common import written


def _towards_least(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and the node itself.

    ``upward`` moves the neighbours above the node, otherwise those below it and
    the node.  Alternating both turns every component into a star around its
    least node in a number of steps that grows with the logarithm of its size.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        both = both.union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = both.join(least, "u")
    if upward:
        moved = joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node other than the roots.

    ``links`` has columns ``a`` and ``b``; the root of a component is its least
    node.  Links are never gathered by node: only the least neighbour of each
    node is computed, so a node with many links is no task's burden.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before = None
    while True:
        current = written(_towards_least(_towards_least(current, True), False), "links")
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
