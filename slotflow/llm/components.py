"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.session import state_root


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, itself included.

    ``edges`` has bigint columns ``a`` and ``b``.  Returns ``node`` and ``root`` for
    every node that is linked with another one.  Edges are rewired until they form
    stars: each node's larger neighbours are linked to its smallest neighbour, then
    its smaller ones (large star, small star), which takes a number of steps that
    grows with the logarithm of the longest path.  Every step is written to the
    checkpoint folder, so that a lost executor costs one step at most.
    """
    state_root(edges.sparkSession)
    greater, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = (edges.where(F.col("a") != F.col("b")).select(greater.alias("node"), smaller.alias("root"))
             .distinct().checkpoint())
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        # Now each node has smaller neighbours only: link them, and the node, to the smallest.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"),
                                                 F.col("least").alias("root"))
        links = small.where(F.col("node") != F.col("root")).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return links
