"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.storage import write_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest of them and the node itself: those above
    the node (large), or the node and those below it."""
    both = edges.union(edges.select("v", "u")) if large else edges
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = both.join(least, "u")
    if large:
        out = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).union(least)
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of edges (a, b); the component is its smallest node.

    Each round is written under `folder`, so a lost executor costs no earlier round.  The
    number of rounds grows with the logarithm of the longest path."""
    a, b = edges.columns
    state = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    state, mark, turn = write_table(state, f"{folder}/edges"), None, 0
    while True:
        found = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark, turn = found, turn + 1
        state = write_table(_star(_star(state, True), False), f"{folder}/round-{turn}")
    nodes = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(state.select("v", "v").distinct())
