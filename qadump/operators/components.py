"""Connected components of an undirected graph, with no neighbourhood ever gathered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump.operators.staging import staged, totals


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has an edge to another node.

    ``component`` is the smallest node that can be reached.  Rows with a NULL end and rows
    that join a node to itself are no edges.  In each round every node points itself and all
    its neighbours to the smallest of them, which turns the edges into one star per component
    in a few rounds; it ends when a round changes nothing.  The edges and each node's smallest
    neighbour are written to shared storage, so a node with very many edges is split by
    adaptive execution, and a lost executor costs one round at most.
    """
    def ordered(x, y):
        return [F.greatest(x, y).alias("child"), F.least(x, y).alias("parent")]

    edges = staged(edges.where(F.col(a) != F.col(b)).select(*ordered(a, b)).distinct(), "edges")
    state = {"n": F.count(F.lit(1)), "h": F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))}
    before = totals(edges, **state)
    while before.n:
        both = edges.toDF("y", "x").unionByName(edges.toDF("x", "y"))
        least = staged(both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")), "least")
        moved = both.join(least, "x").select(*ordered("y", "m")).unionByName(least.select(*ordered("x", "m")))
        edges = staged(moved.where("child != parent").distinct(), "edges")
        after = totals(edges, **state)
        if after == before:
            break
        before = after
    return edges.toDF("node", "component").unionByName(
        edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
