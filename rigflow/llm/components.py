"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigflow.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node of its component: (node, root).

    Each pass links the larger neighbours of a node to its smallest neighbour,
    then the smaller ones, until every component is a star.  Passes grow with
    the logarithm of the graph's diameter.  Only minima per node are grouped,
    so a node with very many links is reduced before the shuffle.
    """
    edges = saved(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        larger = both.where("b > a").join(least, "a").selectExpr("b a", "m b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").selectExpr("b a", "m b")
        edges = saved(smaller.union(least.selectExpr("a", "m b")).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.selectExpr("a node", "b root").union(edges.selectExpr("b", "b").distinct())
        before = state


__all__ = ["connected_components"]
