"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with its component's least node.

    Alternates two steps until nothing changes: every node links its larger, then
    its smaller neighbours to the least node it knows.  Each step keeps the
    components and at most as many edges as before, so a node with very many
    neighbours costs no more than they are.  Returns ``node`` and ``component``.
    """
    stars = materialized(edges.where("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = materialized(_link_smaller(_link_larger(stars)))
    roots = stars.select("b").distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    edges = edges.distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b <> low").selectExpr("b AS a", "low AS b")
    return moved.unionByName(least.selectExpr("a", "low AS b")).distinct()
