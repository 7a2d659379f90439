"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.llm.storage import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours ``b`` of ``a``, and ``a`` itself, to the least of them all."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = edges.join(least, "a")
    linked = joined.select(F.col("least").alias("a"), "b").unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return linked.where("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the least node reachable from each node that has an edge.

    ``edges`` has ``a`` and ``b`` in any order. Larger neighbours, then smaller ones, are
    linked to the least neighbour until every component is a star. Every round is written to
    the shared checkpoint folder; a node with very many edges is pre-aggregated.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("a < b").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        smaller = larger.select(F.col("b").alias("a"), F.col("a").alias("b"))
        edges = stored(_least_neighbour(smaller), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
