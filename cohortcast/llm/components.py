"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _least(links: DataFrame) -> DataFrame:
    """Per node, the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its least
    neighbour, then its smaller ones.  Each step keeps at most one row per link, paths shrink
    quickly, and the result is a star around each least node.  Neighbour lists are never gathered,
    so a node may have any number of links.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least(both).withColumnRenamed("a", "of")
        larger = (both.where("b > a").join(least, F.col("a") == F.col("of"))
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")
        smaller = larger.join(least, F.col("a") == F.col("of"))
        edges = stored(smaller.select("a", F.col("least").alias("b")).unionByName(
            smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
