"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and ``component`` (the least node reachable) of every node in ``edges`` (columns a and b).

    A union-find over tables: each step links every node's larger neighbours, then its smaller ones,
    to the least of them, until every component is a star around its least node.  Neighbours are
    reduced by partial aggregates and joins only, so a node may have any number of them.  Each step's
    edges are stored in the shared checkpoint folder.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = both.where("b > a").join(least(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        smallest = least(larger)
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m"))
        edges = stored(smaller.where("a <> b").distinct(), "links")
