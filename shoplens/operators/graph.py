"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir
from shoplens.sources.publish import freed_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable over any number of edges.
    Alternating star steps hook each node's neighbours to its smallest
    neighbour, first the larger ones, then the smaller ones, until the edges
    form stars.  Rounds grow with the logarithm of the longest chain, and each
    round is checkpointed and its shuffle files go.  Loops add their node; edges
    with a null are ignored.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a is not null and b is not null")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    with freed_shuffles(edges.sparkSession):
        current = _larger_first(edges).checkpoint()
        seen = None
        while (state := _fingerprint(current)) != seen:
            seen = state
            current = _small_star(_large_star(current)).checkpoint()
    return nodes.join(current.select(F.col("a").alias("node"), F.col("b").alias("component")),
                      "node", "left").withColumn("component", F.coalesce("component", "node"))


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free digest of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hook every node's larger neighbours to the least of the node and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hook every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    smaller = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select("a", F.col("m").alias("b"))).distinct()
