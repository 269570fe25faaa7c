"""Connected components of nodes linked by edges or through shared attributes.

Rounds of two steps turn any graph into stars around each component's smallest
node: first every node's larger neighbours, then every node's smaller neighbours
are linked to the smallest neighbour. The number of rounds grows with the
logarithm of the longest chain. Edges are never expanded into pairs, and each
step is written to the checkpoint directory, so a lost executor recomputes one
step. The joins have a plain shuffle on both sides, which lets adaptive execution
split the rows of a node with many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.skew import attach_group_stats
from snapsync.sources.tables import checkpoint_base


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node."""
    checkpoint_base(edges.sparkSession)
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = ordered.where("a <> b").distinct().checkpoint(), None
    while True:
        ends = stars.union(stars.select("b", "a"))
        lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("b"), F.least("a", "low").alias("low")).checkpoint()
        wide = stars.join(lowest, "b").select("a", F.col("low").alias("b")).distinct().checkpoint()
        lowest = wide.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        inner = wide.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = inner.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """``(node, cluster)`` for every node of ``nodes(node)`` given ``memberships(node, link)``.

    Nodes that share a link are connected, directly or through a chain. Nodes
    without links are their own cluster.
    """
    checkpoint_base(nodes.sparkSession)
    members = memberships.select("node", "link").distinct().checkpoint()
    per_link = members.groupBy("link").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members"))
    edges = attach_group_stats(members, per_link, ["link"], count_col="members").select(
        F.col("node").alias("a"), F.col("first").alias("b"))
    found = edge_components(edges).checkpoint()
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("cluster"))
