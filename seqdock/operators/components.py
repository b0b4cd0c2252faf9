"""Connected components of a graph given as edges, without holding it in one place.

Edges point from a node to a smaller one. In each turn a node and its smaller neighbours all come to
point at the smallest of them, and from there on to its own smallest neighbour. So components shrink
to stars around their smallest node in a number of turns that grows with the logarithm of their size.
Turns are cut from their lineage by reliable checkpoints. The many edges that end in the middle of a
star meet in a join, which Spark splits, never in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdock.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node of ``edges`` (columns ``a``
    and ``b`` of one orderable type) that has an edge to another. Roots map to themselves."""
    shared_dir(edges.sparkSession)
    links, state = _settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        near = links.withColumn("low", F.min("b").over(Window.partitionBy("a")))
        smallest = F.col("b") == F.col("low")
        stars = near.select(F.when(smallest, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        onward = near.where(smallest).select(F.col("a").alias("b"), F.col("low").alias("onward"))
        before = state
        links, state = _settle(stars.join(onward, "b", "left").select("a", F.coalesce("onward", "b").alias("b")))
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, stored, and a fingerprint that changes while they do."""
    links = links.where("a != b").distinct().checkpoint()
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return links, tuple(links.agg(F.count(F.lit(1)), total).first())
