"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.sources.workspace import land


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link: the smallest node reachable, itself
    included. Links may repeat or run both ways; a link to itself or with a null is ignored.

    Alternates two steps until nothing changes: every node links its larger neighbours, then
    its smaller ones, to the smallest node that it knows. Links stay few and chains halve. Each
    step is written to the shared folder; only a count and a checksum reach the driver.
    """
    edges = land(_ordered(links.select(F.col(a).alias("x"), F.col(b).alias("y"))), "links")
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        edges = _link_to_smallest(_link_to_smallest(edges, larger=True), larger=False)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("x <> y").select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    sides = down.union(edges.select("low", "high")) if larger else down
    # Written, so that the join can split a node with very many neighbours.
    least = land(sides.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
    linked = sides.join(least, "node")
    if larger:
        pairs = linked.where("other > node").select(F.col("other").alias("x"), F.col("least").alias("y"))
    else:
        pairs = linked.select(F.col("other").alias("x"), F.col("least").alias("y")).union(least)
    return land(_ordered(pairs.toDF("x", "y")), "links")
