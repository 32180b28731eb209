"""Connected components of a graph of links, as rounds of joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.common import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, stored so that a node with very
    many links can be split over tasks when the links are joined with it."""
    return stored(links.groupBy("_a").agg(F.least(F.min("_b"), F.col("_a")).alias("_low")))


def _step(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours of a node on its smallest one: the larger neighbours if
    links count both ways, else the smaller ones and the node itself."""
    if both_ways:
        links = links.unionByName(links.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
    low = _to_smallest(links)
    moved = links.join(low, "_a")
    if both_ways:
        moved = moved.where("_b > _a").select(F.col("_b").alias("_a"), F.col("_low").alias("_b"))
    else:
        moved = moved.select(F.col("_b").alias("_a"), F.col("_low").alias("_b")).unionByName(low.select("_a", F.col("_low").alias("_b")))
    return stored(moved.where("_a > _b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not the
    smallest of its component; ``component`` is that smallest node.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on its smallest neighbour, then its smaller ones. Every step
    keeps the components and the number of links never grows, so the graph
    ends as one star for each component, after about log(nodes) rounds.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("_a"), F.least(a, b).alias("_b")).where("_a > _b").distinct()
    links, before = stored(links), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_a", "_b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("_a").alias("node"), F.col("_b").alias("component"))
        links, before = _step(_step(links, True), False), now
