"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import written


def _state(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Ties every node's larger (or its smaller) neighbours to the smallest node near it."""
    near = links.union(links.select(F.col("b"), F.col("a"))) if large else links
    lowest = near.groupBy("a").agg(F.min("b").alias("low"))
    if large:
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        return near.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    moved = near.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``, ``b``; a component is named by its smallest node.

    Links are rewired in turns until each node hangs from the smallest one it can reach.
    The number of turns grows with the logarithm of the longest chain, and the number of
    links never grows. Each turn is written to the shared work folder.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, "links")
    before, now = None, _state(links)
    while now != before:
        links = written(_star(_star(links, large=True), large=False), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
