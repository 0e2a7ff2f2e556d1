"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import Scratch


def _edges(pairs: DataFrame) -> DataFrame:
    """Distinct edges (hi, lo) without loops."""
    return pairs.where("hi > lo").distinct()


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``pairs`` (a long, b long) with the smallest node it reaches.

    Alternates the large-star and small-star steps until the edges no longer
    change; they then join each node straight to its smallest one. Both steps
    are a minimum per node, aggregated before the shuffle, and a join back to
    stored edges, so a hub's edges can be split over tasks. The number of rounds
    grows with the logarithm of the longest path.

    Returns (node, component) for the nodes that have an edge to another node.
    Null ends are ignored.
    """
    edges = scratch.store(_edges(pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))))
    before = None
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
        lowest = scratch.store(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")))
        large = scratch.store(
            _edges(both.join(lowest, "node").where("other > node").select(F.col("other").alias("hi"), F.col("low").alias("lo")))
        )
        scratch.drop(edges, lowest)
        lowest = scratch.store(large.groupBy("hi").agg(F.min("lo").alias("low")))
        small = large.join(lowest, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        edges = scratch.store(_edges(small.union(lowest.select("hi", "low"))))
        scratch.drop(large, lowest)
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
