"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.sinks import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each ``v`` of a ``u`` linked to the smallest of ``u`` and all its ``v``. The minimum
    is combined in each task first, so a node with very many links is no burden."""
    least = pairs.groupBy("u").agg(F.min("v").alias("_m")).select(
        F.col("u").alias("_u"), F.least("u", "_m").alias("_m"))
    return pairs.join(least, F.col("u") == F.col("_u")).drop("_u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node in
    ``links``, a table of node pairs ``a`` and ``b``.

    Alternates two steps: every node links its larger neighbours to its smallest one,
    then its smaller neighbours. Both keep what is connected, and the links end as stars
    around the smallest nodes after a few steps, however long the chains. The links stay
    distributed; only a checksum of them reaches the driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()
        near = _to_smallest(large)
        small = near.where("v <> _m").select(F.col("v").alias("u"), F.col("_m").alias("v")).unionByName(
            near.select("u", F.col("_m").alias("v"))).distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
