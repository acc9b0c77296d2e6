"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest id reachable from each linked id: ``id``, ``component``.

    ``links`` has two long columns ``a`` and ``b``.  Every round hangs the neighbours of
    an id below the smallest of them, first the larger neighbours, then the smaller ones,
    until each component is a star around its smallest id.  The number of rounds grows
    with the logarithm of the longest chain, and no round makes more links than there are.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = scratch.save(links.where("a <> b").select(*down).distinct(), f"{name}-0")
    state, k = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == state or not now[0]:
            break
        state, k = now, k + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(root, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.save(hung.union(root).distinct(), f"{name}-{k}")
        scratch.drop(f"{name}-{k - 1}")
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
