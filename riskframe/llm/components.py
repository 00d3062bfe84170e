"""Connected components of a link table, computed by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.config import cut_lineage

MAX_STEPS = 100


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Smallest node each node can reach, from links ``(a, b)`` of long ids.

    Returns ``(node, component)`` for every node with at least one link to
    another node. Each step points the larger neighbours of a node at its
    smallest neighbour, then the smaller ones, so a chain of n nodes needs
    about log n steps. Only a count and a checksum reach the driver.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, seen = _settle(pairs)
    for _ in range(MAX_STEPS):
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p"))
            .select("p.u", "p.v").where("u <> v").distinct()
        )
        pairs, now = _settle(small)
        if now == seen:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = now
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")


def _settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    pairs = cut_lineage(pairs)
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return pairs, tuple(row)
