"""Connected components of a graph of links, in alternating star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One round: every node ``u`` hands its smallest neighbour to its larger (or smaller) neighbours."""
    both = links.union(links.select("v", "u")).toDF("u", "v") if large else links.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy(F.col("u").alias("w")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
    handed = both.join(least, F.col("u") == F.col("w"))
    out = handed.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        out = handed.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("w", "m"))
    return out.filter("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``u, v``; the component is its smallest node.

    Each round is written and read again, so a lost executor repeats one round
    at most. The number of rounds grows with the logarithm of the longest chain.
    """
    links = materialize(links.filter("u <> v").select("u", "v").distinct(), "links")
    seen = None
    while True:
        links = materialize(_star(_star(links, True), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        seen = state
