"""Distributed union-find: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.llm.cluster import save


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the smallest id reached.

    Alternates two steps until nothing changes.  In the first every node
    hands its larger neighbours to the smallest node it knows, in the second
    its smaller ones, so chains shorten by half each time and end as stars.
    Only a checksum comes to the driver.  Null and self links are ignored.
    """
    pairs = save(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct(), "links")
    before = _checksum(pairs)
    while before[0]:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        pairs = save(small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                     .union(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
        after = _checksum(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct())
