"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a document's hash to shards.  It starts with one
shard for everything; only shards over the byte limit split on another bit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.cluster import save
from gateflow.plans.warehouse import table

STEP = 8


def _bits(x: Column) -> Column:
    return F.lpad(F.bin(x), 64, "0")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """(doc_id, n_bytes, shard, depth) for every row of `docs` (doc_id, text).

    `shard` is the hash prefix as bits, `depth` their number, and the texts of
    a shard hold at most `max_bytes` in UTF-8.  A longer text is a shard of its
    own, marked by depth -1.  Rows repeated in full are told apart by their
    place in the input, so they can be split too.  Null texts have no bytes.
    """
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    # The second half only decides between rows that are equal in full.
    rows = save(docs.select(F.col("doc_id"), size.alias("n_bytes"), F.concat(
        _bits(F.xxhash64("doc_id", text)), _bits(F.xxhash64(F.monotonically_increasing_id()))).alias("hash")), "hashes")
    done = rows.where(F.col("n_bytes") > max_bytes).select("doc_id", "n_bytes", F.col("hash").alias("shard"),
                                                           F.lit(-1).alias("depth"))
    left = rows.where(F.col("n_bytes") <= max_bytes)
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    known, deep = 0, min(128, max(0, math.ceil(math.log2(total / max_bytes + 1))) + STEP)
    while True:
        # Sizes of all prefixes from `known` to `deep` bits; a row goes to the first that fits.
        cells = left.groupBy(F.substring("hash", 1, deep).alias("cell")).agg(F.sum("n_bytes").alias("n"))
        depths = F.explode(F.sequence(F.lit(known), F.lit(deep)))
        sizes = (cells.select("cell", "n", depths.alias("depth"))
                 .groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth").agg(F.sum("n").alias("n")))
        fits = sizes.where(F.col("n") <= max_bytes)
        first = (cells.select("cell", depths.alias("depth")).withColumn("shard", F.expr("substring(cell, 1, depth)"))
                 .join(fits, ["shard", "depth"]).groupBy("cell").agg(F.min("depth").alias("depth")))
        placed = left.withColumn("cell", F.substring("hash", 1, deep)).join(first, "cell", "left")
        done = done.union(placed.where("depth is not null").select(
            "doc_id", "n_bytes", F.expr("substring(hash, 1, depth)"), "depth"))
        over = placed.where("depth is null").select("doc_id", "n_bytes", "hash")
        if deep == 128 or over.isEmpty():
            return done
        left, known, deep = save(over, "oversized"), deep + 1, min(128, deep + STEP)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, at most 64 MiB of text each."""
    return assign_shards(table(spark, root, "documents"), 64 << 20)
