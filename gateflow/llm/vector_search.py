"""Exact top-k search by inner product with a vector-approximation file.

Vectors are rounded to one byte a component.  A scan of these cells bounds
every score from below and above; exact vectors are read only where the upper
bound reaches the scores already certain, best bounds first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, ship_package
from gateflow.plans.warehouse import table


def _integers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and v = floor(scale * component); vectors with null or non-finite parts are left out."""
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & whole & (F.size(x) > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(scale * v)).alias("v"))


def _top(rows: DataFrame, k: int, score: Column) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(score.desc(), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _scan(queries: dict[int, tuple[list[int], np.ndarray]], k: int, shift: int):
    """Bounds (query_id, vec_id, low, high) of the candidates that can be among a query's k best."""

    def run(batches):
        known = {size: np.full((0, len(ids)), -np.inf) for size, (ids, _) in queries.items()}
        for batch in batches:
            vec_ids, cells = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.array([len(c) for c in cells])
            for size in set(sizes.tolist()) & set(queries):
                ids, q = queries[size]
                ids, mine = np.array(ids), vec_ids[sizes == size]
                x = np.frombuffer(b"".join(c for c in cells if len(c) == size), np.int8).reshape(-1, size)
                floor = (x.astype(np.float64) * (1 << shift)) @ q.T
                floor[mine[:, None] == ids[None, :]] = -np.inf  # a vector is no match of itself
                best = np.concatenate([known[size], floor])
                known[size] = best = -np.partition(-best, k - 1, axis=0)[:k] if len(best) > k else best
                spread = ((1 << shift) - 1) * np.abs(q).sum(axis=1)
                least = best.min(axis=0) - spread if len(best) >= k else np.full(len(ids), -np.inf)
                row, col = np.nonzero((floor >= least) & np.isfinite(floor))
                base, width = floor[row, col], (1 << shift) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[col]), pa.array(mine[row]),
                     pa.array((base + width * np.minimum(q, 0).sum(axis=1)[col]).astype(np.int64)),
                     pa.array((base + width * np.maximum(q, 0).sum(axis=1)[col]).astype(np.int64))],
                    names=["query_id", "vec_id", "low", "high"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                    block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other rows.

    Components become floor(scale * x), so scores are exact integers; ties go
    to the smaller vec_id.  Only vectors of a query's own length take part.
    Queries are handled in blocks of about `block`, each one scan of the cells.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    exact = save(_integers(vectors, scale), "vectors")
    # Equal vectors score alike, so only the k + 1 smallest ids of each can matter.
    copies = Window.partitionBy("v").orderBy("vec_id")
    alike = exact.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    largest = exact.agg(F.max(F.array_max(F.transform("v", lambda v: F.greatest(v, -v - 1))))).first()[0] or 0
    shift = max(0, int(largest).bit_length() - 7)

    def pack(batches):
        for batch in batches:
            cells = [(np.array(v, np.int64) >> shift).astype(np.int8).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cells, pa.binary())], names=["vec_id", "cells"])

    cells = save(alike.select("vec_id", "v").mapInArrow(pack, "vec_id long, cells binary"), "cells")
    asked = exact.where(is_query)
    blocks, found = max(1, -(-asked.count() // block)), None
    for b in range(blocks):
        by_size: dict[int, list] = {}
        for row in asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).collect():
            by_size.setdefault(len(row.v), []).append(row)
        queries = {n: ([r.vec_id for r in rows], np.array([r.v for r in rows], np.float64)) for n, rows in by_size.items()}
        part = cells.mapInArrow(_scan(queries, k, shift), "query_id long, vec_id long, low long, high long")
        found = part if found is None else found.union(part)
    bounds = save(found, "bounds")
    certain = _top(bounds, k, F.col("low")).groupBy("query_id").agg(F.min("low").alias("least"), F.max("rank").alias("n"))
    bounds = bounds.join(certain, "query_id").where((F.col("n") < k) | (F.col("high") >= F.col("least")))

    def scored(rows: DataFrame) -> DataFrame:
        q = exact.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
        product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
        return rows.join(exact, "vec_id").join(q, "query_id").select("query_id", "vec_id", product.alias("score"))

    order = Window.partitionBy("query_id").orderBy(F.desc("high"), "vec_id")
    ordered = save(bounds.select("query_id", "vec_id", "high", F.row_number().over(order).alias("place")), "ordered")
    first = save(scored(ordered.where(F.col("place") <= k)), "scores")
    kth = first.groupBy("query_id").agg(F.min("score").alias("kth"))
    rest = ordered.where(F.col("place") > k).join(kth, "query_id").where(F.col("high") >= F.col("kth"))
    return _top(first.union(scored(rest)), k, F.col("score")).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
