"""Hard-negative mining with exact scores from subset-sum tables (the method of the Four Russians).

An anchor's components are taken eight at a time: a table holds the sum of
every subset of them.  A candidate's components are cut into bit planes, so a
byte of a plane says for eight dimensions which of them have that bit.  The
inner product is then a sum of table lookups, shifted by the plane's place;
nothing is rounded and nothing is left out.

Anchors and candidates meet in blocks, each pair of blocks in one group of a
bounded size.  One pass finds each anchor's positives, the next its negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, ship_package

ANCHORS, CANDIDATES = 256, 16_384  # about how many rows meet at a time


def subset_sums(vectors: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sums of every subset of each eight components, as (eight, subset, vector)."""
    count, size = vectors.shape
    padded = np.zeros((-(-size // 8) * 8, count), dtype)
    padded[:size] = vectors.T
    eights = padded.reshape(-1, 8, count)
    sums = np.zeros((len(eights), 256, count), dtype)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + eights[:, i, None]
    return sums


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Two's complement bits of integer vectors, as (vector, plane, byte of eight components)."""
    planes = vectors[:, None, :] >> np.arange(bits)[None, :, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def inner_products(sums: np.ndarray, planes: np.ndarray, rows: int = 512) -> np.ndarray:
    """Exact inner products, as (table's vector, planes' vector)."""
    found = np.empty((sums.shape[2], len(planes)), sums.dtype)
    for at in range(0, len(planes), rows):
        part = planes[at:at + rows]
        total = np.zeros((len(part), sums.shape[2]), sums.dtype)
        for plane in reversed(range(part.shape[1])):
            total *= 2
            add = np.subtract if plane == part.shape[1] - 1 else np.add  # the highest bit carries the sign
            for eight in range(len(sums)):
                add(total, sums[eight].take(part[:, plane, eight], axis=0), out=total)
        found[:, at:at + rows] = total.T
    return found


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, of equal ones those with the smallest ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near].astype(np.int64)))][:k]


def _arrays(block: pa.Table, *names: str) -> list[np.ndarray]:
    return [block.column(n).to_numpy() for n in names]


def _matrix(block: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(block.column(name).to_pylist()), dtype).reshape(len(block), -1)


def _positives(k: int, bits: int, dtype: type):
    """Each anchor's k best rows of its own label in one block of candidates."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        if len(anchors) and len(candidates):
            (mine, kind), (ids, kinds) = _arrays(anchors, "vec_id", "label"), _arrays(candidates, "vec_id", "label")
            vectors = _matrix(anchors, "v", np.int64)
            planes = _matrix(candidates, "planes", np.uint8).reshape(len(ids), bits, -1)
            for label in np.unique(kind):
                a, c = np.flatnonzero(kind == label), np.flatnonzero(kinds == label)
                scores = inner_products(subset_sums(vectors[a], dtype), planes[c])
                for anchor, row in zip(mine[a], scores):
                    others = np.flatnonzero(ids[c] != anchor)
                    best = others[highest(row[others], ids[c][others], k)]
                    found.append(np.stack([np.full(len(best), anchor), ids[c][best], row[best]], axis=1))
        return pa.Table.from_arrays([pa.array(x) for x in np.concatenate(found).T], names=["anchor_id", "vec_id", "score"])
    return run


def _negatives(k: int, bits: int, dtype: type, least: int, most: int):
    """For each anchor and positive, the k best rows of other labels within the limits in one block of candidates."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.zeros((0, 5), np.int64)]
        if len(anchors) and len(candidates):
            (mine, kind), (ids, kinds) = _arrays(anchors, "vec_id", "label"), _arrays(candidates, "vec_id", "label")
            planes = _matrix(candidates, "planes", np.uint8).reshape(len(ids), bits, -1)
            scores = inner_products(subset_sums(_matrix(anchors, "v", np.int64), dtype), planes)
            for anchor, label, row, positives in zip(mine, kind, scores, anchors.column("positives").to_pylist()):
                others = np.flatnonzero(kinds != label)
                row, other_ids = row[others], ids[others]
                for positive in positives:
                    score = positive["score"]
                    inside = np.flatnonzero((row >= -(-least * score // 100)) & (row <= most * score // 100))
                    best = inside[highest(row[inside], other_ids[inside], k)]
                    found.append(np.stack([np.full(len(best), anchor), np.full(len(best), positive["vec_id"]), other_ids[best],
                                           np.full(len(best), score), row[best]], axis=1))
        return pa.Table.from_arrays([pa.array(x) for x in np.concatenate(found).T], names=[
            "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return run


def _met(anchors: DataFrame, candidates: DataFrame, lots: int, parts: int, score, schema: str) -> DataFrame:
    """`score` over every lot of anchors and every part of the candidates of the same length."""
    left = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = candidates.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    return (left.groupBy("size", "lot", "part").cogroup(right.groupBy("size", "lot", "part"))
            .applyInArrow(score, schema))


def _best(rows: DataFrame, k: int, groups: list[str], score: str, vec_id: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from `vectors`.

    `vectors` has vec_id, embedding and an integer label; other columns are
    ignored.  Components become floor(scale * x), so inner products are exact
    integers, and of equal scores the smaller vec_id comes first.  An anchor's
    positives are its best rows of the same label.  Its negatives for each
    positive are the best rows of other labels that score between `least` and
    `most` percent of what the positive scores.

    Rows with a null id or label, or with a missing, empty or non-finite
    vector, take no part; only vectors of equal length are compared.  Of rows
    that repeat a vec_id only the smallest by label and vector counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole & (F.size(x) > 0))
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(scale * v)).alias("v"),
                   is_anchor.alias("is_anchor"))
    rows = save(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
                .select("vec_id", "row.*", F.size("row.v").alias("size")), "vectors")
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max("size"),
                     F.max(F.array_max(F.transform("v", lambda v: F.greatest(v, -v - 1))))).first()
    parts, lots = -(-sizes[0] // CANDIDATES) or 1, -(-sizes[1] // ANCHORS) or 1
    bits = int(sizes[3] or 0).bit_length() + 1
    dtype = np.int32 if (sizes[2] or 0) << (2 * bits) < 1 << 31 else np.int64

    def cut(batches):
        for batch in batches:
            made = [bit_planes(np.array([v]), bits).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label", "size"]).columns, pa.array(made, pa.binary())],
                                             names=["vec_id", "label", "size", "planes"])

    def packed(batches):
        for batch in batches:
            made = [np.array(v, np.int64).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label", "size"]).columns, pa.array(made, pa.binary())],
                                             names=["vec_id", "label", "size", "v"])

    def dealt(df: DataFrame, name: str, among: int) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(among)).cast("int"))

    schema = "vec_id long, label long, size int, "
    candidates = save(dealt(rows.mapInArrow(cut, schema + "planes binary"), "part", parts), "planes")
    anchors = save(dealt(rows.where("is_anchor").mapInArrow(packed, schema + "v binary"), "lot", lots), "anchors")

    near = _met(anchors, candidates, lots, parts, _positives(positives, bits, dtype), "anchor_id long, vec_id long, score long")
    chosen = (_best(near, positives, ["anchor_id"], "score", "vec_id")
              .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    asking = save(anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "positives")
    far = _met(asking, candidates, lots, parts, _negatives(negatives, bits, dtype, least, most),
               "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _best(far, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
