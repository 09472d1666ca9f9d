"""Fuzzy line de-duplication: MinHash banding, exact verification, one line kept per group.

Lines are sets of 8-character shingles.  Forty min-hashes in ten bands of four
bring together 99.5 % of the pairs at a Jaccard similarity of 0.8, and
unrelated lines hardly ever.  Candidates are verified on their whole sets and
joined to groups by distributed union-find; the first line of each group, by
document and position, stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, ship_package, tidy
from gateflow.llm.linking import shared_signatures, similar_groups
from gateflow.llm.words import mix, text_slices
from gateflow.plans.warehouse import table

SHINGLE = 8
BANDS, ROWS = 10, 4
# Ids that a task remembers, so that copies of a line are hashed and sent on once.
REMEMBERED = 200_000


def char_sets(lines: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct hashes of each line's character shingles; a shorter line is one shingle."""
    points = np.frombuffer("\n".join(lines.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.concatenate([points, np.zeros(size, np.uint32)]).astype(np.uint64)
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    counts = np.maximum(lengths - size + 1, 1)
    rolled = np.zeros(len(points) - size + 1, np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(0x100000001B3) + points[k:k + len(rolled)]
    owner = np.repeat(np.arange(len(lines)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = mix(rolled[np.repeat(starts, counts) + within])
    for i in np.flatnonzero(lengths < size):
        hashes[np.searchsorted(owner, i)] = mix(np.array([hash_short(points[starts[i]:starts[i] + lengths[i]])]))[0]
    keys = (owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    cuts = np.searchsorted(keys, np.arange(1, len(lines)).astype(np.uint64) << np.uint64(40))
    return np.split(keys << np.uint64(24), cuts)


def hash_short(points: np.ndarray) -> np.uint64:
    """Hash of a line that is shorter than a shingle."""
    value = len(points) + 1
    for p in points.tolist():
        value = (value * 0x100000001B3 + p) & 0xFFFFFFFFFFFFFFFF
    return np.uint64(value)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BANDS signatures for each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    seeds = mix(np.arange(2 * BANDS * ROWS, dtype=np.uint64)).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for row in range(ROWS):
            k = 2 * (band * ROWS + row)
            least = np.minimum.reduceat((flat * (seeds[k] | np.uint32(1))) ^ seeds[k + 1], starts)
            key = mix(key ^ least)
        keys[:, band] = key
    return keys.view(np.int64)


def _sign(batches):
    seen: set[int] = set()
    for batch in batches:
        ids = batch.column(0).to_pylist()
        new = []
        for i, key in enumerate(ids):
            if key not in seen:
                seen.add(key)
                new.append(i)
        if len(seen) > REMEMBERED:
            seen.clear()
        batch = batch.take(pa.array(new, pa.int64()))
        for at, n in text_slices(batch.column(1), 100_000):
            part = batch.slice(at, n)
            sets = char_sets(part.column(1))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS),
                                             pa.array(band_keys(sets).ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), bands],
                                             names=["id", "row", "line_no", "bands"])


def _keyed(docs: DataFrame) -> DataFrame:
    """row (key of a document's row), doc_id and text."""
    text = F.col("text").cast("string")
    return docs.select(F.xxhash64(F.col("doc_id"), text).alias("row"), "doc_id", text.alias("text"))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: row (key of its document's row), doc_id, line_no, id (of its text), line."""
    return (_keyed(docs).select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.trim("line") != "").withColumn("id", F.xxhash64("line")))


@tidy
def _similar_lines(docs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """(id, component) for every line text that is linked to another one."""
    signed = save(lines.select("id", "line", "row", "line_no").mapInArrow(
        _sign, "id long, row long, line_no int, bands array<long>"), "lines")
    shared = save(shared_signatures(signed.select(F.explode("bands").alias("sig"), "id")), "bands")

    def texts_of(ids: DataFrame) -> DataFrame:
        wanted = (signed.select("id", "row", "line_no").join(ids, "id").groupBy("id")
                  .agg(F.min(F.struct("row", "line_no")).alias("at"))
                  .groupBy("at.row").agg(F.collect_list(F.struct("id", "at.line_no")).alias("wanted")))
        return (_keyed(docs).join(wanted, "row").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
                .select("w.id", F.get("lines", F.col("w.line_no")).alias("text")))

    return similar_groups(shared, texts_of, char_sets, percent)


def line_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(row, doc_id, line_no, first_doc_id, first_line_no, kept) for each line of `docs` that isn't blank.

    Lines split at newlines and count from 0.  first_* is the earliest line of
    the group by doc_id (null first) and position; only that one is kept.
    Null and empty texts have no lines.  Rows repeated in full count as one
    document.  Lines are told apart by a 64-bit hash.
    """
    ship_package(docs.sparkSession)
    lines = _lines(docs)
    groups = _similar_lines(docs, lines, percent)
    place = F.struct("doc_id", "row", "line_no")
    labelled = (lines.select("row", "doc_id", "line_no", "id").join(groups, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    first = labelled.groupBy("component").agg(F.min(place).alias("first"))
    return labelled.join(first, "component").select(
        "row", "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"), (place == F.col("first")).alias("kept"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`docs` with only the first line of each group of similar lines left in its texts.

    Every row and column stays; a document may end up with an empty text.
    """
    gone = (line_groups(docs, percent).where("not kept").groupBy(F.col("row").alias("row_key_of_text"))
            .agg(F.collect_set("line_no").alias("lines_gone_of_text")))
    text = F.col("text").cast("string")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("lines_gone_of_text", i)), "\n")
    keyed = docs.withColumn("row_key_of_text", F.xxhash64(F.col("doc_id"), text))
    return (keyed.join(gone, "row_key_of_text", "left")
            .withColumn("text", F.when(F.col("lines_gone_of_text").isNull(), text).otherwise(left)).select(*docs.columns))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents with the first line of its group of near copies."""
    return line_groups(table(spark, root, "documents")).drop("row")
