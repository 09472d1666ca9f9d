"""Token ids on disk, with document boundaries in Elias-Fano code.

A store is a folder of Parquet files written by Spark, so tasks can be retried
and any file system serves.  Each row is a segment: the concatenated ids of
consecutive documents, and two rising sequences in Elias-Fano code, the
documents' ends among them and their doc_ids.  A sequence of n numbers below u
takes about 2 + log2(u / n) bits a number; positions of every 64th one-bit
give any single number without decoding the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.cluster import ship_package
from gateflow.llm.tokens import encoded_documents
from gateflow.plans.warehouse import table
from gateflow.session import fresh_dir

SAMPLE = 64
_CODE = pa.struct([("n", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
                   ("marks", pa.binary())])
_CODE_SQL = "struct<n: long, low_bits: int, low: binary, high: binary, marks: binary>"
_SEGMENT = (f"file int, before long, n_ids long, width int, ids binary, ends {_CODE_SQL}, first_doc_id long, null_ids long, "
            f"doc_ids {_CODE_SQL}")


def encode_rising(values: np.ndarray) -> dict:
    """Elias-Fano code of non-negative integers (uint64) that never fall."""
    n = len(values)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    return {"n": n, "low_bits": low_bits, "low": np.packbits(low.astype(np.uint8)).tobytes(),
            "high": np.packbits(high).tobytes(), "marks": ones[::SAMPLE].astype("<u4").tobytes()}


def decode_rising(code: dict) -> np.ndarray:
    """All numbers of `encode_rising`."""
    n, bits = code["n"], code["low_bits"]
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(code["high"], np.uint8)))
    low = np.unpackbits(np.frombuffer(code["low"], np.uint8), count=n * bits).reshape(n, bits).astype(np.uint64)
    return ((ones - np.arange(n)).astype(np.uint64) << np.uint64(bits)) + (
        low << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def select_rising(code: dict, i: int) -> int:
    """Number i of `encode_rising`, read from the nearest mark on."""
    at = int(np.frombuffer(code["marks"], "<u4")[i // SAMPLE])
    left, bits = i % SAMPLE, code["low_bits"]
    while left:
        at += 1
        left -= code["high"][at >> 3] >> (7 - (at & 7)) & 1
    low = sum((code["low"][p >> 3] >> (7 - (p & 7)) & 1) << k for k, p in enumerate(range(i * bits, (i + 1) * bits)))
    return (at - i << bits) + low


def write_token_store(docs: DataFrame, path: str, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None,
                      end_id: int = 2, segment_ids: int = 1_000_000) -> None:
    """Encode `docs` (doc_id, text) and write their ids in ascending doc_id order to the new folder `path`.

    `end_id` closes each document; a null or empty text is that id alone.
    Null doc_ids come first.  Rows that repeat a doc_id are all written.
    """
    ship_package(docs.sparkSession)

    def segment(task, before, keys, parts, ends):
        ids = np.concatenate(parts)
        width = 2 if len(ids) == 0 or ids.max() < 1 << 16 else 4
        nulls = keys.null_count
        known = keys.slice(nulls).to_numpy()
        first = int(known[0]) if len(known) else None
        gaps = known.astype(np.uint64) - np.uint64(first % (1 << 64)) if len(known) else np.zeros(0, np.uint64)
        return pa.RecordBatch.from_arrays(
            [pa.array([task], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()), pa.array([width], pa.int32()),
             pa.array([ids.astype(f"<u{width}").tobytes()], pa.binary()),
             pa.array([encode_rising(ends.astype(np.uint64))], _CODE), pa.array([first], pa.int64()),
             pa.array([nulls], pa.int64()), pa.array([encode_rising(gaps)], _CODE)],
            names=["file", "before", "n_ids", "width", "ids", "ends", "first_doc_id", "null_ids", "doc_ids"])

    def run(batches):
        task, before, held = TaskContext.get().partitionId(), 0, []
        for item in encoded_documents(batches, tokenizer, folder, end_id):
            held.append(item)
            size = sum(len(ids) for _, ids, _ in held)
            if size >= segment_ids:
                yield close(task, before, held)
                before, held = before + size, []
        if held:
            yield close(task, before, held)

    def close(task, before, held):
        lengths = np.concatenate([np.diff(ends) for _, _, ends in held])
        return segment(task, before, pa.concat_arrays([k for k, _, _ in held]), [ids for _, ids, _ in held],
                       np.cumsum(lengths))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tie = F.xxhash64("text")
    (texts.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie).mapInArrow(run, _SEGMENT)
     .write.option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; start counts the ids of all documents before it.

    ids are little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    stored = spark.read.parquet(path)
    # One row for each file of the store, so this stays small however long the texts are.
    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file").agg(F.sum("n_ids").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("base"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = decode_rising(row["ends"]).astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                known = decode_rising(row["doc_ids"]) + np.uint64((row["first_doc_id"] or 0) % (1 << 64))
                keys = pa.concat_arrays([pa.nulls(row["null_ids"], pa.int64()), pa.array(known.astype(np.int64))])
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts + row["base"] + row["before"]), pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.join(F.broadcast(files), "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' ids to a store and return what it says of each: position, length and a checksum."""
    path = fresh_dir(spark, "token-store")
    write_token_store(table(spark, root, "documents"), path)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
