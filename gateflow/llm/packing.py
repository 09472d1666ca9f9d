"""Packing of documents into training sequences by power-of-two decomposition.

A document of L tokens becomes full-length pieces and then one piece for each
binary digit of the rest.  Every piece is a sequence of its own, so none
crosses documents and none needs padding; sequences are numbered so that equal
lengths lie together and can be batched.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, ship_package
from gateflow.llm.tokens import encoded_documents
from gateflow.plans.warehouse import table

_PIECES = ("doc_id long, doc_tokens long, start long, length long, ids binary, task int, nth long")


def binary_lengths(total: int, longest: int) -> list[int]:
    """Piece lengths of a document: as many `longest` as fit, then powers of two, falling."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, longest: int = 4096, tokenizer: str = "word_bpe_49k.json",
                   folder: str | None = None, end_id: int = 2) -> DataFrame:
    """Sequences of at most `longest` (a power of two) tokens from `docs` (doc_id, text).

    Returns (doc_id, doc_tokens, start, length, ids, sequence_id): ids are
    little-endian unsigned 32-bit integers and start counts the document's
    ids before the piece.  `end_id` closes each document, so a null or empty
    text is one sequence of one token.  Rows that repeat a doc_id are packed
    one by one.  Sequence ids run without gaps from the longest sequences to
    the shortest.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ship_package(docs.sparkSession)

    def run(batches):
        task, made = TaskContext.get().partitionId(), Counter()
        for keys, ids, ends in encoded_documents(batches, tokenizer, folder, end_id):
            owner, starts, lengths, nth = [], [], [], []
            for i, total in enumerate(np.diff(ends).tolist()):
                at = 0
                for length in binary_lengths(total, longest):
                    owner.append(i)
                    starts.append(at)
                    lengths.append(length)
                    nth.append(made[length])
                    made[length] += 1
                    at += length
            owner = np.array(owner, np.int64)
            cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * 4
            pieces = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(owner)), pa.array(np.diff(ends)[owner]), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pieces, pa.array([task] * len(owner), pa.int32()),
                 pa.array(nth, pa.int64())],
                names=["doc_id", "doc_tokens", "start", "length", "ids", "task", "nth"])

    pieces = save(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES),
                  "pieces")
    # One row for each task and length: at most 1 + log2(longest) times the number of tasks.
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("length"), "task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    return (pieces.join(F.broadcast(bases), ["length", "task"])
            .select("doc_id", "doc_tokens", "start", "length", "ids", (F.col("base") + F.col("nth")).alias("sequence_id")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
