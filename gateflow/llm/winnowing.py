"""Document fingerprints by winnowing.

Every run of `gram` characters has a hash, and every window of `window`
neighbouring hashes contributes its smallest one, the rightmost where several
are equal.  The choice depends on the window alone, so two texts that share a
passage of at least `gram + window - 1` characters always share a fingerprint
hash from inside it, and the places kept with the hashes tell where.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from gateflow.llm.cluster import ship_package
from gateflow.llm.words import mix, text_slices

GRAM, WINDOW = 24, 27
PRINTS = ArrayType(StructType([StructField("hash", LongType()), StructField("place", IntegerType())]))
_BASE = 0x100000001B3
_FILLER = 0x110000  # no character has this code
_LOW = np.uint64(0xFFFFFFFF)
_BLOCK = 1 << 18  # characters hashed at a time, however long a text is


def rolled(points: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every run of `size` points, put together from runs of half that size."""
    if size == 1:
        return points
    half = size // 2
    part = rolled(points, half)
    both = part[:-half] * np.uint64(pow(_BASE, half, 1 << 64)) + part[half:]
    return both[:-1] * np.uint64(_BASE) + points[size - 1:] if size % 2 else both


def lowest(keys: np.ndarray, size: int) -> np.ndarray:
    """The smallest key of every run of `size` keys."""
    width = 1
    while 2 * width <= size:
        keys, width = np.minimum(keys[:-width], keys[width:]), 2 * width
    return np.minimum(keys[:len(keys) - (size - width)], keys[size - width:])


def _inside(starts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Whether each of `size` cells lies in one of the spans."""
    edges = np.zeros(size + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + counts, -1)
    return np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, their places in the text, offsets per text); a null text is empty and has none."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode("utf-32-le"), np.uint32)
    # Every text gets room for one full run and for windows that look past its end.
    rooms = np.maximum(lengths, gram) + window
    starts = np.cumsum(rooms) - rooms
    flat = np.full(int(rooms.sum()) + gram, _FILLER, np.uint32)
    flat[np.arange(len(points)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)] = points
    grams = np.where(lengths > 0, np.maximum(lengths - gram, 0) + 1, 0)
    is_gram = _inside(starts, grams, len(flat))
    is_window = _inside(starts, np.minimum(grams, np.maximum(grams - window, 0) + 1), len(flat))
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at in range(0, len(flat) - gram - window + 1, _BLOCK):
        found = mix(rolled(flat[at:at + _BLOCK + gram + window - 2].astype(np.uint64), gram))
        order = _LOW - np.arange(len(found), dtype=np.uint64)  # among equal hashes the last one is the smallest
        keys = np.where(is_gram[at:at + len(found)], (found & ~_LOW) | order, ~np.uint64(0))
        least = lowest(keys, window)
        chosen = (_LOW - (least[is_window[at:at + len(least)]] & _LOW)).astype(np.int64)
        hashes.append(found[chosen])
        places.append(chosen + at)
    place, value = np.concatenate(places), np.concatenate(hashes)
    new = np.concatenate([[True], place[1:] != place[:-1]])[:len(place)]
    place, value = place[new], value[new]
    owner = np.searchsorted(starts, place, "right") - 1
    return value, place - starts[owner], np.searchsorted(owner, np.arange(len(texts) + 1))


def fingerprint_texts(rows: DataFrame, columns: Sequence[str] = ("text",), gram: int = GRAM,
                      window: int = WINDOW) -> DataFrame:
    """`rows` with each text of `columns` replaced by its fingerprint, an array of (hash, place).

    Places count characters from 0 and rise.  Equal texts have equal
    fingerprints.  A text shorter than `gram` has one hash, that of the whole
    text; null and empty texts have an empty fingerprint.  Other columns stay
    as they are, and repeated rows too.
    """
    ship_package(rows.sparkSession)
    schema = StructType([StructField(f.name, PRINTS) if f.name in columns else f for f in rows.schema.fields])
    at = [i for i, f in enumerate(rows.schema.fields) if f.name in columns]

    def run(batches):
        for batch in batches:
            largest = max(at, key=lambda i: batch.column(i).nbytes)
            for start, n in text_slices(batch.column(largest)):
                part = batch.slice(start, n)
                arrays = list(part.columns)
                for i in at:
                    hashes, places, ends = winnow(part.column(i), gram, window)
                    pairs = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(places.astype(np.int32))],
                                                       names=["hash", "place"])
                    arrays[i] = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs)
                yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return rows.withColumns({c: F.col(c).cast("string") for c in columns}).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all distinct hashes of two fingerprints; 1 for two empty ones."""
    x, y = a.getField("hash"), b.getField("hash")
    union = F.size(F.array_union(x, y))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(x, y)) / union)


def meeting_places(a: Column, b: Column) -> Column:
    """Where two fingerprints meet: for each common hash its first place in either text, as (place, other_place)."""
    x, y = a.getField("hash"), b.getField("hash")

    def first(prints: Column, hashes: Column, h: Column) -> Column:
        return F.get(prints.getField("place"), (F.array_position(hashes, h) - 1).cast("int"))

    return F.transform(F.array_intersect(x, y),
                       lambda h: F.struct(first(a, x, h).alias("place"), first(b, y, h).alias("other_place")))
