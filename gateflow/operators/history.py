"""Older sources brought into the event layout: legacy rows, CSV snapshots,
and the unified history over every source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.functions.timeparse import parse_timestamp_text
from gateflow.operators.ingest import new_events
from gateflow.schema import EVENT_COLUMNS, EVENT_KEY
from gateflow.sources.snapshots import cast_legacy

_VALUE_COLUMNS = [c for c in EVENT_COLUMNS if c not in EVENT_KEY]


def pick_per_key(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per event key: the one lowest in `order_cols`, then in column order.

    An aggregate of an ordered struct (map-side partial), so a key with very
    many rows never sits in one task.
    """
    rest = [c for c in _VALUE_COLUMNS if c not in order_cols]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*EVENT_KEY).agg(F.min(packed).alias("_b"))
    cols = []
    for c in EVENT_COLUMNS:
        if c in EVENT_KEY:
            cols.append(F.col(c))
        elif c in order_cols:
            cols.append(F.col(f"_b._o{order_cols.index(c)}").alias(c))
        else:
            cols.append(F.col(f"_b.{c}").alias(c))
    extra = [F.col(f"_b._o{i}").alias(c) for i, c in enumerate(order_cols) if c not in EVENT_COLUMNS]
    return best.select(*cols, *extra)


def legacy_events(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the event layout, one per key: the lowest serial id wins."""
    cast = cast_legacy(legacy)
    return pick_per_key(cast, ["legacy_id"]).select(*EVENT_COLUMNS)


def merge_legacy(stored: DataFrame, legacy: DataFrame) -> DataFrame:
    """Legacy events whose key is not stored yet: what an upsert appends."""
    return new_events(legacy_events(legacy), stored)


def parse_snapshots(snap: DataFrame) -> DataFrame:
    """Snapshot text rows with `parsed_ts` (NULL when the timestamp text fails)."""
    return snap.withColumn("parsed_ts", parse_timestamp_text(F.col("timestamp")))


def snapshot_events(snap: DataFrame) -> DataFrame:
    """Parsed snapshot rows in the event layout, one per key.

    The earliest parsed timestamp wins, then the lowest values in export
    column order (license_plate, category, color, zone, description).
    """
    parsed = parse_snapshots(snap).where(F.col("parsed_ts").isNotNull())
    typed = parsed.select(
        "insertion_id", "license_plate", "category", "color",
        F.col("parsed_ts").alias("timestamp"), "gate", "zone", "description")
    return pick_per_key(typed, ["timestamp", "license_plate", "category", "color", "zone", "description"]) \
        .select(*EVENT_COLUMNS)


def snapshot_rejects(snap: DataFrame) -> DataFrame:
    """Snapshot rows whose timestamp text does not parse, with the raw text."""
    from gateflow.schema import EXPORT_COLUMNS
    return (parse_snapshots(snap).where(F.col("parsed_ts").isNull())
            .drop("parsed_ts").withColumn("reason", F.lit("unparseable_timestamp"))
            .withColumn("row_hash", F.xxhash64(*[F.col(c) for c in EXPORT_COLUMNS])))


def load_snapshots(snap: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshot events whose key is not stored yet."""
    return new_events(snapshot_events(snap), stored)


SOURCE_ORDER = ("stored", "ingest", "legacy", "snapshot")


def unify_history(stored: DataFrame, ingest: DataFrame, legacy: DataFrame,
                  snapshot: DataFrame) -> DataFrame:
    """One row per key over all sources, from the first source that has it.

    Each input is already one row per key within its source.  The choice is
    the minimum of (source rank, row) per key: one aggregation, no joins.
    """
    parts = None
    for rank, (name, df) in enumerate(zip(SOURCE_ORDER, (stored, ingest, legacy, snapshot))):
        tagged = df.select(*EVENT_COLUMNS).withColumn("_rank", F.lit(rank))
        parts = tagged if parts is None else parts.unionByName(tagged)
    packed = F.struct(F.col("_rank"), *[F.col(c) for c in _VALUE_COLUMNS])
    best = parts.groupBy(*EVENT_KEY).agg(F.min(packed).alias("_b"))
    names = F.array(*[F.lit(n) for n in SOURCE_ORDER])
    return best.select(*[F.col(c) if c in EVENT_KEY else F.col(f"_b.{c}").alias(c) for c in EVENT_COLUMNS],
                       F.try_element_at(names, F.col("_b._rank") + 1).alias("source"))
