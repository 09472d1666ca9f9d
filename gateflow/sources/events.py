"""The stored gate-event table: read, de-duplicate, write partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.schema import EVENT_COLUMNS, EVENT_SCHEMA


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrived in fewer partitions than the cluster has cores.

    Used before CPU-heavy per-row work such as parsing message bodies: a
    large landing arrives in many file splits and is left alone, while a
    small one (a single row group) would otherwise parse in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan an event table (a Parquet file or a folder partitioned by event_date).

    The eight event columns, plus `event_date` when the table is partitioned
    by it: operators mirror their time bounds onto it (`within_days`) so a
    period reads only its day folders.
    """
    df = spark.read.parquet(path)
    cols = [F.col(c).cast(EVENT_SCHEMA[c].dataType).alias(c) if c in df.columns
            else F.lit(None).cast(EVENT_SCHEMA[c].dataType).alias(c)
            for c in EVENT_COLUMNS]
    if "event_date" in df.columns:
        cols.append(F.col("event_date").cast("date").alias("event_date"))
    return df.select(*cols)


def within_days(ev: DataFrame, start=None, end=None) -> DataFrame:
    """Keep the day partitions that can hold instants in [start, end].

    A filter on `timestamp` alone cannot prune the table's `event_date`
    folders; this adds the matching literal bounds on `event_date` (the UTC
    day of `timestamp`) when the frame has that column, so the scan lists
    only those days.  Rows are unchanged: the exact bounds still apply on
    `timestamp`.
    """
    if "event_date" not in ev.columns or (start is None and end is None):
        return ev
    from gateflow.operators.periods import as_instant
    pred = F.lit(True)
    if start is not None:
        pred = pred & (F.col("event_date") >= F.lit(as_instant(start).date()))
    if end is not None:
        pred = pred & (F.col("event_date") <= F.lit(as_instant(end).date()))
    return ev.where(pred)


def distinct_events(ev: DataFrame, *columns: str) -> DataFrame:
    """Each event once, with all columns or only its key and `columns`.

    A row stored twice is stored in full, so rows equal on (gate,
    insertion_id) are equal in every column and a full-row distinct is exact.
    It plans as a hash aggregate whose partial step runs before the shuffle,
    so copies collapse on the map side however many there are (a key-only
    `dropDuplicates` would keep the other columns with `first()`, which needs
    a sort-based aggregate).
    """
    if columns:
        ev = ev.select("gate", "insertion_id", *(c for c in columns if c not in ("gate", "insertion_id")))
    return ev.distinct()


def with_event_date(ev: DataFrame) -> DataFrame:
    """Add the UTC day of the event, the table's partition column, whatever the session's time zone."""
    days = F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000))
    return ev.withColumn("event_date", F.date_from_unix_date(days.cast("int")))


def write_events(ev: DataFrame, path: str, mode: str = "append") -> None:
    """Write events partitioned by UTC day.

    Rows are clustered by event_date with a `rebalance` hint before the write:
    adaptive execution then splits a busy day over several tasks and merges
    quiet days into one, so each task writes few, well-sized files, without
    the extra sampling pass of a range partitioning.
    """
    out = with_event_date(ev.select(*EVENT_COLUMNS))
    (out.hint("rebalance", "event_date")
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder or file is present at path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
