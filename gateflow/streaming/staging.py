"""The events a stream has seen, staged on the shared file system by day and batch.

Rows can be stored days after newer rows, and a row can be stored twice, so
jobs that must count every event once keep a staged copy of what came before.
A batch reads and lists only the days that its own rows touch, so its cost
doesn't grow with the number of past batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.sources.events import table_exists, with_event_date


def event_days(rows: DataFrame) -> list[dt.date]:
    """The distinct days of `rows`; bounded by the time span, not the number of rows."""
    return sorted(r[0] for r in rows.select("event_date").distinct().collect())


def staged_events(spark: SparkSession, staging_path: str, days: Iterable[dt.date], upto: int) -> DataFrame | None:
    """Rows of `days` staged by batches up to `upto`; None when no such day is staged."""
    root = staging_path.rstrip("/")
    folders = [f for f in (f"{root}/event_date={day}" for day in days) if table_exists(spark, f)]
    if not folders:
        return None
    return spark.read.option("basePath", root).parquet(*folders).where(F.col("batch_id") <= upto)


def stage_rows(rows: DataFrame, staging_path: str, batch_id: int) -> None:
    """Stage a batch's rows, with their day, as they come: no shuffle, and copies stay.

    A batch that runs again replaces what it staged before.
    """
    (rows.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(staging_path))


def stage_new(spark: SparkSession, events: DataFrame, columns: Sequence[str], staging_path: str, batch_id: int) -> DataFrame:
    """The events that no earlier batch staged, once each, with their day and `columns`; staged under this batch's id.

    For jobs that need few columns: those hold the key, so copies are equal in
    them.  Copies in the batch and events staged before fall out in one
    aggregation, and only days that the batch touches are read.  The rows come
    back from what was staged, so a batch that runs again finds the same ones.
    """
    rows = with_event_date(events.where(F.col("timestamp").isNotNull())).select("event_date", *columns)
    days = event_days(rows)
    found, seen = rows.withColumn("is_new", F.lit(True)), staged_events(spark, staging_path, days, batch_id - 1)
    if seen is not None:
        found = found.unionByName(seen.select("event_date", *columns, F.lit(False).alias("is_new")))
    new = found.groupBy("event_date", *columns).agg(F.min("is_new").alias("is_new")).where("is_new").drop("is_new")
    stage_rows(new.hint("rebalance", "event_date"), staging_path, batch_id)
    staged = staged_events(spark, staging_path, days, batch_id)
    return new if staged is None else staged.where(F.col("batch_id") == batch_id).select("event_date", *columns)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's results to its own folder of a log, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
