"""CSV event snapshots (exports saved as files) and the older table layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.schema import EVENT_COLUMNS, EXPORT_COLUMNS
from gateflow.sources.csv_text import read_csv_text


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot files as text, header on, columns taken by name.

    Every column is read as a string (no inference); a file whose columns come
    in another order still lines up, and a missing column reads as NULL.
    """
    df = read_csv_text(spark, path)
    present = set(df.columns)
    return df.select(*[F.col(c).cast("string") if c in present else F.lit(None).cast("string").alias(c)
                       for c in EXPORT_COLUMNS])


def cast_legacy(legacy: DataFrame) -> DataFrame:
    """The older deployment's layout cast to the event layout.

    insertion_id and zone become decimal text, the zone-less timestamp is read
    as UTC wall clock, and the serial id is kept aside as `legacy_id`.
    """
    return legacy.select(
        F.col("insertion_id").cast("string").alias("insertion_id"),
        "license_plate", "category", "color",
        # wall clock without zone -> instant, read in the session zone (UTC)
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        "gate",
        F.col("zone").cast("string").alias("zone"),
        "description",
        F.col("id").alias("legacy_id")).select(*EVENT_COLUMNS, "legacy_id")
