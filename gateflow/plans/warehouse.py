"""Access to the tables of a gateflow warehouse folder and shared defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.session import ensure_utc
from gateflow.sources.events import read_events

# Defaults of the catalog queries: statistics cover the calendar month of the
# latest stored event, and "now" is that event's instant.
DEFAULT_PERIOD = "month"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def events(spark: SparkSession, root: str) -> DataFrame:
    """The stored gate events (copies included; operators drop them)."""
    ensure_utc(spark)
    return read_events(spark, table_path(root, "gate_events"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def latest_instant(ev: DataFrame) -> dt.datetime:
    """The newest stored event: the catalog's stand-in for "now" (one scalar).

    A table partitioned by day is read only on its newest day.  Without any
    event it is the epoch, so that every period is empty.
    """
    if "event_date" in ev.columns:
        ev = ev.where(F.col("event_date") == F.lit(ev.agg(F.max("event_date")).first()[0]))
    micros = ev.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros or 0)
