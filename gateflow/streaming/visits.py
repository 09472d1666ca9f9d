"""Visits kept current as events stream in, corrected when late rows arrive.

Each micro-batch stages what matching needs of its events and matches again
only what they can change: the new entries, and earlier entries whose first
exit is now one of the new exits.  For that it reads the staged events within
the tolerance around the batch's days.

The log gets each new entry as an open visit and, beside it, each exit found as
the entry's key with that exit.  More events only ever bring an entry an earlier
exit, so the earliest one counts, and an event that comes twice changes nothing.
What describes an entry is thus written as it came and moved once, by the reader.

There is no watermark, so a row counts however late it arrives.  A batch that
runs again after a failure replaces what it staged and its own part of the log,
so a restart neither loses nor repeats a visit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gateflow.functions.events import is_entry, is_exit, is_plated
from gateflow.operators.visits import DEFAULT_TOLERANCE, next_exit, seconds_between
from gateflow.schema import EVENT_COLUMNS, VISIT_COLUMNS
from gateflow.session import work_dir
from gateflow.sources.events import with_event_date
from gateflow.streaming.common import with_trigger
from gateflow.streaming.staging import stage_rows, staged_events, write_batch

# Up to so many plates, a batch reads only their staged events.
FEW_PLATES = 50_000
MATCHED_COLUMNS = ["license_plate", "timestamp", "gate", "insertion_id"]
EXIT_COLUMNS = ["exit_gate", "exit_time", "exit_insertion_id"]


def _clock_path(visits_path: str) -> str:
    return f"{visits_path.rstrip('/')}_clock"


def found_exits(spark: SparkSession, staging_path: str, days: Iterable[dt.date], batch_id: int,
                tolerance: dt.timedelta, few_plates: bool = False) -> DataFrame | None:
    """The exits that batch `batch_id`, with events on `days`, brings to entries: each entry's key and its exit."""
    reach = -(-tolerance // dt.timedelta(days=1))
    near = {day + dt.timedelta(days=k) for day in days for k in range(-reach, reach + 1)}
    staged = staged_events(spark, staging_path, sorted(near), batch_id)
    if staged is None:
        return None
    is_new = F.col("batch_id") == batch_id
    if few_plates:
        staged = staged.join(F.broadcast(staged.where(is_new).select("license_plate").distinct()), "license_plate", "left_semi")
    rows = staged.select(*MATCHED_COLUMNS, is_exit().alias("is_exit"), is_new.alias("is_new"))
    nx = F.col("nx")
    in_time = F.unix_micros(nx["ts"]) - F.unix_micros("timestamp") <= F.lit(tolerance // dt.timedelta(microseconds=1))
    return next_exit(rows, inclusive=True, carry=["is_new"], once=False).where((F.col("is_new") | nx["is_new"]) & in_time).select(
        F.col("gate").alias("entry_gate"), "insertion_id", nx["gate"].alias("exit_gate"), nx["ts"].alias("exit_time"),
        nx["insertion_id"].alias("exit_insertion_id"))


def stream_visits(spark: SparkSession, events: DataFrame, staging_path: str, visits_path: str,
                  checkpoint_path: str, tolerance: dt.timedelta = DEFAULT_TOLERANCE,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the log of visits at `visits_path` current; `read_stream_visits` reads it."""
    work_dir(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = with_event_date(batch.where(F.col("timestamp").isNotNull()).select(*EVENT_COLUMNS))
        matched = is_plated() & (is_entry() | is_exit())
        seen = rows.agg(F.collect_set(F.when(matched, F.col("event_date"))).alias("days"),
                        F.approx_count_distinct("license_plate").alias("plates"),
                        F.max("timestamp").alias("newest")).checkpoint(eager=True)
        days, plates, _ = seen.first()
        stage_rows(rows.where(matched).select("event_date", *MATCHED_COLUMNS), staging_path, batch_id)
        log = (rows.where(is_entry()).drop("event_date")
               .withColumnsRenamed({"gate": "entry_gate", "timestamp": "entry_time"})
               .withColumns({c: F.lit(None).cast("timestamp" if c == "exit_time" else "string") for c in EXIT_COLUMNS}))
        exits = found_exits(spark, staging_path, days, batch_id, tolerance, plates <= FEW_PLATES)
        write_batch(log if exits is None else log.unionByName(exits, allowMissingColumns=True), visits_path, batch_id)
        write_batch(seen.select("newest"), _clock_path(visits_path), batch_id)

    writer = events.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def read_stream_visits(spark: SparkSession, visits_path: str,
                       tolerance: dt.timedelta = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per visit: closed ones, and open ones that the stream has passed by more than `tolerance`."""
    newest = spark.read.parquet(_clock_path(visits_path)).agg(F.max(F.unix_micros("newest"))).first()[0]
    key = ["entry_gate", "insertion_id"]
    entry = F.struct(*(c for c in VISIT_COLUMNS if c not in (*key, *EXIT_COLUMNS, "duration")))
    found = F.struct("exit_time", "exit_gate", "exit_insertion_id")
    visits = (spark.read.parquet(visits_path).groupBy(*key)
              .agg(F.max(F.when(F.col("entry_time").isNotNull(), entry)).alias("entry"),
                   F.min(F.when(F.col("exit_time").isNotNull(), found)).alias("found"))
              .select(*key, "entry.*", "found.*")
              .withColumn("duration", seconds_between(F.col("exit_time"), F.col("entry_time"))))
    passed = F.lit(newest) - F.unix_micros("entry_time") > F.lit(tolerance // dt.timedelta(microseconds=1))
    return visits.where(F.col("exit_time").isNotNull() | passed).select(*VISIT_COLUMNS)
