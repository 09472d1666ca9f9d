"""The stored tables brought up to date with landed messages, batch by batch.

A batch has a name, such as its day of arrival.  What it adds to the event
table is decided once and kept under that name, and every table that follows
from the events is updated from this record.  So a run that stopped anywhere
can simply be started again, and a batch that was applied before changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.operators import ingest
from gateflow.operators.stats import HOURLY_KEY, hourly_event_counts
from gateflow.plans import jobs
from gateflow.schema import EVENT_COLUMNS
from gateflow.session import ensure_utc
from gateflow.sources.events import distinct_events, read_events, table_exists, write_events

FIRST_BATCH = "start"  # the events that were stored before the counts table


def _write_once(rows: DataFrame, path: str, batch: str) -> bool:
    """Write the rows as the batch's folder, unless an earlier run finished it; True when written."""
    folder = f"{path.rstrip('/')}/batch={batch}"
    if table_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        return False
    rows.write.mode("overwrite").parquet(folder)
    return True


def ingest_batch(spark: SparkSession, raw: DataFrame, table_path: str, record_path: str, batch: str) -> DataFrame:
    """Append the new events of a batch of messages; returns them, also when the batch was applied before."""
    new = ingest.ingest_events(raw, jobs.stored_keys(spark, table_path)).select(*EVENT_COLUMNS)
    _write_once(new, record_path, batch)
    recorded = spark.read.schema(new.schema).parquet(f"{record_path.rstrip('/')}/batch={batch}")
    absent = ingest.new_events(recorded, jobs.stored_keys(spark, table_path)).checkpoint(eager=True)
    if not absent.isEmpty():
        write_events(absent, table_path)
    return recorded


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The stored counts, summed over batches."""
    return spark.read.parquet(counts_path).groupBy(*HOURLY_KEY).agg(F.sum("events").alias("events"))


def start_hourly_counts(spark: SparkSession, table_path: str, counts_path: str) -> None:
    """Count the stored events, unless the counts table has them already."""
    stored = distinct_events(read_events(spark, table_path), "timestamp", *HOURLY_KEY[1:])
    _write_once(hourly_event_counts(stored), counts_path, FIRST_BATCH)


def refresh_hourly_counts(spark: SparkSession, raw: DataFrame, table_path: str, counts_path: str, batch: str) -> DataFrame:
    """Ingest a batch of messages and add its events to the stored hourly counts; returns the counts.

    Only the batch's own events are read and counted.
    """
    ensure_utc(spark)
    jobs.work_dir(spark)
    start_hourly_counts(spark, table_path, counts_path)
    new = ingest_batch(spark, raw, table_path, f"{counts_path.rstrip('/')}_events", batch)
    _write_once(hourly_event_counts(new), counts_path, batch)
    return read_hourly_counts(spark, counts_path)


def _changes(stored: DataFrame, rows: DataFrame, keys: list[str]) -> tuple[int, int]:
    """How many of the rows have a key that is not stored, and how many one that is."""
    old = stored.select(*(F.col(k).alias(f"old_{k}") for k in keys)).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys]
    known = rows.join(old, same, "left_semi").count()
    return rows.count() - known, known


def nightly_update(spark: SparkSession, raw: DataFrame, table_path: str, visits_path: str, counts_path: str,
                   quarantine_path: str, batch: str) -> DataFrame:
    """Bring events, visits, hourly counts and quarantine up to date with a batch of messages.

    Missing visits and counts tables are built from the stored events first.
    Returns one row per table: its rows before and after, and how many keys
    this run added and changed.  Each table is compared only where the batch
    touches it.
    """
    ensure_utc(spark)
    jobs.work_dir(spark)
    if not table_exists(spark, f"{visits_path.rstrip('/')}/_SUCCESS"):
        jobs.build_visits(spark, table_path, visits_path)
    start_hourly_counts(spark, table_path, counts_path)

    def quarantined() -> int:
        return spark.read.parquet(quarantine_path).count() if table_exists(spark, quarantine_path) else 0

    report = []
    before = quarantined()
    rejects = ingest.validate_payloads(raw).where("not is_valid").select("payload_id", "gate", "received_at", "raw_json", "reason")
    jobs.write_quarantine(spark, rejects, quarantine_path)
    after = quarantined()
    report.append(("quarantine", before, after - before, 0, after))

    before = read_events(spark, table_path).count()
    new = ingest_batch(spark, raw, table_path, f"{counts_path.rstrip('/')}_events", batch)
    after = read_events(spark, table_path).count()
    report.append(("events", before, after - before, 0, after))

    stored = jobs.read_visits(spark, visits_path)
    before = stored.count()
    changed = jobs.visit_changes(spark, table_path, visits_path, new)
    added, other = _changes(stored, changed, ["entry_gate", "insertion_id"])
    jobs.replace_visits(spark, visits_path, changed)
    report.append(("visits", before, added, other, before + added))

    counted = read_hourly_counts(spark, counts_path).checkpoint(eager=True)
    before, cells = counted.count(), hourly_event_counts(new).checkpoint(eager=True)
    added, other = _changes(counted, cells, HOURLY_KEY)
    if not _write_once(cells, counts_path, batch):
        added = other = 0
    report.append(("hourly_counts", before, added, other, before + added))
    return spark.createDataFrame(report, "table_name string, rows_before long, added long, changed long, rows_after long")
