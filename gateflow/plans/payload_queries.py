"""Catalog queries over landed upload messages (ingest, archive, validation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gateflow.operators import ingest
from gateflow.plans import jobs, nightly
from gateflow.plans.warehouse import events, table, table_path
from gateflow.session import ensure_utc, fresh_dir
from gateflow.sources.payloads import archive_payloads as write_archive
from gateflow.sources.payloads import read_archive

PAYLOADS = "gate_payloads"


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    from gateflow.sources.events import spread
    from gateflow.sources.payloads import PAYLOAD_COLUMNS
    return spread(table(spark, root, PAYLOADS).select(*PAYLOAD_COLUMNS))


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every message accepted or rejected; rejects are written to a quarantine table."""
    checked = ingest.validate_payloads(_payloads(spark, root))
    rejects = checked.where("NOT is_valid").select("payload_id", "gate", "received_at", "raw_json", "reason")
    jobs.write_quarantine(spark, rejects, fresh_dir(spark, "payload-quarantine"))
    return checked.select("payload_id", "gate", "received_at", "is_valid", "reason", "n_rows")


def fresh_event_table(spark: SparkSession, root: str) -> str:
    """A new event table, partitioned by day, holding the stored events once each."""
    path = fresh_dir(spark, "events")
    jobs.compact_event_table(spark, table_path(root, "gate_events"), path)
    return path


def ingest_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The events that ingesting the landed messages appends to a copy of the event table."""
    ensure_utc(spark)
    target = fresh_event_table(spark, root)
    return jobs.ingest_payloads(spark, root, target, landing_glob=f"{PAYLOADS}.parquet")


def archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Messages archived as text before validation, read back from the archive."""
    ensure_utc(spark)
    path = fresh_dir(spark, "archive")
    write_archive(_payloads(spark, root), path)
    return read_archive(spark, path)


def replay_payload_archive(spark: SparkSession, root: str) -> DataFrame:
    """An event table rebuilt from the raw archive alone."""
    ensure_utc(spark)
    archive = fresh_dir(spark, "archive")
    write_archive(_payloads(spark, root), archive)
    return jobs.replay_payload_archive(spark, archive, fresh_dir(spark, "replayed-events"))


def payload_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_summary(_payloads(spark, root), events(spark, root))


def stamp_source_times(spark: SparkSession, root: str) -> DataFrame:
    """Camera-side times from each row's trajectory end."""
    return ingest.stamp_source_times(_payloads(spark, root), mode="vehicle")


def gate_message_health(spark: SparkSession, root: str) -> DataFrame:
    """Per gate and day: landed messages, invalid and empty-page shares, rows per page."""
    return ingest.gate_message_health(_payloads(spark, root))


def load_id_keyed_table(spark: SparkSession, root: str) -> DataFrame:
    """The table keyed by id alone, loaded from the stored events and the landed messages."""
    target = fresh_dir(spark, "by-id")
    return jobs.load_id_keyed_table(spark, events(spark, root), _payloads(spark, root), target, f"{target}-aside")


def refresh_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of the stored events, refreshed with the landed messages as one batch."""
    counts = fresh_dir(spark, "hourly-counts")
    return nightly.refresh_hourly_counts(spark, _payloads(spark, root), fresh_event_table(spark, root), counts, "landed")


def nightly_update(spark: SparkSession, root: str) -> DataFrame:
    """What one nightly run over the landed messages changes in each stored table."""
    out = fresh_dir(spark, "nightly")
    return nightly.nightly_update(spark, _payloads(spark, root), fresh_event_table(spark, root), f"{out}/visits",
                                  f"{out}/hourly_counts", f"{out}/quarantine", "landed")
