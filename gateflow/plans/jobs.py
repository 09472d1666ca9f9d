"""Jobs that read and write tables: ingest, replay, compaction, merges, exports.

Every job takes paths as arguments.  Intermediate results that are both
written and returned are checkpointed first (to the cluster's shared
checkpoint folder), so the write and the caller see the same rows and a lost
executor never re-runs the upstream reads against a table that has since
changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gateflow.operators import history, ingest
from gateflow.operators.filters import event_filters
from gateflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, EXPORT_COLUMNS
from gateflow.session import ensure_utc, work_dir
from gateflow.sources import audit as audit_log
from gateflow.sources.csv_text import WRITE_OPTIONS, csv_ready, read_csv_text
from gateflow.sources.events import (distinct_events, read_events, table_exists,
                                     with_event_date, write_events)
from gateflow.sources.payloads import read_landing

UTC = dt.timezone.utc


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder: a stable input for write-then-return."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_keys(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The key columns of the stored events; None without a table.

    The event table itself is the only record of what is stored, so a job that
    stops at any point neither loses nor repeats a row when it runs again.
    """
    if not table_exists(spark, table_path):
        return None
    return read_events(spark, table_path).select("gate", "insertion_id")


def _append_new(spark: SparkSession, rows: DataFrame, table_path: str,
                quarantine: tuple[DataFrame, str] | None = None) -> DataFrame:
    out = _materialize(rows.select(*EVENT_COLUMNS))
    if quarantine is not None:
        rejects, qpath = quarantine
        write_quarantine(spark, rejects, qpath)
    if not out.isEmpty():
        write_events(out, table_path, mode="append")
    return out


def write_quarantine(spark: SparkSession, rejects: DataFrame, path: str,
                     key: str | None = "payload_id") -> None:
    """Append rejected rows once: rows already quarantined (by key) are skipped."""
    rows = rejects
    if key is not None and table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    rows = _materialize(rows)
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)


# -- event table maintenance ----------------------------------------------------

def compact_event_table(spark: SparkSession, source_path: str, table_path: str) -> DataFrame:
    """Rewrite an event table with each event once, partitioned by event_date."""
    ensure_utc(spark)
    ev = distinct_events(read_events(spark, source_path))
    write_events(ev, table_path, mode="overwrite")
    return read_events_with_date(spark, table_path)


def read_events_with_date(spark: SparkSession, table_path: str) -> DataFrame:
    df = spark.read.parquet(table_path)
    return df.select(*[F.col(c).cast(EVENT_SCHEMA[c].dataType).alias(c) for c in EVENT_COLUMNS],
                     F.col("event_date").cast("date").alias("event_date"))


def ingest_payloads(spark: SparkSession, landing_path: str, table_path: str,
                    run_date: dt.date | None = None, quarantine_path: str | None = None,
                    landing_glob: str | None = None, landing_format: str = "parquet") -> DataFrame:
    """Batch ingest of landed messages into the event table; returns the appended rows.

    landing_format: `parquet` (message tables with the payload columns) or
    `files` (one body per file in `gate=<route>/` folders).
    run_date limits the run to messages received that UTC day (None: all).
    Invalid messages go to the quarantine table with their reason.  Keys
    already stored are skipped, so running again appends nothing.
    """
    ensure_utc(spark)
    if landing_format == "files":
        from gateflow.sources.payloads import read_payload_files
        raw = read_payload_files(spark, landing_path)
    else:
        raw = read_landing(spark, landing_path, landing_glob)
    if run_date is not None:
        day = dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=UTC)
        raw = raw.where((F.col("received_at") >= F.lit(day))
                        & (F.col("received_at") < F.lit(day + dt.timedelta(days=1))))
    checked = ingest.validate_payloads(raw)
    rejects = checked.where(~F.col("is_valid")).select("payload_id", "gate", "received_at", "raw_json",
                                                       "reason")
    new = ingest.ingest_events(raw, stored_keys(spark, table_path))
    qpath = quarantine_path or f"{table_path.rstrip('/')}_quarantine"
    return _append_new(spark, new, table_path, quarantine=(rejects, qpath))


def load_id_keyed_table(spark: SparkSession, stored: DataFrame, raw: DataFrame, table_path: str,
                        aside_path: str) -> DataFrame:
    """Load events and then messages into a table whose key is the id alone; returns the table.

    Track ids are unique per gate only, so the first row with an id, in load
    order, keeps it for good.  Rows without an id, and rows whose id belongs to
    another gate, go to the table at `aside_path`.  What is stored stays, so
    loading the same input again changes neither table.  The table's files hold
    narrow ranges of ids, so a lookup reads few of them.
    """
    ensure_utc(spark)
    landed = _materialize(ingest.payload_events(raw))  # read twice, parsed once
    # the first row of an id is the same however many copies it has
    rows = ingest.in_load_order(stored.select(*EVENT_COLUMNS), landed).where("insertion_id is not null")
    new = ingest.first_rows(rows, ["insertion_id"], ["place"]).select(*EVENT_COLUMNS)
    known = table_exists(spark, table_path)
    if known:
        new = new.join(spark.read.parquet(table_path).select("insertion_id"), "insertion_id", "left_anti")
    new = _materialize(new.select(*EVENT_COLUMNS))
    if not (known and new.isEmpty()):
        new.repartitionByRange("insertion_id").sortWithinPartitions("insertion_id").write.mode("append").parquet(table_path)
    loaded = spark.read.parquet(table_path).select(*EVENT_COLUMNS)

    owners = loaded.select("insertion_id", F.col("gate").alias("owner"))
    rows = distinct_events(stored.select(*EVENT_COLUMNS).unionByName(landed.select(*EVENT_COLUMNS)))
    aside = (rows.join(owners, "insertion_id", "left")
             .where(F.col("insertion_id").isNull() | ~F.col("owner").eqNullSafe(F.col("gate"))).select(*EVENT_COLUMNS))
    known = table_exists(spark, aside_path)
    aside = _materialize(aside.subtract(spark.read.parquet(aside_path)) if known else aside.distinct())
    if not (known and aside.isEmpty()):
        aside.write.mode("append").parquet(aside_path)
    return loaded


def replay_payload_archive(spark: SparkSession, archive_path: str, table_path: str) -> DataFrame:
    """Rebuild an event table from the raw archive alone; two replays are identical."""
    from gateflow.sources.payloads import read_archive
    ensure_utc(spark)
    events = ingest.ingest_events(read_archive(spark, archive_path), None).select(*EVENT_COLUMNS)
    write_events(events, table_path, mode="overwrite")
    return read_events(spark, table_path).select(*EVENT_COLUMNS)


def merge_legacy_events(spark: SparkSession, legacy: DataFrame, table_path: str) -> DataFrame:
    """Upsert the older layout into the event table: keys already stored stay.

    Returns the whole table afterwards.  A second run finds every legacy key
    stored and appends nothing.
    """
    ensure_utc(spark)
    _append_new(spark, history.merge_legacy(stored_keys(spark, table_path), legacy), table_path)
    return read_events(spark, table_path).select(*EVENT_COLUMNS)


def load_event_snapshots(spark: SparkSession, csv_path: str, table_path: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Load CSV snapshots: parse times, quarantine failures, append keys not stored."""
    from gateflow.sources.snapshots import read_snapshot_csv
    ensure_utc(spark)
    snap = read_snapshot_csv(spark, csv_path)
    qpath = quarantine_path or f"{table_path.rstrip('/')}_snapshot_quarantine"
    write_quarantine(spark, history.snapshot_rejects(snap), qpath, key="row_hash")
    stored = stored_keys(spark, table_path)
    rows = history.snapshot_events(snap) if stored is None else history.load_snapshots(snap, stored)
    return _append_new(spark, rows, table_path)


def unify_event_history(spark: SparkSession, stored: DataFrame, raw: DataFrame, legacy: DataFrame,
                        snapshots: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """One event history from every source, each key once, written partitioned by day."""
    ensure_utc(spark)
    checked = ingest.validate_payloads(raw)
    write_quarantine(spark, checked.where(~F.col("is_valid"))
                     .select("payload_id", "gate", "received_at", "raw_json", "reason"),
                     f"{quarantine_path.rstrip('/')}/payloads")
    write_quarantine(spark, history.snapshot_rejects(snapshots), f"{quarantine_path.rstrip('/')}/snapshots",
                     key="row_hash")
    unified = history.unify_history(
        distinct_events(stored),
        ingest.first_sightings(ingest.payload_events(raw)),
        history.legacy_events(legacy),
        history.snapshot_events(snapshots))
    out = with_event_date(unified)
    (out.hint("rebalance", "event_date")
        .write.mode("overwrite").partitionBy("event_date").parquet(table_path))
    return spark.read.parquet(table_path).select(*EVENT_COLUMNS, "source")


# -- exports ---------------------------------------------------------------------

def _export_csv(rows: DataFrame, order, out_cols, path: str, timestamp_format: str,
                single_file: bool = True) -> int:
    """Write rows in order as CSV with a header; returns the rows written.

    The sort runs range-partitioned over the cluster.  With `single_file` the
    sorted partitions are merged into one file by one task; otherwise each
    sorted range is its own part file (`part-00000`, `part-00001`, ... in
    order), each with a header, and the write stays parallel.  The count is
    observed on the written rows themselves, after the sort.
    """
    obs = Observation("export")
    ordered = csv_ready(rows.orderBy(*order).select(*out_cols)).observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        ordered = ordered.coalesce(1)
    (ordered.write.mode("overwrite")
            .options(**WRITE_OPTIONS, timestampFormat=timestamp_format)
            .csv(path))
    return int(obs.get.get("rows", 0))


EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
WHOLE_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _read_back(spark: SparkSession, path: str, schema: str, columns,
               timestamp_format: str = EXPORT_TIMESTAMP_FORMAT) -> DataFrame:
    from gateflow.operators.paging import with_file_row_numbers
    back = read_csv_text(spark, path, schema, timestampFormat=timestamp_format)
    return with_file_row_numbers(back).select("row_no", *columns)


def _filters_doc(**filters) -> dict:
    return {k: v for k, v in filters.items() if v}


def export_events(spark: SparkSession, ev: DataFrame, path: str, audit_path: str, *,
                  user: str | None = None, file_name: str = "events.csv", start=None, end=None,
                  prefixes=None, categories=None, colors=None, gates=None, search=None,
                  export_type: str = "Full Database", now: dt.datetime | None = None,
                  single_file: bool = True, timestamp_format: str = EXPORT_TIMESTAMP_FORMAT) -> DataFrame:
    """Export filtered vehicle events newest first as CSV; audit the rows written.

    One file by default; `single_file=False` writes ordered part files so a
    very large export is written in parallel.  With WHOLE_SECONDS_FORMAT the
    file shows UTC times without their fraction.

    Only rows with a timestamp and a category other than NULL or pedestrian
    are exported.  Returns the file read back, numbered in file order.
    """
    from gateflow.functions.events import is_vehicle
    from gateflow.operators.paging import newest_first
    ensure_utc(spark)
    from gateflow.sources.events import within_days
    pred = event_filters(start, end, prefixes, categories, colors, gates, search) & is_vehicle()
    rows = distinct_events(within_days(ev, start, end).where(pred))
    written = _export_csv(rows, newest_first(), EXPORT_COLUMNS, path, timestamp_format, single_file)
    filters = _filters_doc(startDate=start, endDate=end, licensePrefix=prefixes, categories=categories,
                           colors=colors, gates=gates, search=search)
    audit_log.append_audit(spark, audit_path, file_name, ".csv", export_type, filters, written, user, now)
    schema = ", ".join(f"`{c}` {'timestamp' if c == 'timestamp' else 'string'}" for c in EXPORT_COLUMNS)
    return _read_back(spark, path, schema, EXPORT_COLUMNS, timestamp_format)


ROWS_PER_SHEET = 1_048_575  # what a spreadsheet opens, less the header line


def export_spreadsheet(spark: SparkSession, ev: DataFrame, path: str, audit_path: str, *,
                       user: str | None = None, file_name: str = "events", start=None, end=None,
                       prefixes=None, categories=None, colors=None, gates=None, search=None,
                       export_type: str = "Full Database", now: dt.datetime | None = None,
                       rows_per_sheet: int = ROWS_PER_SHEET) -> DataFrame:
    """Export filtered vehicle events newest first, cut into sheets that a spreadsheet can open.

    Each sheet is one CSV file with a header in its folder `sheet=<n>`; all but
    the last hold exactly `rows_per_sheet` rows.  The rows are sorted over the
    cluster and numbered from the sizes of the sorted ranges, so the sheets are
    written in parallel, each by a task of its own.  Times are text in whole
    UTC seconds, the fraction cut off.  The audit log gets one row with the
    rows written.

    Returns the sheets read back, with sheet and row_no (both from 1).
    """
    from gateflow.functions.events import is_vehicle
    from gateflow.operators.paging import newest_first, with_file_row_numbers, with_row_numbers
    from gateflow.sources.events import within_days
    if rows_per_sheet < 1:
        raise ValueError("a sheet has at least one row")
    ensure_utc(spark)
    pred = event_filters(start, end, prefixes, categories, colors, gates, search) & is_vehicle()
    rows = distinct_events(within_days(ev, start, end).where(pred))
    ordered = _materialize(rows.orderBy(*newest_first()).select(*EXPORT_COLUMNS))
    sheets = max(1, -(-ordered.count() // rows_per_sheet))
    place = F.floor((F.col("row_no") - 1) / F.lit(rows_per_sheet)).cast("int")
    obs = Observation("sheets")
    cut = (csv_ready(with_row_numbers(ordered).withColumn("timestamp", F.date_format("timestamp", WHOLE_SECONDS_FORMAT)))
           .withColumn("sheet", place + 1).repartitionById(sheets, F.col("sheet") - 1)
           .sortWithinPartitions("sheet", "row_no").observe(obs, F.count(F.lit(1)).alias("rows")))
    cut.select("sheet", *EXPORT_COLUMNS).write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy("sheet").csv(path)
    filters = _filters_doc(startDate=start, endDate=end, licensePrefix=prefixes, categories=categories,
                           colors=colors, gates=gates, search=search)
    audit_log.append_audit(spark, audit_path, file_name, ".csv", export_type, filters,
                           int(obs.get.get("rows", 0)), user, now)
    if ordered.isEmpty():
        return spark.createDataFrame([], ", ".join(["sheet long, row_no long", *(f"{c} string" for c in EXPORT_COLUMNS)]))
    back = read_csv_text(spark, path, ", ".join([*(f"{c} string" for c in EXPORT_COLUMNS), "sheet int"]))
    numbered = with_file_row_numbers(back)
    first = numbered.groupBy("sheet").agg(F.min("row_no").alias("first"))  # one row per sheet
    return numbered.join(F.broadcast(first), "sheet").select(
        F.col("sheet").cast("long").alias("sheet"), (F.col("row_no") - F.col("first") + 1).alias("row_no"), *EXPORT_COLUMNS)


VISIT_REPORT_COLUMNS = ["insertion_id", "license_plate", "category", "color", "entry_gate",
                        "entry_time_text", "exit_gate", "exit_time_text", "zone", "description",
                        "exit_insertion_id", "duration_seconds", "duration_label", "duration_hours"]
VISIT_REPORT_SCHEMA = ("insertion_id string, license_plate string, category string, color string, "
                       "entry_gate string, entry_time_text string, exit_gate string, exit_time_text string, "
                       "zone string, description string, exit_insertion_id string, duration_seconds double, "
                       "duration_label string, duration_hours double")


def export_visit_report(spark: SparkSession, ev: DataFrame, path: str, audit_path: str, *,
                        user: str | None = None, file_name: str = "visits.csv", start=None, end=None,
                        prefixes=None, categories=None, colors=None, gates=None,
                        gate_side: str = "entry", search=None, now: dt.datetime | None = None,
                        single_file: bool = True) -> DataFrame:
    """Export the filtered visit list as CSV in search order; audit the rows written."""
    from gateflow.operators import visits
    ensure_utc(spark)
    picked = visits.filtered_visits(ev, start, end, prefixes, categories, colors, gates, gate_side, search)
    report = visits.visit_report(picked, keep=("entry_time",))
    written = _export_csv(report, visits.visit_order(), VISIT_REPORT_COLUMNS, path, EXPORT_TIMESTAMP_FORMAT,
                          single_file)
    filters = _filters_doc(startDate=start, endDate=end, licensePrefix=prefixes, categories=categories,
                           colors=colors, gates=gates, search=search)
    audit_log.append_audit(spark, audit_path, file_name, ".csv", "Visits", filters, written, user, now)
    return _read_back(spark, path, VISIT_REPORT_SCHEMA, VISIT_REPORT_COLUMNS)


# -- visits table and database mirror ----------------------------------------------

def write_visits(visits_df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a visits table partitioned by the entry's UTC day.

    With mode `dynamic`, only the entry days present in the rows are replaced.
    """
    out = visits_df.withColumn("entry_date", F.to_date("entry_time"))
    writer = out.hint("rebalance", "entry_date").write
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.partitionBy("entry_date").parquet(path)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    from gateflow.schema import VISIT_COLUMNS
    return spark.read.parquet(path).select(*VISIT_COLUMNS)


def build_visits(spark: SparkSession, table_path: str, visits_path: str) -> DataFrame:
    """Match every entry of the event table and store the visits table."""
    from gateflow.operators.visits import match_visits
    ensure_utc(spark)
    write_visits(match_visits(read_events(spark, table_path)), visits_path)
    return read_visits(spark, visits_path)


def refresh_visits(spark: SparkSession, table_path: str, visits_path: str,
                   appended: DataFrame) -> DataFrame:
    """Bring the visits table up to date after `appended` events joined the event table.

    Only entry days with a changed visit are written again; a batch applied
    twice changes nothing.
    """
    ensure_utc(spark)
    replace_visits(spark, visits_path, visit_changes(spark, table_path, visits_path, appended))
    return read_visits(spark, visits_path)


def visit_changes(spark: SparkSession, table_path: str, visits_path: str, appended: DataFrame) -> DataFrame:
    """New and changed visits after `appended` events joined the event table.

    A stored visit can change only if it is open or a new exit comes before
    its own, so those are compared with the batch alone.  New entries also need
    stored exits, read from their own day on.
    """
    from gateflow.functions.events import is_entry, is_exit, is_plated
    from gateflow.operators.visits import match_visits
    from gateflow.schema import VISIT_COLUMNS
    from gateflow.sources.events import within_days
    batch = appended.where(is_plated()).select(*EVENT_COLUMNS)
    plates = batch.select("license_plate").distinct()
    entered, left = batch.agg(F.min(F.when(is_entry(), F.unix_micros("timestamp"))),
                              F.min(F.when(is_exit(), F.unix_micros("timestamp")))).first()
    stored = spark.read.parquet(visits_path)
    reached = F.col("exit_time").isNull() | (F.col("exit_time") >= F.timestamp_micros(F.lit(left)))
    known = stored.where(reached if left is not None else F.lit(False)).join(plates, "license_plate", "left_semi")
    rows = (batch.unionByName(known.withColumnsRenamed({"entry_gate": "gate", "entry_time": "timestamp"})
                              .select(*EVENT_COLUMNS))
            .unionByName(known.where("exit_time is not null").select(
                "license_plate", F.col("exit_insertion_id").alias("insertion_id"), F.col("exit_gate").alias("gate"),
                F.col("exit_time").alias("timestamp")), allowMissingColumns=True))
    if entered is not None:
        since = dt.datetime.fromtimestamp(entered // 1_000_000, UTC)
        exits = within_days(read_events(spark, table_path), since).where(is_exit() & (F.col("timestamp") >= F.lit(since)))
        rows = rows.unionByName(exits.join(plates, "license_plate", "left_semi").select(*EVENT_COLUMNS))
    return _materialize(match_visits(rows).select(*VISIT_COLUMNS).subtract(known.select(*VISIT_COLUMNS)))


def with_changes(visits_df: DataFrame, changed: DataFrame) -> DataFrame:
    """The visits with new and changed ones in place of those with their keys."""
    from gateflow.schema import VISIT_COLUMNS
    keys = changed.select(F.col("entry_gate").alias("new_gate"), F.col("insertion_id").alias("new_id"))
    kept = visits_df.join(keys, [F.col("entry_gate").eqNullSafe(F.col("new_gate")),
                                 F.col("insertion_id").eqNullSafe(F.col("new_id"))], "left_anti")
    return kept.select(*VISIT_COLUMNS).unionByName(changed.select(*VISIT_COLUMNS))


def replace_visits(spark: SparkSession, visits_path: str, changed: DataFrame) -> None:
    """Put new and changed visits into the stored table; only their entry days are written again."""
    days = changed.select(F.to_date("entry_time").alias("entry_date")).distinct()
    stored = spark.read.parquet(visits_path).join(days, "entry_date", "left_semi")
    replacement = _materialize(with_changes(stored, changed))
    if not replacement.isEmpty():
        write_visits(replacement, visits_path, mode="dynamic")


def correct_misread_visits(spark: SparkSession, ev: DataFrame, visits_path: str) -> DataFrame:
    """Correct the visits table where a misread plate hid a vehicle's exit; returns the changed visits.

    Visits are matched afresh from the events, so a run that is started again
    finds the same corrections.  A table that isn't there yet is written once,
    already corrected.
    """
    from gateflow.operators.plates import plate_misreads
    from gateflow.operators.visits import match_visits, misread_corrections
    ensure_utc(spark)
    matched = _materialize(match_visits(ev))
    changed = _materialize(misread_corrections(ev, matched, plate_misreads(ev)))
    if table_exists(spark, visits_path):
        replace_visits(spark, visits_path, changed)
    else:
        write_visits(with_changes(matched, changed), visits_path)
    return changed


def fill_missing_attributes(spark: SparkSession, ev: DataFrame, table_path: str) -> DataFrame:
    """Write the event table with missing categories and colors filled in, and read it back."""
    from gateflow.operators import plates
    ensure_utc(spark)
    filled = with_event_date(plates.fill_missing_attributes(ev))
    filled.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(table_path)
    return spark.read.parquet(table_path).drop("event_date")


def mirror_events_jdbc(spark: SparkSession, ev: DataFrame, url: str, table: str,
                       num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Copy each event once into a database table, then read it back in ranges."""
    from gateflow.sources.jdbc import read_jdbc, write_jdbc
    write_jdbc(distinct_events(ev), url, table, properties=properties)
    return read_jdbc(spark, url, table, num_partitions, properties)
