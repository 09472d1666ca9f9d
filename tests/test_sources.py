"""Round trips through the archive, CSV exports, snapshots, legacy rows and JDBC."""

from __future__ import annotations

import datetime as dt
import os

from gateflow.operators import audit, history
from gateflow.plans import jobs
from gateflow.schema import AUDIT_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from gateflow.functions.timeparse import parse_timestamp_text

UTC = dt.timezone.utc


def test_timestamp_text_shapes(spark):
    cases = {
        "2025-08-03 14:22:05.123456+00:00": "2025-08-03 14:22:05.123456",
        "2025-08-03T14:22:05.123Z": "2025-08-03 14:22:05.123",
        "2025-08-03T16:22:05+02:00": "2025-08-03 14:22:05",
        "Sun, 03 Aug 2025 14:22:05 GMT": "2025-08-03 14:22:05",
        "Mon, 03 Aug 2025 14:22:05 UTC": "2025-08-03 14:22:05",
        "1754230925123": "2025-08-03 14:22:05.123",
        "  2025-08-03 14:22:05  ": "2025-08-03 14:22:05",
        "2025-02-30 10:00:00": None, "31/08/2025 07:15": None, "NaT": None, "": None, " ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r.raw: r.ts for r in df.select("raw", parse_timestamp_text(df["raw"]).alias("ts")).collect()}
    for raw, want in cases.items():
        ts = got[raw]
        if want is None:
            assert ts is None, raw
        else:
            assert ts is not None and ts.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".") == \
                want.rstrip("0").rstrip("."), raw
    assert got[None] is None


def test_compact_then_compact_again_is_identical(spark, sf_small, scratch):
    a = jobs.compact_event_table(spark, f"{sf_small}/gate_events.parquet", os.path.join(scratch, "a"))
    b = jobs.compact_event_table(spark, os.path.join(scratch, "a"), os.path.join(scratch, "b"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("gate", "insertion_id").distinct().count() == a.count()


def test_ingest_twice_appends_nothing(spark, sf_small, scratch):
    table = os.path.join(scratch, "events")
    jobs.compact_event_table(spark, f"{sf_small}/gate_events.parquet", table)
    first = jobs.ingest_payloads(spark, sf_small, table, landing_glob="gate_payloads.parquet")
    second = jobs.ingest_payloads(spark, sf_small, table, landing_glob="gate_payloads.parquet")
    assert first.count() > 0 and second.count() == 0
    q = spark.read.parquet(table + "_quarantine")
    assert q.count() == q.select("payload_id").distinct().count()


def test_legacy_merge_keeps_stored_rows_and_is_repeatable(spark, sf_small, scratch):
    table = os.path.join(scratch, "events")
    stored = jobs.compact_event_table(spark, f"{sf_small}/gate_events.parquet", table).select(*EVENT_COLUMNS)
    legacy = spark.read.parquet(f"{sf_small}/legacy_gate_events.parquet")
    once = jobs.merge_legacy_events(spark, legacy, table)
    twice = jobs.merge_legacy_events(spark, legacy, table)
    assert once.count() == twice.count()
    assert stored.exceptAll(once).count() == 0
    assert once.select("gate", "insertion_id").distinct().count() == once.count()


def test_snapshot_load_then_reload_adds_nothing(spark, sf_small, scratch):
    csv = os.path.join(scratch, "csv")
    spark.read.parquet(f"{sf_small}/event_snapshots.parquet").write.option("header", "true") \
        .option("escape", '"').csv(csv)
    table = os.path.join(scratch, "events")
    jobs.compact_event_table(spark, f"{sf_small}/gate_events.parquet", table)
    first = jobs.load_event_snapshots(spark, csv, table)
    second = jobs.load_event_snapshots(spark, csv, table)
    assert first.count() > 0 and second.count() == 0
    assert first.where("timestamp IS NULL").count() == 0


def test_unify_prefers_sources_in_order(spark, scratch):
    def ev(rows):
        return spark.createDataFrame(
            [(i, p, "car", "w", dt.datetime(2024, 1, 1, tzinfo=UTC), g, "1", "d") for i, p, g in rows], EVENT_SCHEMA)
    stored = ev([("1", "S", "g_in")])
    ingested = ev([("1", "I", "g_in"), ("2", "I", "g_in")])
    legacy = ev([("2", "L", "g_in"), ("3", "L", "g_in")])
    snap = ev([("3", "N", "g_in"), ("4", "N", "g_in")])
    got = {r.insertion_id: (r.license_plate, r.source)
           for r in history.unify_history(stored, ingested, legacy, snap).collect()}
    assert got == {"1": ("S", "stored"), "2": ("I", "ingest"), "3": ("L", "legacy"), "4": ("N", "snapshot")}


def test_export_file_matches_rows_and_audit(spark, sf_small, scratch):
    from gateflow.plans.warehouse import events
    out = os.path.join(scratch, "export")
    audit_path = os.path.join(scratch, "audit")
    back = jobs.export_events(spark, events(spark, sf_small), out, audit_path, user="tester",
                              categories=["car"])
    rows = back.orderBy("row_no").collect()
    times = [r.timestamp for r in rows]
    assert times == sorted(times, reverse=True)
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    log = spark.read.parquet(audit_path).collect()
    assert len(log) == 1 and log[0].record_count == len(rows) and log[0].user == "tester"
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1


def test_jdbc_round_trip(spark, sf_small, scratch):
    from gateflow.plans.warehouse import events
    from gateflow.sources.events import distinct_events
    ev = events(spark, sf_small)
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    back = jobs.mirror_events_jdbc(spark, ev, url, "GATE_EVENTS", num_partitions=4)
    want = distinct_events(ev)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_export_history_and_audit_filters(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/export_audit.parquet")
    hist = audit.export_history(log, keep=3).orderBy("seq").collect()
    assert [r.seq for r in hist] == list(range(1, len(hist) + 1))
    assert all(r.user is not None for r in hist)
    parsed = {r.id: r for r in audit.audit_filters(log).collect()}
    assert len(parsed) == log.count()
    for r in parsed.values():
        if not r.filters_valid:
            assert r.categories is None and r.license_prefixes is None


def test_ingest_stopped_after_its_write_repeats_nothing(spark, sf_small, scratch):
    table = os.path.join(scratch, "events")
    jobs.compact_event_table(spark, f"{sf_small}/gate_events.parquet", table)
    before = spark.read.parquet(table).count()
    appended = jobs.ingest_payloads(spark, sf_small, table, landing_glob="gate_payloads.parquet").count()
    # the write of the events is the only one that records them, so a re-run finds every key
    assert jobs.ingest_payloads(spark, sf_small, table, landing_glob="gate_payloads.parquet").count() == 0
    stored = spark.read.parquet(table)
    assert stored.count() == before + appended == stored.select("gate", "insertion_id").distinct().count()


def test_period_filters_prune_day_partitions(spark, sf_small, scratch):
    from gateflow.operators import stats
    from gateflow.plans.warehouse import latest_instant
    from gateflow.sources.events import read_events
    table = os.path.join(scratch, "events")
    jobs.compact_event_table(spark, f"{sf_small}/gate_events.parquet", table)
    part, flat = read_events(spark, table), read_events(spark, f"{sf_small}/gate_events.parquet")
    as_of = latest_instant(flat)
    got = stats.category_change(part, "week", as_of)
    want = stats.category_change(flat, "week", as_of)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan or "event_date#" in plan.split("PartitionFilters")[1][:200]


def _land_files(folder, bodies):
    # invented upload bodies, one file per message under its gate's folder
    for gate, name, body in bodies:
        os.makedirs(os.path.join(folder, f"gate={gate}"), exist_ok=True)
        with open(os.path.join(folder, f"gate={gate}", name), "w", encoding="utf-8") as fh:
            fh.write(body)


def test_ingest_from_message_files(spark, scratch):
    body = '{"cube_id": 3, "data": {"header": ["ID", "License plate", "Category"], "data": [["9", "ZZ", "van"]]}}'
    landing = os.path.join(scratch, "in")
    _land_files(landing, [("lot1_car_in", "m1", body)])
    table = os.path.join(scratch, "events")
    first = jobs.ingest_payloads(spark, landing, table, landing_format="files").collect()
    assert [(r.gate, r.insertion_id, r.category, r.description) for r in first] == [
        ("lot1_car_in", "9", "van", "Car In")]
    assert jobs.ingest_payloads(spark, landing, table, landing_format="files").count() == 0


def test_export_as_ordered_part_files_reads_back_in_order(spark, sf_mid, scratch):
    from gateflow.plans.warehouse import events
    one = jobs.export_events(spark, events(spark, sf_mid), os.path.join(scratch, "one"),
                             os.path.join(scratch, "audit"), categories=["car"])
    # small data: keep the sorted ranges apart so several part files are written
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        many = jobs.export_events(spark, events(spark, sf_mid), os.path.join(scratch, "many"),
                                  os.path.join(scratch, "audit"), categories=["car"], single_file=False)
        many = spark.createDataFrame(many.collect(), many.schema)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [f for f in os.listdir(os.path.join(scratch, "many")) if f.endswith(".csv")]
    assert len(files) > 1
    a = [tuple(r) for r in one.orderBy("row_no").collect()]
    b = [tuple(r) for r in many.orderBy("row_no").collect()]
    assert a == b and [r[0] for r in a] == list(range(1, len(a) + 1))
    log = spark.read.parquet(os.path.join(scratch, "audit")).orderBy("id").collect()
    assert [r.record_count for r in log] == [len(a), len(a)]


def test_export_with_whole_seconds(spark, sf_small, scratch):
    from gateflow.plans.warehouse import events
    path = os.path.join(scratch, "seconds")
    back = jobs.export_events(spark, events(spark, sf_small), path, os.path.join(scratch, "seconds_audit"),
                              timestamp_format=jobs.WHOLE_SECONDS_FORMAT)
    assert back.where("timestamp != date_trunc('second', timestamp)").count() == 0
    texts = spark.read.option("header", True).option("multiLine", True).csv(path).select("timestamp")
    assert texts.where(r"timestamp rlike '^[0-9-]{10} [0-9:]{8}$'").count() == back.count() > 0


def test_sheets_are_full_and_in_order(spark, scratch):
    # Times with fractions, repeated rows and odd texts, made up for the test.
    at = dt.datetime(2025, 3, 1, tzinfo=UTC)
    texts = ["a", "", " b ", None, 'say "x", y', "two\nlines", "\u0001", "\u0001\u0001z", "Öß"]
    rows = [(str(i), texts[i % 9], "car" if i % 5 else "pedestrian", texts[(i + 3) % 9],
             at + dt.timedelta(microseconds=i // 2 * 700_001), f"g{i % 3}", None, texts[(i + 5) % 9]) for i in range(200)]
    ev = spark.createDataFrame(rows + rows[:40], EVENT_SCHEMA).repartition(7)
    path, log = os.path.join(scratch, "sheets"), os.path.join(scratch, "audit")
    back = jobs.export_spreadsheet(spark, ev, path, log, rows_per_sheet=30, user="tester").orderBy("sheet", "row_no").collect()
    kept = sorted((r for r in rows if r[2] == "car"), key=lambda r: (-r[4].timestamp(), r[5], r[0]))
    want = [(i // 30 + 1, i % 30 + 1, f"{r[4]:%Y-%m-%d %H:%M:%S}", r[1], r[2], r[3], r[5], r[6], r[7], r[0]) for i, r in enumerate(kept)]
    assert [tuple(r) for r in back] == want
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".csv")]
    assert len(files) == 6
    assert [r.record_count for r in spark.read.parquet(log).collect()] == [160]
    none = jobs.export_spreadsheet(spark, ev, os.path.join(scratch, "none"), log, categories=["bus"])
    assert none.columns == ["sheet", "row_no", *jobs.EXPORT_COLUMNS] and none.count() == 0


def test_audit_filters_of_odd_texts(spark):
    from gateflow.operators.audit import audit_filters
    # Made-up filter texts and what they mean: valid, start date, prefixes.
    cases = {
        '{"licensePrefix": "[AB"}': (True, None, ["[AB"]), '{"licensePrefix": ["A", "B"]}': (True, None, ["A", "B"]),
        '{"licensePrefix": []}': (True, None, []), '{"licensePrefix": null}': (True, None, None),
        '{"startDate": "2025-01-01"} junk': (False, None, None), "[1]": (False, None, None), "": (False, None, None),
        '{"startDate": "2025-01-01Tgarbage"}': (True, None, None),
        '{"startDate": "2025-01-31T23:59:59.999Z"}': (True, dt.date(2025, 1, 31), None),
        ' {"startDate": "2025-02-01"}\n': (True, dt.date(2025, 2, 1), None)}
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    log = spark.createDataFrame([(i, "f", ".csv", "x", text, 1, None, at) for i, text in enumerate(cases)], AUDIT_SCHEMA)
    got = audit_filters(log).orderBy("id").collect()
    assert [(r.filters_valid, r.start_date, r.license_prefixes) for r in got] == list(cases.values())
