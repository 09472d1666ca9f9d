"""Streaming jobs: batch twins, restarts, and a crash between sink write and commit.

The crash is simulated by deleting the newest entry of the query's own commit
log (in a folder the test created): Spark then runs that micro-batch again on
restart, exactly as after a driver lost between writing and committing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from events_fixture import t
from gateflow.functions.events import is_entry, is_exit, is_vehicle
from gateflow.schema import EVENT_SCHEMA
from gateflow.streaming import counts, visits
from gateflow.streaming.common import event_stream

UTC = dt.timezone.utc


def _rows(day: int, n: int, start: int):
    # invented events: alternating entries and exits of a few plates on one day
    out = []
    for i in range(n):
        gate = "s_car_in" if i % 2 == 0 else "s_car_out"
        cat = "pedestrian" if i % 7 == 0 else "car"
        out.append((str(start + i), f"P{i % 3}", cat, "white",
                    dt.datetime(2024, 1, day, 8, i % 60, tzinfo=UTC), gate, "1", "d"))
    return out


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _forget_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _daily_twin(ev):
    ev = ev.distinct().where(F.col("timestamp").isNotNull())
    return (ev.where(is_vehicle() & (is_entry() | is_exit())).groupBy(F.to_date("timestamp").alias("day"))
              .agg(F.count_if(is_entry()).alias("entries"), F.count_if(is_exit()).alias("exits")))


def test_daily_counts_survive_a_replayed_batch(spark, scratch):
    landing, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    staging, out = os.path.join(scratch, "staging"), os.path.join(scratch, "out")
    first, late, copies = _rows(2, 20, 0), _rows(1, 10, 100), _rows(2, 5, 0)

    def run():
        counts.stream_daily_counts(spark, event_stream(spark, landing, max_files_per_trigger=1),
                                   staging, out, ckpt).awaitTermination()

    _land(spark, landing, "a", first)
    run()
    _land(spark, landing, "b", late + copies)   # a late day and stored copies
    run()
    _forget_last_commit(ckpt)
    run()                                        # the last batch runs again
    got = sorted(map(tuple, counts.read_daily_counts(spark, out).collect()))
    want = sorted(map(tuple, _daily_twin(spark.createDataFrame(first + late + copies, EVENT_SCHEMA)).collect()))
    assert got == want
    staged = spark.read.parquet(staging)
    assert staged.count() == staged.select("gate", "insertion_id").distinct().count()


def test_daily_counts_stage_only_the_keys_that_they_count(spark, scratch):
    landing, staging, out = (os.path.join(scratch, x) for x in ("in", "staging", "out"))
    _land(spark, landing, "a", _rows(2, 20, 0))
    counts.stream_daily_counts(spark, event_stream(spark, landing), staging, out, os.path.join(scratch, "ckpt")).awaitTermination()
    staged = spark.read.parquet(staging)
    assert set(staged.columns) == {"gate", "insertion_id", "event_date", "batch_id"}
    assert staged.count() == sum(r[2] != "pedestrian" for r in _rows(2, 20, 0))


def test_visit_stream_edge_cases_out_of_order(spark, scratch):
    from events_fixture import WITHIN_MATCHES, VISIT_ROWS
    rows = [(i, p, c, "white", t(ts), g, "1", "Counter") for i, p, c, ts, g in VISIT_ROWS]
    landing, ckpt, staging, out = (os.path.join(scratch, x) for x in ("in", "ckpt", "staging", "out"))
    # later rows land first; the last file carries copies and a far-future heartbeat
    heartbeat = [("hb", "heartbeat", None, None, t("2030-01-01 00:00:00"), "clock_out", None, None)]
    for name, part in (("a", rows[10:]), ("b", rows[:10]), ("c", rows[:3] + heartbeat)):
        _land(spark, landing, name, part)
    visits.stream_visits(spark, event_stream(spark, landing, max_files_per_trigger=1), staging, out,
                         ckpt).awaitTermination()
    got = {r.insertion_id: (r.exit_insertion_id, r.duration) for r in visits.read_stream_visits(spark, out).collect()}
    assert got == WITHIN_MATCHES


def test_folding_the_change_log_keeps_the_counts(spark, scratch):
    landing, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    staging, out = os.path.join(scratch, "staging"), os.path.join(scratch, "out")

    def run():
        counts.stream_daily_counts(spark, event_stream(spark, landing, max_files_per_trigger=1),
                                   staging, out, ckpt).awaitTermination()

    _land(spark, landing, "a", _rows(2, 20, 0))
    _land(spark, landing, "b", _rows(1, 10, 100))
    run()
    before = sorted(map(tuple, counts.read_daily_counts(spark, out).collect()))
    upto = counts.fold_changes(spark, out, counts.DAILY_KEY)
    assert upto == 1
    assert sorted(map(tuple, counts.read_daily_counts(spark, out).collect())) == before
    _land(spark, landing, "c", _rows(2, 8, 200))
    run()
    rows = _rows(2, 20, 0) + _rows(1, 10, 100) + _rows(2, 8, 200)
    want = sorted(map(tuple, _daily_twin(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()))
    assert sorted(map(tuple, counts.read_daily_counts(spark, out).collect())) == want
    assert counts.fold_changes(spark, out, counts.DAILY_KEY) == 2
    assert sorted(map(tuple, counts.read_daily_counts(spark, out).collect())) == want


def test_visit_stream_writes_what_describes_an_entry_once(spark, scratch):
    landing, ckpt, staging, out = (os.path.join(scratch, x) for x in ("in", "ckpt", "staging", "out"))
    # invented events: an entry whose exit comes in the next batch
    for name, row in (("a", ("1", "AA", "car", "white", t("2024-03-01 08:00:00"), "s_car_in", "1", "d")),
                      ("b", ("2", "AA", "car", "white", t("2024-03-01 09:00:00"), "s_car_out", "1", "d"))):
        _land(spark, landing, name, [row])
        visits.stream_visits(spark, event_stream(spark, landing), staging, out, ckpt).awaitTermination()
    assert set(spark.read.parquet(staging).columns) == {"license_plate", "timestamp", "gate", "insertion_id",
                                                        "event_date", "batch_id"}
    assert [r.color for r in spark.read.parquet(out).orderBy("batch_id").collect()] == ["white", None]
    assert [(r.color, r.exit_insertion_id, r.duration) for r in visits.read_stream_visits(spark, out).collect()] == [
        ("white", "2", 3600.0)]


def test_late_rows_correct_visits_already_emitted(spark, scratch):
    landing, ckpt, staging, out = (os.path.join(scratch, x) for x in ("in", "ckpt", "staging", "out"))

    def land(name, *rows):
        _land(spark, landing, name, [(i, p, "car", "white", t(ts), g, "1", "d") for i, p, ts, g in rows])
        visits.stream_visits(spark, event_stream(spark, landing, max_files_per_trigger=1), staging, out,
                             ckpt).awaitTermination()
        return {r.insertion_id: r.exit_insertion_id for r in visits.read_stream_visits(spark, out).collect()}

    # invented events: a visit, an earlier exit stored late, and an entry and its exit months behind the stream
    assert land("a", ("1", "AA", "2024-03-01 08:00:00", "s_car_in"), ("2", "AA", "2024-03-01 12:00:00", "s_car_out"),
                ("3", "BB", "2024-03-01 08:00:00", "s_car_in")) == {"1": "2"}
    assert land("b", ("4", "CC", "2024-06-01 08:00:00", "s_car_in")) == {"1": "2", "3": None}
    assert land("c", ("5", "AA", "2024-03-01 10:00:00", "s_car_out"), ("6", "BB", "2024-03-05 09:00:00", "s_car_out"),
                ("7", "DD", "2024-01-01 09:00:00", "s_car_in")) == {"1": "5", "3": "6", "7": None}
    assert land("d", ("8", "DD", "2024-01-01 10:00:00", "s_car_out")) == {"1": "5", "3": "6", "7": "8"}


def test_activity_feed_keeps_few_versions(spark, scratch):
    landing, ckpt, out = (os.path.join(scratch, x) for x in ("in", "ckpt", "out"))
    rows = _rows(2, 30, 0)
    for i in range(5):
        _land(spark, landing, f"part{i}", rows[6 * i:6 * i + 6])
    counts.stream_activity_feed(spark, event_stream(spark, landing, max_files_per_trigger=1), out, ckpt,
                                n=4).awaitTermination()
    newest = sorted((r for r in rows if r[2] != "pedestrian"), key=lambda r: r[4], reverse=True)[:4]
    got = counts.read_activity_feed(spark, out).orderBy("rank").collect()
    assert [r.insertion_id for r in got] == [r[0] for r in newest]
    assert len([f for f in os.listdir(out) if f.startswith("version=")]) == counts.FEED_VERSIONS


def test_activity_feed_compares_only_the_newest_instants(spark):
    # invented rows: the newest one is stored five times, one has no time
    rows = [(str(i), f"P{i}", "car", None, t(f"2024-03-01 0{i}:00:00"), "site_car_in", None, None) for i in range(9)]
    rows += [rows[-1]] * 4 + [("x", "PX", "car", None, None, "site_car_in", None, None)]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert sorted(r.insertion_id for r in counts._at_newest_instants(ev, 3).collect()) == ["6", "7", "8", "8", "8", "8", "8"]
    assert counts._at_newest_instants(ev, 10).count() == len(rows)  # fewer instants than asked for: every row may be shown


def test_windows_that_no_slide_divides_add_up_from_panes(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    size, slide = dt.timedelta(minutes=7), dt.timedelta(minutes=3)
    rows = _rows(2, 20, 0)
    _land(spark, landing, "a", rows + rows[:3])
    _land(spark, landing, "b", _rows(1, 9, 50))
    counts.stream_recent_counts(spark, event_stream(spark, landing + "/*", max_files_per_trigger=1), os.path.join(scratch, "staging"),
                                out, os.path.join(scratch, "ckpt"), size, slide, {"availableNow": True}).awaitTermination()
    want = {}
    for r in rows + _rows(1, 9, 50):
        at, step = int(r[4].timestamp()), 180
        for start in range(at - at % step, at - 420, -step):
            entries, exits = want.get(start, (0, 0))
            want[start] = (entries + r[5].endswith("_in"), exits + r[5].endswith("_out"))
    assert set(spark.read.parquet(os.path.join(scratch, "staging")).columns) == {"gate", "insertion_id", "timestamp", "event_date", "batch_id"}
    got = counts.read_recent_counts(spark, out, size, slide).select(
        F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e"), "entries", "exits").collect()
    assert {r.s: (r.entries, r.exits) for r in got} == want and all(r.e - r.s == 420 for r in got)
