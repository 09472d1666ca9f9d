"""Periods, counters and report shapes on small invented tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from events_fixture import t
from gateflow.operators import periods, reports, stats
from gateflow.schema import EVENT_SCHEMA

UTC = dt.timezone.utc


def test_today_previous_is_same_length_before_midnight():
    p = periods.resolve_period("today", t("2024-01-10 06:00:00"))
    assert p.previous.start == t("2024-01-09 18:00:00") and p.previous.end == t("2024-01-10 00:00:00")


def test_week_starts_monday():
    p = periods.resolve_period("week", t("2024-01-07 12:00:00"))
    assert p.current.start == t("2024-01-01 00:00:00")
    assert p.previous.start == t("2023-12-25 00:00:00") and p.previous.end == t("2023-12-31 12:00:00")


def test_month_previous_clamps():
    p = periods.resolve_period("month", t("2024-03-31 10:00:00"))
    assert p.previous.start == t("2024-02-01 00:00:00") and p.previous.end == t("2024-02-29 10:00:00")


def test_rolling_previous_excludes_its_end():
    p = periods.resolve_period("last_7_days", t("2024-01-10 00:00:00"))
    assert p.previous.end_exclusive and p.previous.end == p.current.start


def test_custom_start_after_end_is_an_error():
    with pytest.raises(ValueError):
        periods.resolve_period("custom", start=t("2024-01-02 00:00:00"), end=t("2024-01-01 00:00:00"))


def _ev(spark, rows):
    # invented rows: (id, plate, category, iso time, gate)
    data = [(i, p, c, "white", t(ts) if ts else None, g, "1", "x") for i, p, c, ts, g in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_custom_boundary_row_in_both_periods(spark):
    ev = _ev(spark, [("1", "A", "car", "2024-01-05 00:00:00", "s_car_in")])
    out = periods.filter_period(ev, "custom", start=t("2024-01-05 00:00:00"),
                                end=t("2024-01-06 00:00:00"), with_previous=True).first()
    assert out.is_current and out.is_previous


def test_direction_is_a_literal_suffix(spark):
    ev = _ev(spark, [("1", "A", "car", "2024-01-05 00:00:00", "site_cabin"),
                     ("2", "A", "car", "2024-01-05 00:00:00", "SITE_CAR_IN"),
                     ("3", "A", "car", "2024-01-05 00:00:00", "site_bike_OUT")])
    from gateflow.operators.filters import classify_events
    got = {r.insertion_id: r.direction for r in classify_events(ev).collect()}
    assert got == {"1": None, "2": "entry", "3": "exit"}


def test_category_change_percentages(spark):
    rows = []
    n = 0
    for cat, cur, prev in (("car", 5, 0), ("van", 0, 4), ("bus", 4, 3)):
        for k in range(cur):
            n += 1
            rows.append((str(n), "P", cat, "2024-01-10 08:00:00", "s_car_in"))
        for k in range(prev):
            n += 1
            rows.append((str(n), "P", cat, "2024-01-03 08:00:00", "s_car_in"))
    got = {r.category: r.change_pct for r in
           stats.category_change(_ev(spark, rows), "week", t("2024-01-10 12:00:00")).collect()}
    assert got == {"car": 100.0, "van": -100.0, "bus": 33.33}


@pytest.mark.parametrize("today,yesterday,label", [(5, 0, "0%"), (3, 2, "+50%"), (1, 2, "-50%"), (2, 2, "+0%")])
def test_day_over_day_labels(spark, today, yesterday, label):
    rows = [(f"t{i}", "P", "car", "2024-01-10 08:00:00", "s_car_in") for i in range(today)]
    rows += [(f"y{i}", "P", "car", "2024-01-09 08:00:00", "s_car_in") for i in range(yesterday)]
    out = {r.metric: r.change_label for r in stats.day_over_day(_ev(spark, rows), t("2024-01-10 12:00:00")).collect()}
    assert out["entries"] == label


def test_resample_fills_gaps(spark):
    rows = [("1", "P", "van", "2024-01-10 08:10:00", "s_car_in"), ("2", "P", "van", "2024-01-10 10:20:00", "s_car_in")]
    got = stats.resample_counts(_ev(spark, rows), "custom", start=t("2024-01-10 00:00:00"),
                                end=t("2024-01-10 23:00:00"), unit="hour").orderBy("bucket").collect()
    assert [r["count"] for r in got] == [1, 0, 1]


def test_heatmap_is_dense(spark):
    rows = [(str(i), "P", "car", "2024-01-07 10:00:00", "s_car_in") for i in range(10)]
    rows += [(f"b{i}", "P", "car", "2024-01-08 11:00:00", "s_car_in") for i in range(5)]
    hm = reports.heatmap_intensity(_ev(spark, rows), "custom", start=t("2024-01-01 00:00:00"),
                                   end=t("2024-01-31 00:00:00")).collect()
    assert len(hm) == 168
    cell = {(r.day_of_week, r.hour): r.intensity for r in hm}
    assert cell[(0, 10)] == 1.0 and cell[(1, 11)] == pytest.approx(0.6) and cell[(3, 3)] == 0.0


def test_empty_period_gives_zeros_and_empty_shapes(spark):
    ev = _ev(spark, [("1", "P", "car", "2024-01-07 10:00:00", "s_car_in")])
    as_of = t("2030-01-01 00:00:00")
    assert stats.traffic_totals(ev, "today", as_of).first().asDict() == {"entries": 0, "exits": 0, "total": 0}
    assert stats.busiest_hour(ev, "today", as_of).first().asDict() == {"hour": None, "count": 0}
    doc = reports.stats_document(ev, "today", as_of).first()
    assert (doc.entries, doc.exits, doc.by_category, doc.heatmap) == (0, 0, {}, [])
    top = reports.top_values(ev, "today", as_of).first().asDict()
    assert set(top.values()) == {"N/A"}
    rep = {(r.metric, r.key): r.value for r in reports.period_report(ev, "today", as_of).collect()}
    assert rep == {("entries", None): 0.0, ("exits", None): 0.0, ("total", None): 0.0}


def test_period_report_equals_its_parts(spark, sf_small):
    from gateflow.plans.warehouse import events, latest_instant
    ev = events(spark, sf_small)
    args = dict(period="month", as_of=latest_instant(ev))
    rep = {(r.metric, r.key): r.value for r in reports.period_report(ev, **args).collect()}
    tot = stats.traffic_totals(ev, **args).first()
    assert rep[("total", None)] == tot.total and rep[("entries", None)] == tot.entries
    for r in stats.dimension_counts(ev, **args).collect():
        assert rep[(r.dimension, r.value)] == r["count"]
    for r in stats.hourly_profile(ev, **args).collect():
        assert rep[("hour", str(r.hour))] == r["count"]
    for r in stats.category_change(ev, **args).collect():
        assert rep[("change_pct", r.category)] == pytest.approx(r.change_pct)
    busiest = stats.busiest_hour(ev, **args).first()
    assert rep[("busiest_hour", None)] == busiest.hour
    assert sum(v for (m, _), v in rep.items() if m == "instant") == tot.total


def test_breakdowns_sum_to_total(spark, sf_small):
    from gateflow.plans.warehouse import events, latest_instant
    ev = events(spark, sf_small)
    args = dict(period="month", as_of=latest_instant(ev))
    total = stats.traffic_totals(ev, **args).first().total
    for dim in ("category", "gate", "color", "zone"):
        s = sum(r["count"] for r in stats.dimension_counts(ev, **args).collect() if r.dimension == dim)
        assert s == total


def test_periods_and_days_follow_the_session_time_zone(spark):
    # invented rows around New York midnight
    rows = [("1", "P", "car", "2024-01-10 04:30:00", "s_car_in"),   # 23:30 on the 9th in New York
            ("2", "P", "car", "2024-01-10 05:30:00", "s_car_in"),   # 00:30 on the 10th
            ("3", "P", "car", "2024-01-10 06:00:00", "s_car_out")]
    ev = _ev(spark, rows)
    p = periods.resolve_period("today", t("2024-01-10 06:00:00"), tz="America/New_York")
    assert p.current.start == t("2024-01-10 05:00:00")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        today = stats.today_counts(ev, t("2024-01-10 06:00:00")).first()
        days = {str(r.day): r["count"] for r in
                stats.daily_counts(ev, "custom", start=t("2024-01-09 00:00:00"), end=t("2024-01-11 00:00:00")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (today.entries, today.exits, today.total) == (1, 1, 2)
    assert days == {"2024-01-09": 1, "2024-01-10": 2}


@pytest.mark.parametrize("style,today,yesterday,label", [
    ("tenths", 5, 0, "+100.0%"), ("tenths", 0, 0, "0.0%"), ("tenths", 3, 2, "+50.0%"), ("tenths", 1, 3, "-66.7%"),
    ("plain", 5, 0, "0.0%"), ("plain", 3, 2, "50.0%"), ("plain", 1, 3, "-66.7%"),
])
def test_day_over_day_label_styles(spark, style, today, yesterday, label):
    rows = [(f"t{i}", "P", "car", "2024-01-10 08:00:00", "s_car_in") for i in range(today)]
    rows += [(f"y{i}", "P", "car", "2024-01-09 08:00:00", "s_car_in") for i in range(yesterday)]
    out = {r.metric: r.change_label
           for r in stats.day_over_day(_ev(spark, rows), t("2024-01-10 12:00:00"), style=style).collect()}
    assert out["entries"] == label


def test_export_history_can_list_the_whole_log(spark, sf_small):
    from gateflow.operators import audit
    log = spark.read.parquet(f"{sf_small}/export_audit.parquet")
    rows = audit.export_history(log, keep=None).collect()
    assert sorted(r.seq for r in rows) == list(range(1, log.count() + 1))


def test_category_change_variant_current_only_one_place(spark):
    rows = [("1", "P", "car", "2024-01-10 08:00:00", "s_car_in"), ("2", "P", "car", "2024-01-10 09:00:00", "s_car_in"),
            ("3", "P", "car", "2024-01-03 08:00:00", "s_car_in"), ("4", "P", "car", "2024-01-03 09:00:00", "s_car_in"),
            ("5", "P", "car", "2024-01-03 10:00:00", "s_car_in"), ("6", "P", "van", "2024-01-03 10:00:00", "s_car_in")]
    got = {r.category: r.change_pct for r in stats.category_change(
        _ev(spark, rows), "week", t("2024-01-10 12:00:00"), digits=1, current_only=True).collect()}
    assert got == {"car": -33.3}


def test_analytics_report_sections_equal_their_sources(spark, sf_small):
    from gateflow.plans.warehouse import events, latest_instant
    ev = events(spark, sf_small)
    args = dict(period="month", as_of=latest_instant(ev))
    rep = reports.analytics_report(ev, **args).collect()
    sections = {}
    for r in rep:
        sections.setdefault(r.section, {})[r.key] = r.value
    top = reports.top_values(ev, **args).first().asDict()
    assert sections["headline"] == {k: str(v) for k, v in top.items()}
    assert len(sections["heatmap"]) == 168
    summary = reports.traffic_summary(ev, **args).first()
    assert sections["summary"]["total_traffic"] == str(summary.total_traffic)
    shares = {(r.value or "(none)"): r.share for r in
              stats.share_of_total(ev, **args, dim="category", digits=1).collect()}
    assert {k: float(v) for k, v in sections["share_category"].items()} == shares
    assert len(sections["recent_day"]) == min(5, len(stats.daily_counts(ev, **args).collect()))


def test_stats_document_equals_its_parts(spark, sf_small):
    from gateflow.plans.warehouse import events, latest_instant
    ev = events(spark, sf_small)
    args = dict(period="month", as_of=latest_instant(ev))
    doc = reports.stats_document(ev, **args).first()
    tot = stats.traffic_totals(ev, **args).first()
    assert (doc.entries, doc.exits) == (tot.entries, tot.exits)
    dims = stats.dimension_counts(ev, **args).collect()
    assert doc.by_category == {(r.value if r.value is not None else "(none)"): r["count"]
                               for r in dims if r.dimension == "category"}
    assert doc.by_gate == {r.value: r["count"] for r in dims if r.dimension == "gate"}
    cells = sorted((r.day_of_week, r.hour, r["count"]) for r in stats.weekday_hour_counts(ev, **args).collect())
    assert [tuple(c) for c in doc.heatmap] == cells


def test_resample_by_day_fills_gaps_and_filters_categories(spark):
    rows = [("1", "P", "van", "2024-01-10 08:10:00", "s_car_in"), ("2", "P", "car", "2024-01-11 10:20:00", "s_car_in"),
            ("3", "P", "van", "2024-01-13 23:59:59", "s_car_out"), ("4", "P", "pedestrian", "2024-01-12 01:00:00", "s_bike_in")]
    ev = _ev(spark, rows)
    args = dict(start=t("2024-01-01 00:00:00"), end=t("2024-01-31 00:00:00"), unit="day")
    vans = [r["count"] for r in stats.resample_counts(ev, "custom", categories=["van"], **args).orderBy("bucket").collect()]
    assert vans == [1, 0, 0, 1]
    every = [r["count"] for r in stats.resample_counts(ev, "custom", **args).orderBy("bucket").collect()]
    assert every == [1, 1, 1, 1]
    assert stats.resample_counts(ev, "custom", categories=["bus"], **args).count() == 0


def test_recent_counts_include_both_bounds(spark):
    rows = [("1", "P", "pedestrian", "2024-01-10 11:50:00", "s_bike_in"),   # exactly as_of - 10 minutes
            ("2", "P", "car", "2024-01-10 12:00:00", "s_car_out"),          # exactly as_of
            ("3", "P", "car", "2024-01-10 11:49:59", "s_car_in"),           # just before the window
            ("4", "P", "car", "2024-01-10 11:55:00", "s_cabin")]            # no direction
    got = stats.recent_counts(_ev(spark, rows), t("2024-01-10 12:00:00"), minutes=10).first()
    assert (got.entries, got.exits) == (1, 1)


def test_traffic_summary_edges(spark):
    rows = [("1", "P", "car", "2024-01-10 08:00:00", "s_car_in"), ("2", "P", "car", "2024-01-10 09:00:00", "s_car_in"),
            ("3", "P", "car", "2024-01-11 09:00:00", "s_car_in"), ("4", "P", "car", "2024-01-11 10:00:00", "s_cabin")]
    ev = _ev(spark, rows)
    got = reports.traffic_summary(ev, "custom", start=t("2024-01-01 00:00:00"), end=t("2024-01-31 00:00:00")).first()
    assert (got.total_traffic, got.days, got.daily_average, got.weekly_projection) == (3, 2, 2, 14.0)
    assert str(got.peak_day) == "2024-01-10" and got.entry_exit_ratio is None
    empty = reports.traffic_summary(ev, "today", t("2030-01-01 00:00:00")).first()
    assert (empty.total_traffic, empty.days, empty.daily_average) == (0, 0, 0)
    assert empty.weekly_projection is None and empty.peak_day is None and empty.entry_exit_ratio is None


def test_hourly_average_divides_by_active_days(spark):
    rows = [("1", "P", "car", "2024-01-10 08:00:00", "s_car_in"), ("2", "P", "car", "2024-01-10 08:30:00", "s_car_in"),
            ("3", "P", "car", "2024-01-12 08:10:00", "s_car_out"), ("4", "P", "car", "2024-01-12 17:00:00", "s_car_in"),
            ("5", "P", "pedestrian", "2024-01-13 08:00:00", "s_bike_in")]
    got = {r.hour: (r["count"], r.average) for r in stats.hourly_average(
        _ev(spark, rows), "custom", start=t("2024-01-01 00:00:00"), end=t("2024-01-31 00:00:00")).collect()}
    assert got == {8: (3, 1.5), 17: (1, 0.5)}


def test_share_by_direction_keeps_a_null_group(spark):
    rows = [("1", "P", "car", "2024-01-10 08:00:00", "s_car_in"), ("2", "P", "car", "2024-01-10 09:00:00", "s_car_in"),
            ("3", "P", "car", "2024-01-10 10:00:00", "s_car_out"), ("4", "P", "van", "2024-01-10 11:00:00", "s_cabin")]
    got = {r.value: (r["count"], r.share) for r in stats.share_of_total(
        _ev(spark, rows), "custom", start=t("2024-01-01 00:00:00"), end=t("2024-01-31 00:00:00"),
        dim="direction", digits=1).collect()}
    assert got == {"entry": (2, 50.0), "exit": (1, 25.0), None: (1, 25.0)}


def test_exact_halves_labels_and_empty_tables(spark):
    from gateflow.functions.numbers import percent_change
    from gateflow.functions.timeparse import parse_timestamp_text
    from gateflow.operators.filters import search_text
    from gateflow.operators.stats import change_label
    from gateflow.plans.warehouse import latest_instant
    row = spark.range(1).select(change_label(F.lit(229), F.lit(200)), percent_change(F.lit(183), F.lit(160)),
                                parse_timestamp_text(F.lit("\t2025-08-03T14:22:05Z\n")).isNotNull()).first()
    assert tuple(row) == ("+15%", 14.38, True)
    ev = spark.createDataFrame([("a\\b",), ("ab",)], "license_plate string")
    assert search_text(ev, "\\", ["license_plate"]).count() == 1
    assert latest_instant(spark.createDataFrame([], "timestamp timestamp")).year == 1970
