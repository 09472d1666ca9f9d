"""Report bundles: several statistics of one period from a single scan.

A dashboard asks for a dozen figures of the same period.  Instead of one
scan per figure, the period's rows are read and de-duplicated once, fanned
out with grouping sets (`Expand`), and aggregated in one pass with
conditional counts.  Each bundle then reshapes a small aggregated table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateflow.functions.events import is_entry, is_exit, is_vehicle
from gateflow.functions.numbers import percent_change
from gateflow.operators.filters import time_predicate
from gateflow.operators.periods import as_instant, filter_period
from gateflow.operators.stats import (WEEKDAY_NAMES, change_label, daily_counts,
                                      day_of_week, hour_of_day, kept_events,
                                      share_of_total, weekday_hour_counts)
from gateflow.sources.events import distinct_events, within_days

# grouping columns of the period bundle; each set is one statistic
_SETS = {
    "category": ["category"],
    "gate": ["gate"],
    "color": ["color"],
    "zone": ["zone"],
    "instant": ["timestamp"],
    "hour": ["_hour"],
    "day": ["_day"],
    "weekday_hour": ["_dow", "_hour"],
}
_ALL_COLS = ["category", "gate", "color", "zone", "timestamp", "_hour", "_day", "_dow"]


def _bundle(ev: DataFrame, period: str, as_of, start, end, vehicles_only: bool,
            sets: dict[str, list[str]], with_previous: bool = True) -> DataFrame:
    """One grouping-sets aggregation over the period (and its previous period when asked).

    Columns: the grouping columns, `_set` (the statistic's name), `kept`
    (events counted by the period statistics), `entries`, `exits`, and
    `cur_veh` / `prev_veh` (vehicle counts of both periods for the change).
    """
    both = filter_period(ev, period, as_of, start, end, with_previous=with_previous)
    both = distinct_events(both, "category", "color", "zone", "timestamp", "is_current", "is_previous")
    kept = F.col("is_current") & (is_vehicle() if vehicles_only else F.lit(True))
    cols = [c for c in _ALL_COLS if any(c in v for v in sets.values())]
    prepared = both.select(
        "category", "gate", "color", "zone", "timestamp", "is_current", "is_previous",
        hour_of_day().alias("_hour"), F.to_date("timestamp").alias("_day"),
        day_of_week().alias("_dow"), kept.alias("_kept"),
        is_entry().alias("_in"), is_exit().alias("_out"), is_vehicle().alias("_veh"))
    grouped = prepared.groupingSets([v for v in sets.values()], *cols).agg(
        F.grouping_id(*cols).alias("_gid"),
        F.count_if("_kept").alias("kept"),
        F.count_if(F.col("_kept") & F.col("_in")).alias("entries"),
        F.count_if(F.col("_kept") & F.col("_out")).alias("exits"),
        F.count_if(F.col("is_current") & F.col("_veh")).alias("cur_veh"),
        F.count_if(F.col("is_previous") & F.col("_veh")).alias("prev_veh"))
    # name each row's set from its grouping id
    n = len(cols)
    name = None
    for set_name, set_cols in sets.items():
        gid = sum(1 << (n - 1 - cols.index(c)) for c in cols if c not in set_cols)
        term = F.when(F.col("_gid") == gid, F.lit(set_name))
        name = term if name is None else name.when(F.col("_gid") == gid, F.lit(set_name))
    return grouped.withColumn("_set", name)


def _num(c: Column) -> Column:
    return c.cast("double")


def period_report(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                  vehicles_only: bool = True) -> DataFrame:
    """The statistics bundle of a period as (metric, key, value) rows.

    entries, exits, total; category, gate, color, zone; category_entries,
    category_exits; instant; hour; day; weekday_hour (`d:h`); busiest_hour;
    change_current, change_previous, change_pct.  One scan, one aggregation:
    the aggregated groups (one row per group, far fewer than events) are
    checkpointed once and reshaped three ways from there.
    """
    from gateflow.session import work_dir
    work_dir(ev.sparkSession)
    g = _bundle(ev, period, as_of, start, end, vehicles_only, _SETS).checkpoint(eager=True)
    s = F.col("_set")
    key = (F.when(s == "category", F.col("category"))
           .when(s == "gate", F.col("gate"))
           .when(s == "color", F.col("color"))
           .when(s == "zone", F.col("zone"))
           .when(s == "instant", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
           .when(s == "hour", F.col("_hour").cast("string"))
           .when(s == "day", F.date_format("_day", "yyyy-MM-dd"))
           .when(s == "weekday_hour", F.concat_ws(":", F.col("_dow").cast("string"),
                                                  F.col("_hour").cast("string"))))

    def row(metric: Column, value: Column, keep: Column) -> Column:
        return F.when(keep, F.struct(metric.alias("metric"), key.alias("key"),
                                     _num(value).alias("value")))

    is_cat = s == "category"
    changed = (is_cat & F.col("category").isNotNull() & (F.col("category") != "pedestrian")
               & ((F.col("cur_veh") > 0) | (F.col("prev_veh") > 0)))
    at_zero = F.when(F.col("cur_veh") > 0, F.lit(100.0)).otherwise(F.lit(0.0))
    pct = percent_change(F.col("cur_veh"), F.col("prev_veh"), 2, at_zero)
    moves = (F.col("entries") + F.col("exits")) > 0
    rows = F.array(
        row(s, F.col("kept"), F.col("kept") > 0),
        row(F.lit("category_entries"), F.col("entries"), is_cat & moves),
        row(F.lit("category_exits"), F.col("exits"), is_cat & moves),
        row(F.lit("change_current"), F.col("cur_veh"), changed),
        row(F.lit("change_previous"), F.col("prev_veh"), changed),
        row(F.lit("change_pct"), pct, changed))
    parts = (g.select(F.explode(rows).alias("r"))
              .where(F.col("r").isNotNull())
              .select("r.*"))
    # totals and the busiest hour come from the small per-category and per-hour rows,
    # as a global aggregate that yields its row even for an empty period
    cats = g.where(is_cat)
    totals = cats.agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("e"),
                      F.coalesce(F.sum("exits"), F.lit(0)).alias("x"),
                      F.coalesce(F.sum("kept"), F.lit(0)).alias("t"))
    null_key = F.lit(None).cast("string")
    total_rows = totals.select(F.explode(F.array(
        F.struct(F.lit("entries").alias("metric"), null_key.alias("key"), _num(F.col("e")).alias("value")),
        F.struct(F.lit("exits").alias("metric"), null_key.alias("key"), _num(F.col("x")).alias("value")),
        F.struct(F.lit("total").alias("metric"), null_key.alias("key"), _num(F.col("t")).alias("value")),
    )).alias("r")).select("r.*")
    hours = g.where((s == "hour") & (F.col("kept") > 0))
    busiest = (hours.agg(F.min_by("_hour", F.struct((-F.col("kept")).alias("n"),
                                                    F.col("_hour").alias("h"))).alias("h"))
                    .where(F.col("h").isNotNull())
                    .select(F.lit("busiest_hour").alias("metric"), null_key.alias("key"),
                            _num(F.col("h")).alias("value")))
    return parts.unionByName(total_rows).unionByName(busiest)


def stats_document(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                   vehicles_only: bool = True) -> DataFrame:
    """One nested row: entries, exits, category and gate count maps, weekday-hour array."""
    sets = {"category": ["category"], "gate": ["gate"], "weekday_hour": ["_dow", "_hour"]}
    g = _bundle(ev, period, as_of, start, end, vehicles_only, sets, with_previous=False) \
        .where(F.col("kept") > 0)
    s = F.col("_set")

    def label(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("(none)"))

    # a stored value may read like the label of NULL: their counts add up
    g = (g.groupBy("_set", label("category").alias("category"), label("gate").alias("gate"), "_dow", "_hour")
         .agg(*(F.sum(c).alias(c) for c in ("entries", "exits", "kept"))))
    return g.agg(
        F.coalesce(F.sum(F.when(s == "category", F.col("entries"))), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.sum(F.when(s == "category", F.col("exits"))), F.lit(0)).cast("bigint").alias("exits"),
        F.map_from_entries(F.sort_array(F.collect_list(F.when(
            s == "category", F.struct(label("category").alias("k"), F.col("kept").alias("v")))))).alias("by_category"),
        F.map_from_entries(F.sort_array(F.collect_list(F.when(
            s == "gate", F.struct(label("gate").alias("k"), F.col("kept").alias("v")))))).alias("by_gate"),
        F.sort_array(F.collect_list(F.when(s == "weekday_hour", F.struct(
            F.col("_dow").alias("day_of_week"), F.col("_hour").alias("hour"),
            F.col("kept").alias("count"))))).alias("heatmap"))


def top_values(ev: DataFrame, period: str, as_of=None, start=None, end=None,
               vehicles_only: bool = True) -> DataFrame:
    """Most frequent category (never pedestrian), gate, color, hour and weekday; `N/A` when none."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only, columns=("timestamp", "category", "color"))
    prepared = kept.select("category", "gate", "color", hour_of_day().alias("_hour"),
                           day_of_week().alias("_dow"))
    cols = ["category", "gate", "color", "_hour", "_dow"]
    g = prepared.groupingSets([[c] for c in cols], *cols).agg(
        F.grouping_id(*cols).alias("_gid"), F.count(F.lit(1)).alias("n"))

    def best(c: str, extra: Column | None = None) -> Column:
        gid = sum(1 << (len(cols) - 1 - i) for i, x in enumerate(cols) if x != c)
        keep = (F.col("_gid") == gid) & F.col(c).isNotNull()
        if extra is not None:
            keep = keep & extra
        return F.min_by(F.when(keep, F.col(c)),
                        F.when(keep, F.struct((-F.col("n")).alias("n"), F.col(c).alias("v"))))

    names = F.array(*[F.lit(x) for x in WEEKDAY_NAMES])
    out = g.agg(best("category", F.lower(F.col("category")) != "pedestrian").alias("category"),
                best("gate").alias("gate"), best("color").alias("color"),
                best("_hour").alias("_hour"), best("_dow").alias("_dow"))
    na = F.lit("N/A")
    return out.select(F.coalesce("category", na).alias("category"),
                      F.coalesce("gate", na).alias("gate"),
                      F.coalesce("color", na).alias("color"),
                      F.coalesce(F.col("_hour").cast("string"), na).alias("hour"),
                      F.coalesce(F.when(F.col("_dow").isNotNull(),
                                        F.try_element_at(names, F.col("_dow") + 1)), na).alias("weekday"))


def traffic_summary(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                    vehicles_only: bool = True) -> DataFrame:
    """Total traffic, mean per active day, weekly projection, peak day, entry/exit ratio."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only, columns=("timestamp", "category", "color"))
    per_day = (kept.groupBy(F.to_date("timestamp").alias("day"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_entry()).alias("e"),
                        F.count_if(is_exit()).alias("x")))
    s = per_day.agg(F.coalesce(F.sum("e"), F.lit(0)).alias("e"),
                    F.coalesce(F.sum("x"), F.lit(0)).alias("x"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                    F.count(F.lit(1)).alias("days"),
                    F.min_by("day", F.struct((-F.col("n")).alias("n"), F.col("day").alias("d"))).alias("peak_day"))
    mean = F.col("total") / F.col("days")
    return s.select(
        (F.col("e") + F.col("x")).cast("bigint").alias("total_traffic"),
        F.col("days").cast("bigint").alias("days"),
        F.when(F.col("days") > 0, F.round(mean, 0)).otherwise(F.lit(0)).cast("bigint").alias("daily_average"),
        F.when(F.col("days") > 0, mean * 7.0).alias("weekly_projection"),
        F.col("peak_day"),
        F.when(F.col("x") > 0, F.round(F.col("e") / F.col("x"), 1)).alias("entry_exit_ratio"))


def heatmap_intensity(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                      vehicles_only: bool = True) -> DataFrame:
    """Dense 7 x 24 grid; intensity min(count / max + 0.1, 1), 0 for an empty cell."""
    counts = weekday_hour_counts(ev, period, as_of, start, end, vehicles_only)
    spark = ev.sparkSession
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("day_of_week"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    dense = (grid.join(F.broadcast(counts), ["day_of_week", "hour"], "left")
                 .select("day_of_week", "hour", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    top = F.max("count").over(Window.partitionBy())
    return dense.withColumn(
        "intensity",
        F.when(F.col("count") == 0, F.lit(0.0))
         .otherwise(F.least(F.col("count") / top + 0.1, F.lit(1.0))))


def recent_days_vs_average(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                           vehicles_only: bool = True, n: int = 5) -> DataFrame:
    """The n latest days with events, each flagged when strictly above the period's daily mean."""
    days = daily_counts(ev, period, as_of, start, end, vehicles_only)
    mean = F.avg("count").over(Window.partitionBy())
    flagged = days.withColumn("above_average", F.col("count") > mean)
    return flagged.orderBy(F.col("day").desc()).limit(n)


def live_dashboard(ev: DataFrame, as_of) -> DataFrame:
    """Today's counts, the last ten minutes and day-over-day labels, from one scan."""
    from gateflow.operators.periods import day_starts, session_zone
    now = as_instant(as_of)
    yesterday_start, midnight = day_starts(now, session_zone(ev.sparkSession))
    recent_from = now - dt.timedelta(minutes=10)
    lo = min(yesterday_start, recent_from)
    rows = distinct_events(within_days(ev, lo, now).where(time_predicate(lo, now)))
    ts = F.col("timestamp")
    today = ts >= F.lit(midnight)
    yesterday = (ts >= F.lit(yesterday_start)) & (ts < F.lit(midnight))
    recent = ts >= F.lit(recent_from)
    veh = is_vehicle()
    c = rows.agg(
        F.count_if(today & veh & is_entry()).alias("today_entries"),
        F.count_if(today & veh & is_exit()).alias("today_exits"),
        F.count_if(today).alias("today_total"),
        F.count_if(recent & is_entry()).alias("recent_entries"),
        F.count_if(recent & is_exit()).alias("recent_exits"),
        F.count_if(today & is_entry()).alias("te"), F.count_if(today & is_exit()).alias("tx"),
        F.count_if(yesterday & is_entry()).alias("ye"), F.count_if(yesterday & is_exit()).alias("yx"))
    return c.select(
        "today_entries", "today_exits", "today_total", "recent_entries", "recent_exits",
        change_label(F.col("te"), F.col("ye")).alias("entries_change"),
        change_label(F.col("tx"), F.col("yx")).alias("exits_change"),
        change_label(F.col("te") + F.col("tx"), F.col("ye") + F.col("yx")).alias("total_change"))


def analytics_report(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                     vehicles_only: bool = True) -> DataFrame:
    """The printable report of a period as (section, key, value) text rows.

    Sections: `headline` (top values), `summary` (traffic summary), `share_*`
    (category, color and direction shares to one place), `heatmap` (`d:h` to
    intensity) and `recent_day` (count and above-average flag).
    """
    def long(df: DataFrame, section: str, key: Column, value: Column) -> DataFrame:
        return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"),
                         value.cast("string").alias("value"))

    head = top_values(ev, period, as_of, start, end, vehicles_only)
    head_rows = head.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in head.columns])).alias("r"))
    summary = traffic_summary(ev, period, as_of, start, end, vehicles_only)
    summary_rows = summary.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in summary.columns])).alias("r"))
    parts = [long(head_rows, "headline", F.col("r.k"), F.col("r.v")),
             long(summary_rows, "summary", F.col("r.k"), F.col("r.v"))]
    for dim in ("category", "color", "direction"):
        sh = share_of_total(ev, period, as_of, start, end, vehicles_only, dim=dim, digits=1)
        parts.append(long(sh, f"share_{dim}", F.coalesce(F.col("value"), F.lit("(none)")), F.col("share")))
    hm = heatmap_intensity(ev, period, as_of, start, end, vehicles_only)
    parts.append(long(hm, "heatmap", F.concat_ws(":", F.col("day_of_week").cast("string"),
                                                 F.col("hour").cast("string")), F.col("intensity")))
    rd = recent_days_vs_average(ev, period, as_of, start, end, vehicles_only)
    parts.append(long(rd, "recent_day", F.col("day"),
                      F.concat_ws(" ", F.col("count").cast("string"),
                                  F.when(F.col("above_average"), F.lit("above")).otherwise(F.lit("below")))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
