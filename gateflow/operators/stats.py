"""Counts over gate events: totals, breakdowns, time profiles, comparisons.

Every operator filters first (so the range reaches the Parquet scan), then
drops stored copies on the event key, then aggregates with map-side partial
aggregation.  The results are small (bounded by the number of groups), so the
few global windows here run over aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateflow.functions.events import is_entry, is_exit, is_vehicle, direction
from gateflow.functions.numbers import percent_change
from gateflow.operators.filters import time_predicate
from gateflow.operators.periods import (as_instant, current_period, day_starts, filter_period,
                                        session_zone)
from gateflow.sources.events import distinct_events, within_days

WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def day_of_week(ts: str | Column = "timestamp") -> Column:
    """UTC weekday with Sunday = 0 .. Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def hour_of_day(ts: str | Column = "timestamp") -> Column:
    return F.hour(ts).cast("int")


def kept_events(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                vehicles_only: bool = True, week_start: int = 0,
                columns=("timestamp", "category")) -> DataFrame:
    """The events a period statistic counts: in the current period, once each, with their key and `columns`."""
    out = current_period(ev, period, as_of, start, end, week_start)
    if vehicles_only:
        out = out.where(is_vehicle())
    return distinct_events(out, *columns)


def _day_start(ev: DataFrame, t: dt.datetime) -> dt.datetime:
    """Midnight of t's day in the session's time zone (UTC in gateflow's sessions)."""
    return day_starts(t, session_zone(ev.sparkSession))[1]


def category_counts(ev: DataFrame, start=None, end=None) -> DataFrame:
    """Events per category, pedestrians included; a NULL category is its own group."""
    if start is not None or end is not None:
        ev = within_days(ev, start, end).where(time_predicate(start, end))
    return distinct_events(ev, "category").groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def today_counts(ev: DataFrame, as_of) -> DataFrame:
    """Today's vehicle entries and exits, and today's total of all events."""
    now = as_instant(as_of)
    midnight = _day_start(ev, now)
    today = distinct_events(within_days(ev, midnight, now).where(time_predicate(midnight, now)), "category")
    veh = is_vehicle()
    return today.agg(F.count_if(veh & is_entry()).alias("entries"),
                     F.count_if(veh & is_exit()).alias("exits"),
                     F.count(F.lit(1)).alias("total"))


def recent_counts(ev: DataFrame, as_of, minutes: int = 10) -> DataFrame:
    """Entries and exits from as_of less `minutes` to as_of, both inclusive."""
    now = as_instant(as_of)
    since = now - dt.timedelta(minutes=minutes)
    recent = distinct_events(within_days(ev, since, now).where(time_predicate(since, now)), "timestamp")
    return recent.agg(F.count_if(is_entry()).alias("entries"),
                      F.count_if(is_exit()).alias("exits"))


LABEL_STYLES = ("whole", "tenths", "plain")


def change_label(today: Column, yesterday: Column, style: str = "whole") -> Column:
    """Percent change today against yesterday as a label.

    whole (default): signed whole percent, `+` when today >= yesterday, and
    `0%` when yesterday is 0.  tenths: signed to one place, `+100.0%` (or
    `0.0%` when today is 0 too) when yesterday is 0.  plain: one place, no
    plus sign, `0.0%` when yesterday is 0.
    """
    if style not in LABEL_STYLES:
        raise ValueError(f"style is one of {LABEL_STYLES}")
    places = 0 if style == "whole" else 1
    pct = F.round((today - yesterday).cast("double") * 100.0 / yesterday.cast("double"), places)
    number = pct.cast("bigint").cast("string") if places == 0 else F.format_number(pct, 1)
    number = F.regexp_replace(number, ",", "")
    if style == "plain":
        return F.when(yesterday == 0, F.lit("0.0%")).otherwise(F.concat(number, F.lit("%")))
    sign = F.when(today >= yesterday, F.lit("+")).otherwise(F.lit(""))
    labelled = F.concat(sign, number, F.lit("%"))
    if style == "whole":
        return F.when(yesterday == 0, F.lit("0%")).otherwise(labelled)
    return (F.when((yesterday == 0) & (today > 0), F.lit("+100.0%"))
            .when(yesterday == 0, F.lit("0.0%"))
            .otherwise(labelled))


def _two_day_counts(ev: DataFrame, now: dt.datetime) -> DataFrame:
    """Today's and all of yesterday's entries and exits, any category: one scan."""
    since, midnight = day_starts(now, session_zone(ev.sparkSession))
    rows = distinct_events(within_days(ev, since, now).where(time_predicate(since, now)), "timestamp")
    is_today = F.col("timestamp") >= F.lit(midnight)
    return rows.agg(F.count_if(is_today & is_entry()).alias("te"),
                    F.count_if(is_today & is_exit()).alias("tx"),
                    F.count_if(~is_today & is_entry()).alias("ye"),
                    F.count_if(~is_today & is_exit()).alias("yx"))


def day_over_day(ev: DataFrame, as_of, style: str = "whole") -> DataFrame:
    """Entries, exits and their sum today against all of yesterday, with labels (see change_label)."""
    c = _two_day_counts(ev, as_instant(as_of))
    rows = F.explode(F.array(
        F.struct(F.lit("entries").alias("metric"), F.col("te").alias("today"), F.col("ye").alias("yesterday")),
        F.struct(F.lit("exits").alias("metric"), F.col("tx").alias("today"), F.col("yx").alias("yesterday")),
        F.struct(F.lit("total").alias("metric"), (F.col("te") + F.col("tx")).alias("today"),
                 (F.col("ye") + F.col("yx")).alias("yesterday"))))
    return (c.select(rows.alias("r")).select("r.*")
             .withColumn("change_label", change_label(F.col("today"), F.col("yesterday"), style)))


def traffic_totals(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                   vehicles_only: bool = True) -> DataFrame:
    """Entries, exits and all kept events of the current period; zeros when empty."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only)
    return kept.agg(F.count_if(is_entry()).alias("entries"),
                    F.count_if(is_exit()).alias("exits"),
                    F.count(F.lit(1)).alias("total"))


DIMENSIONS = ("category", "gate", "color", "zone")


def dimension_counts(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                     vehicles_only: bool = True, dims=DIMENSIONS) -> DataFrame:
    """Counts by category, gate, color and zone in one pass (NULL is a value)."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only, columns=dims)
    long = kept.unpivot([], list(dims), "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))


def entry_exit_by_category(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                           vehicles_only: bool = True) -> DataFrame:
    """Category by direction cross-tab; categories with no entry or exit are left out."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only)
    return (kept.where(is_entry() | is_exit())
                .groupBy("category")
                .agg(F.count_if(is_entry()).alias("entries"), F.count_if(is_exit()).alias("exits")))


def activity_timeline(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                      vehicles_only: bool = True) -> DataFrame:
    """Events per exact arrival instant (rows of one upload share an instant)."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only)
    return kept.groupBy("timestamp").agg(F.count(F.lit(1)).alias("count"))


def hourly_profile(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                   vehicles_only: bool = True) -> DataFrame:
    """Events per UTC hour of day across the period's days; empty hours absent."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only)
    return kept.groupBy(hour_of_day().alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def daily_counts(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                 vehicles_only: bool = True) -> DataFrame:
    """Events per UTC date; empty days absent."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only)
    return kept.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("count"))


def resample_counts(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                    unit: str = "hour", categories=None) -> DataFrame:
    """Hourly or daily series from the first to the last occupied bucket, gaps as 0.

    The bucket grid is generated from the aggregated counts (at most one row
    per bucket of the period), never from the events.
    """
    if unit not in ("hour", "day"):
        raise ValueError("unit is 'hour' or 'day'")
    kept = current_period(ev, period, as_of, start, end)
    if categories:
        kept = kept.where(F.col("category").isin(list(categories)))
    kept = distinct_events(kept, "timestamp")
    counts = (kept.groupBy(F.date_trunc(unit, "timestamp").alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("count")))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    grid = (counts.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
                  .where(F.col("lo").isNotNull())
                  .select(F.explode(F.sequence("lo", "hi", step)).alias("bucket")))
    return (grid.join(counts, "bucket", "left")
                .select("bucket", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def weekday_hour_counts(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                        vehicles_only: bool = True) -> DataFrame:
    """Sparse (weekday, hour) counts, Sunday = 0, UTC."""
    kept = kept_events(ev, period, as_of, start, end, vehicles_only)
    return (kept.groupBy(day_of_week().alias("day_of_week"), hour_of_day().alias("hour"))
                .agg(F.count(F.lit(1)).alias("count")))


def busiest_hour(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                 vehicles_only: bool = True) -> DataFrame:
    """The hour with most events, lowest hour on ties; NULL hour and 0 when empty."""
    hours = hourly_profile(ev, period, as_of, start, end, vehicles_only)
    return hours.agg(
        F.min_by("hour", F.struct((-F.col("count")).alias("n"), F.col("hour").alias("h"))).alias("hour"),
        F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("count"))


def hourly_average(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                   vehicles_only: bool = True) -> DataFrame:
    """Mean events per hour of day over the days that have events.

    Counted per (hour, day) first: that table is bounded by 24 x days, so the
    number of active days is taken by a window over it, not over events.
    """
    kept = kept_events(ev, period, as_of, start, end, vehicles_only)
    per_day = (kept.groupBy(hour_of_day().alias("hour"), F.to_date("timestamp").alias("day"))
                   .agg(F.count(F.lit(1)).alias("n")))
    days = F.size(F.collect_set("day").over(Window.partitionBy()))
    return (per_day.withColumn("days", days)
                   .groupBy("hour")
                   .agg(F.sum("n").cast("bigint").alias("count"), F.first("days").alias("days"))
                   .select("hour", "count", (F.col("count") / F.col("days")).alias("average")))


def facet_values(ev: DataFrame, facets=("category", "color", "gate")) -> DataFrame:
    """Distinct non-NULL values per facet over the whole table, for filter menus."""
    long = ev.select(*facets).unpivot([], list(facets), "facet", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def category_change(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                    week_start: int = 0, digits: int = 2, current_only: bool = False) -> DataFrame:
    """Vehicle counts per category now and in the previous period, with percent change.

    One scan of both periods and conditional counts; a row in both periods
    counts in both.  When previous is 0 the change is 100, or 0 if current is 0.
    `digits` rounds the change; `current_only` lists only categories seen in
    the current period (the default lists categories of either period).
    """
    both = filter_period(ev, period, as_of, start, end, with_previous=True, week_start=week_start)
    both = distinct_events(both.where(is_vehicle()), "category", "is_current", "is_previous")
    counts = both.groupBy("category").agg(F.count_if("is_current").alias("current"),
                                          F.count_if("is_previous").alias("previous"))
    if current_only:
        counts = counts.where(F.col("current") > 0)
    at_zero = F.when(F.col("current") > 0, F.lit(100.0)).otherwise(F.lit(0.0))
    return counts.withColumn("change_pct",
                             percent_change(F.col("current"), F.col("previous"), digits, at_zero))


def share_of_total(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                   vehicles_only: bool = True, dim: str = "category", digits: int = 0) -> DataFrame:
    """Each group's percentage of all kept events, by category, color or direction."""
    if dim not in ("category", "color", "direction"):
        raise ValueError("dim is category, color or direction")
    kept = kept_events(ev, period, as_of, start, end, vehicles_only, columns=("category", "color"))
    value = direction("gate") if dim == "direction" else F.col(dim)
    groups = kept.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return groups.withColumn("share", F.round(F.col("count") * 100.0 / total, digits))


def site_of(gate: str | Column = "gate") -> Column:
    """The site part of a gate id (`lot0001` of `lot0001_car_in`)."""
    g = F.col(gate) if isinstance(gate, str) else gate
    return F.substring_index(g, "_", 1)


def site_occupancy(ev: DataFrame, period: str, as_of=None, start=None, end=None,
                   vehicles_only: bool = True) -> DataFrame:
    """Vehicles inside each site, hour by hour, relative to the period start.

    Per site and UTC hour: entries, exits, net = entries - exits, and
    occupancy = the running sum of net since the start of the period.  Only
    hours with an entry or exit appear; the level carries over the gaps.
    Counted per (site, hour) first, so the running-sum window sees at most one
    row per hour of the period for a site, however busy the site is.
    """
    kept = kept_events(ev, period, as_of, start, end, vehicles_only).where(is_entry() | is_exit())
    hourly = (kept.groupBy(site_of().alias("site"), F.date_trunc("hour", "timestamp").alias("hour"))
                  .agg(F.count_if(is_entry()).alias("entries"), F.count_if(is_exit()).alias("exits"))
                  .withColumn("net", F.col("entries") - F.col("exits")))
    running = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("occupancy", F.sum("net").over(running).cast("bigint"))


def gate_daily_health(ev: DataFrame, lookback_days: int = 7, drop_ratio: float = 0.5,
                      spike_ratio: float = 2.0) -> DataFrame:
    """Per gate and UTC day: volume and read quality against the gate's own recent days.

    events, unread_share (plate NULL or `-`) and unknown_share (category NULL
    or `N/A`) per gate and day; trailing_events and trailing_unread_share are
    the means over the gate's previous `lookback_days` days with events.
    flag: `volume_drop` when events fall below drop_ratio x trailing_events,
    else `unread_spike` when unread_share exceeds spike_ratio x
    trailing_unread_share, else NULL.  Counted per (gate, day) first, so the
    trailing window sees one row per day of a gate, however busy it is.
    """
    rows = distinct_events(ev.where(F.col("timestamp").isNotNull()))
    daily = (rows.groupBy("gate", F.to_date("timestamp").alias("day"))
                 .agg(F.count(F.lit(1)).alias("events"),
                      F.count_if(~F.coalesce(F.col("license_plate") != "-", F.lit(False))).alias("_unread"),
                      F.count_if(F.coalesce(F.col("category") == "N/A", F.lit(True))).alias("_unknown"))
                 .withColumn("unread_share", F.col("_unread") / F.col("events"))
                 .withColumn("unknown_share", F.col("_unknown") / F.col("events")))
    before = Window.partitionBy("gate").orderBy("day").rowsBetween(-lookback_days, -1)
    out = (daily.withColumn("trailing_events", F.avg("events").over(before))
                .withColumn("trailing_unread_share", F.avg("unread_share").over(before)))
    flag = (F.when(F.col("events") < F.lit(drop_ratio) * F.col("trailing_events"), F.lit("volume_drop"))
             .when(F.col("unread_share") > F.lit(spike_ratio) * F.col("trailing_unread_share"),
                   F.lit("unread_spike")))
    return out.select("gate", "day", "events", "unread_share", "unknown_share", "trailing_events",
                      "trailing_unread_share", flag.alias("flag"))


HOURLY_KEY = ["hour", "gate", "category", "color", "zone"]


def hourly_event_counts(ev: DataFrame) -> DataFrame:
    """Events per UTC hour, gate, category, color and zone, NULL being a value of its own.

    Counts of separate sets of events can be added up.  `ev` holds each event once.
    """
    micros = F.unix_micros("timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return ev.groupBy(hour.alias("hour"), *HOURLY_KEY[1:]).agg(F.count(F.lit(1)).alias("events"))


WEEK_HOURS = 7 * 24


def forecast_traffic(ev: DataFrame, as_of: dt.datetime, weeks: int = 8) -> DataFrame:
    """Vehicles per gate and UTC hour in the week before `as_of` and the one after, with a forecast.

    The forecast of an hour is the mean of the same hour of the week over up to
    `weeks` weeks before its own week, fewer for a gate that was first seen
    later.  `events` is NULL in the coming week.  Gates first counted in the
    week before `as_of` or later are left out.
    """
    start = int(as_of.timestamp()) * 1_000_000
    hour_us = 3_600_000_000
    at = F.floor((F.unix_micros("timestamp") - F.lit(start)) / F.lit(hour_us)).alias("at")  # hours after as_of
    counts = (distinct_events(ev.where(F.col("timestamp").isNotNull() & is_vehicle()), "timestamp")
              .groupBy("gate", at).agg(F.count(F.lit(1)).alias("n")))

    def seen(first: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("at") >= first) & (F.col("at") < end), F.col("n"))), F.lit(0))

    span = weeks * WEEK_HOURS
    profile = counts.groupBy("gate", F.pmod("at", F.lit(WEEK_HOURS)).alias("slot")).agg(
        seen(-WEEK_HOURS, 0).alias("events"), seen(-WEEK_HOURS - span, -WEEK_HOURS).alias("tested"), seen(-span, 0).alias("coming"))
    grid = (counts.groupBy("gate").agg(F.min("at").alias("first")).where(F.col("first") < -WEEK_HOURS)
            .select("gate", "first", F.explode(F.sequence(F.lit(-WEEK_HOURS), F.lit(WEEK_HOURS - 1))).alias("at"))
            .withColumn("slot", F.pmod("at", F.lit(WEEK_HOURS))))
    past = F.col("at") < 0
    known = F.least(F.lit(weeks), F.ceil((F.when(past, -WEEK_HOURS).otherwise(0) - F.col("first")) / F.lit(WEEK_HOURS)))
    return grid.join(profile, ["gate", "slot"], "left").select(
        "gate", F.timestamp_micros(F.lit(start) + F.col("at") * F.lit(hour_us)).alias("hour"),
        F.when(past, F.coalesce("events", F.lit(0))).alias("events"),
        (F.coalesce(F.when(past, F.col("tested")).otherwise(F.col("coming")), F.lit(0)) / known).alias("forecast"))
