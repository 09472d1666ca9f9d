"""Catalog queries over the stored events: filters, searches, counts, reports.

Each function takes (spark, root) and answers one question with the
catalog's defaults: "now" is the newest stored event and statistics cover
the calendar month holding it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gateflow.operators import filters, paging, periods, reports, stats
from gateflow.plans.warehouse import DEFAULT_PERIOD, events, latest_instant
from gateflow.sources.events import distinct_events

UTC = dt.timezone.utc


def _period_args(spark: SparkSession, root: str):
    ev = events(spark, root)
    return ev, dict(period=DEFAULT_PERIOD, as_of=latest_instant(ev))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per category over the whole table."""
    return stats.category_counts(events(spark, root))


def today_counts(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root)
    return stats.today_counts(ev, latest_instant(ev))


def recent_counts(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root)
    return stats.recent_counts(ev, latest_instant(ev), minutes=10)


def day_over_day(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root)
    return stats.day_over_day(ev, latest_instant(ev))


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.traffic_totals(ev, **p)


def dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.dimension_counts(ev, **p)


def entry_exit_by_category(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.entry_exit_by_category(ev, **p)


def activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.activity_timeline(ev, **p)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.hourly_profile(ev, **p)


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.daily_counts(ev, **p)


def resample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series of the month, with empty hours as 0."""
    ev, p = _period_args(spark, root)
    return stats.resample_counts(ev, **p, unit="hour")


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.weekday_hour_counts(ev, **p)


def busiest_hour(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.busiest_hour(ev, **p)


def hourly_average(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.hourly_average(ev, **p)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return stats.facet_values(events(spark, root))


def category_change(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return stats.category_change(ev, **p)


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Category shares of the month, whole percent."""
    ev, p = _period_args(spark, root)
    return stats.share_of_total(ev, **p, dim="category", digits=0)


def period_report(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return reports.period_report(ev, **p)


def stats_document(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return reports.stats_document(ev, **p)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return reports.top_values(ev, **p)


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return reports.traffic_summary(ev, **p)


def heatmap_intensity(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return reports.heatmap_intensity(ev, **p)


def recent_days_vs_average(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return reports.recent_days_vs_average(ev, **p, n=5)


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root)
    return reports.live_dashboard(ev, latest_instant(ev))


def analytics_report(spark: SparkSession, root: str) -> DataFrame:
    ev, p = _period_args(spark, root)
    return reports.analytics_report(ev, **p)


# -- filters and searches -----------------------------------------------------

def filter_time(spark: SparkSession, root: str) -> DataFrame:
    """Events of 1 October 2025, 06:00 to 18:00 inclusive."""
    ev = events(spark, root)
    out = filters.filter_time(ev, dt.datetime(2025, 10, 1, 6, tzinfo=UTC),
                              dt.datetime(2025, 10, 1, 18, tzinfo=UTC))
    return distinct_events(out)


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """The week of the newest event and the week before, flagged."""
    ev = events(spark, root)
    out = periods.filter_period(ev, "week", latest_instant(ev), with_previous=True)
    return distinct_events(out)


def filter_plate_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Plates starting with `qb` or `Zd`, in any letter case."""
    out = filters.filter_plate_prefix(events(spark, root), ["qb", "Zd"])
    return distinct_events(out)


def filter_values(spark: SparkSession, root: str) -> DataFrame:
    """White or undefined-colour cars and vans."""
    out = filters.filter_values(events(spark, root), categories=["car", "van"],
                                colors=["white", "undefined"])
    return distinct_events(out)


def search_text(spark: SparkSession, root: str) -> DataFrame:
    """Events mentioning `exit counter 2` in any text column."""
    out = filters.search_text(events(spark, root), "exit counter 2")
    return distinct_events(out)


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event once, with its direction."""
    return filters.classify_events(distinct_events(events(spark, root)))


def search_events(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 of October's cars with a plate starting `ZD`, newest first."""
    from gateflow.operators.feed import search_events as search
    return search(events(spark, root), start=dt.datetime(2025, 10, 1, tzinfo=UTC),
                  end=dt.datetime(2025, 10, 31, 23, 59, 59, tzinfo=UTC),
                  prefixes=["zd"], categories=["car"], page=2, page_size=10)


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root)
    out = paging.distinct_page(ev, paging.newest_first(), 1, 5)
    return out.select("rank", *ev.columns)


def activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """First page of the vehicle feed, no search."""
    from gateflow.operators.feed import activity_feed as feed
    return feed(events(spark, root), search=None, page=1, page_size=10)


def latest_per_gate(spark: SparkSession, root: str) -> DataFrame:
    from gateflow.operators.windows import latest_per_gate as per_gate
    return per_gate(events(spark, root), n=5)


def site_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles inside each site by hour over the month of the newest event."""
    ev, p = _period_args(spark, root)
    return stats.site_occupancy(ev, **p)


def gate_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per gate and day: volume and read quality against the gate's previous 7 active days."""
    return stats.gate_daily_health(events(spark, root))


def forecast_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per gate and hour around the day of the newest vehicle event, with a forecast."""
    ev = events(spark, root)
    newest = latest_instant(ev.where("category is not null and category != 'pedestrian'"))
    return stats.forecast_traffic(ev, newest.replace(hour=0, minute=0, second=0, microsecond=0))
