"""The dashboard's activity feed and search page over events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gateflow.operators.filters import classify_events, event_filters, text_predicate
from gateflow.operators.paging import newest_first, paginate_distinct
from gateflow.schema import EVENT_COLUMNS


def activity_feed(ev: DataFrame, search: str | None = None, page: int = 1,
                  page_size: int = 10) -> DataFrame:
    """One page of the newest vehicle events with their direction, optionally searched."""
    feed = classify_events(ev, vehicles_only=True)
    pred = text_predicate(search)
    if pred is not None:
        feed = feed.where(pred)
    return paginate_distinct(feed, newest_first(), page, page_size, with_totals=False) \
        .select(*EVENT_COLUMNS, "direction")


def search_events(ev: DataFrame, start=None, end=None, prefixes=None, categories=None,
                  colors=None, gates=None, search=None, page: int = 1,
                  page_size: int = 10) -> DataFrame:
    """One page of filtered events, newest first, with total_records and total_pages.

    Pedestrians are kept; rows without a timestamp never match.
    """
    from gateflow.sources.events import within_days
    pred = event_filters(start, end, prefixes, categories, colors, gates, search)
    return paginate_distinct(within_days(ev, start, end).where(pred), newest_first(), page, page_size)
