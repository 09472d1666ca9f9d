"""Numeric helpers with the rounding rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int = 0) -> Column:
    """Round half away from zero (Spark's `round` is HALF_UP, which is this)."""
    return F.round(col, digits)


def percent_change(current: Column, previous: Column, digits: int = 2,
                   when_previous_zero: Column | None = None) -> Column:
    """(current - previous) / previous * 100, rounded; a chosen value when previous is 0."""
    cur = current.cast("double")
    prev = previous.cast("double")
    raw = F.round((cur - prev) * F.lit(100.0) / prev, digits)
    if when_previous_zero is None:
        when_previous_zero = F.lit(0.0)
    return F.when(prev == 0, when_previous_zero).otherwise(raw)
