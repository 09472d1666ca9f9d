"""Per-event expressions: direction, vehicle and plate tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY = "entry"
EXIT = "exit"

# The plate text a camera sends when it could not read the plate.
UNREAD_PLATE = "-"
PEDESTRIAN = "pedestrian"


def direction(gate: str | Column = "gate") -> Column:
    """`entry` for gates ending in `_in`, `exit` for `_out` (any case), else NULL.

    The gate id's suffix is the only record of direction.  The test is a
    literal suffix, so a `cabin` counter has no direction.
    """
    g = F.lower(F.col(gate) if isinstance(gate, str) else gate)
    return (F.when(g.endswith("_in"), F.lit(ENTRY))
            .when(g.endswith("_out"), F.lit(EXIT)))


def is_entry(gate: str | Column = "gate") -> Column:
    g = F.lower(F.col(gate) if isinstance(gate, str) else gate)
    return F.coalesce(g.endswith("_in"), F.lit(False))


def is_exit(gate: str | Column = "gate") -> Column:
    g = F.lower(F.col(gate) if isinstance(gate, str) else gate)
    return F.coalesce(g.endswith("_out"), F.lit(False))


def is_vehicle(category: str | Column = "category") -> Column:
    """True when the category is known and not a pedestrian (NULL is not)."""
    c = F.col(category) if isinstance(category, str) else category
    return c.isNotNull() & (c != F.lit(PEDESTRIAN))


def is_plated(plate: str | Column = "license_plate") -> Column:
    """True when a plate was read: neither NULL nor the unread marker."""
    p = F.col(plate) if isinstance(plate, str) else plate
    return p.isNotNull() & (p != F.lit(UNREAD_PLATE))
