"""Small hand-made event tables for edge-case tests (all rows invented)."""

from __future__ import annotations

import datetime as dt

from gateflow.schema import EVENT_SCHEMA

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Invented visits covering shared exits, `>` against `>=`, the 7-day
# tolerance, unread plates, pedestrians, tied exits and a NULL category.
VISIT_ROWS = [
    ("1", "AA01", "car", "2024-01-01 08:00:00", "site_car_in"),
    ("2", "AA01", "car", "2024-01-01 08:30:00", "site_car_in"),
    ("3", "AA01", "van", "2024-01-01 09:00:00", "site_car_out"),
    ("4", "BB02", "car", "2024-01-01 10:00:00", "site_car_in"),
    ("5", "BB02", "car", "2024-01-01 10:00:00", "site_car_out"),
    ("6", "BB02", "car", "2024-01-01 10:05:00", "site_car_out"),
    ("7", "CC03", "car", "2024-01-01 00:00:00", "site_car_in"),
    ("8", "CC03", "car", "2024-01-08 00:00:00", "site_car_out"),
    ("9", "DD04", "car", "2024-01-01 00:00:00", "site_car_in"),
    ("10", "DD04", "car", "2024-01-08 00:00:01", "site_car_out"),
    ("11", "EE05", "car", "2024-01-01 07:00:00", "site_car_out"),
    ("12", "EE05", "car", "2024-01-01 11:00:00", "site_car_in"),
    ("13", "-", "car", "2024-01-01 12:00:00", "site_car_in"),
    ("14", "-", "car", "2024-01-01 12:01:00", "site_car_out"),
    ("15", "FF06", "pedestrian", "2024-01-01 13:00:00", "site_bike_in"),
    ("16", "FF06", "pedestrian", "2024-01-01 13:10:00", "site_bike_out"),
    ("17", "GG07", "motorcycle", "2024-01-01 14:00:00", "site_bike_in"),
    ("18", "GG07", "motorcycle", "2024-01-01 15:00:00", "site_car_out"),
    ("19", "GG07", "motorcycle", "2024-01-01 15:00:00", "site_bike_out"),
    ("20", "HH08", None, "2024-01-01 16:00:00", "site_car_in"),
]


def visit_events(spark, copies: bool = False):
    rows = [(i, p, c, "white", t(ts), g, "1", "Counter") for i, p, c, ts, g in VISIT_ROWS]
    if copies:
        rows = rows + rows[:7]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


# Expected (exit id, seconds) per entry id of VISIT_ROWS: strictly later exits
# (vehicles with read plates), at-or-after exits within 7 days (every
# entry), and strictly later exits with no limit (every entry).
STRICT_MATCHES = {"1": ("3", 3600.0), "2": ("3", 1800.0), "4": ("6", 300.0), "7": ("8", 604800.0),
      "9": ("10", 604801.0), "12": (None, None), "17": ("19", 3600.0)}
WITHIN_MATCHES = {"1": ("3", 3600.0), "2": ("3", 1800.0), "4": ("5", 0.0), "7": ("8", 604800.0),
      "9": (None, None), "12": (None, None), "13": (None, None), "15": ("16", 600.0),
      "17": ("19", 3600.0), "20": (None, None)}
DURATION_MATCHES = {"1": ("3", 3600.0), "2": ("3", 1800.0), "4": ("6", 300.0), "7": ("8", 604800.0),
      "9": ("10", 604801.0), "12": (None, None), "13": (None, None), "15": ("16", 600.0),
      "17": ("19", 3600.0), "20": (None, None)}
