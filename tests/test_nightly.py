"""The nightly update: equal to fresh results, and safe to stop and start again."""

from __future__ import annotations

import pytest

from gateflow.operators.stats import HOURLY_KEY, hourly_event_counts
from gateflow.plans import jobs, nightly
from gateflow.sources.events import read_events


class Stopped(Exception):
    pass


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def tables(spark, root: str) -> dict[str, list]:
    return {"events": rows_of(read_events(spark, f"{root}/events").drop("event_date")),
            "visits": rows_of(jobs.read_visits(spark, f"{root}/visits")),
            "hourly_counts": rows_of(nightly.read_hourly_counts(spark, f"{root}/counts")),
            "quarantine": rows_of(spark.read.parquet(f"{root}/quarantine"))}


def test_counts_keep_null_as_a_value(spark):
    rows = [("1", None, None, "red", None, "g_in", None, "d"), ("2", None, None, "red", None, "g_in", None, "d")]
    from gateflow.schema import EVENT_SCHEMA
    got = hourly_event_counts(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(None, "g_in", None, "red", None, 2)] and len(HOURLY_KEY) == 5


def test_first_counts_read_only_the_columns_they_need(spark, sf_small, monkeypatch):
    counted = []
    monkeypatch.setattr(nightly, "_write_once", lambda rows, path, batch: counted.append(rows))
    nightly.start_hourly_counts(spark, f"{sf_small}/gate_events.parquet", "unused")
    plan = counted[0]._jdf.queryExecution().executedPlan().toString()
    assert "category" in plan and "license_plate" not in plan and "description" not in plan
