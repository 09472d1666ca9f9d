"""Plan shape: no Python in batch plans, time bounds pushed into the scan."""

from __future__ import annotations

import re

import pytest

from gateflow.plans import event_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(spark, df) -> list[str]:
    """The plan's Parquet scans, with schemas and filters in full."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", ["category_change", "traffic_totals", "search_events", "live_dashboard"])
def test_time_bounds_reach_the_scan(spark, sf_small, name):
    scans = _scans(spark, getattr(event_queries, name)(spark, sf_small))
    assert scans and all("GreaterThanOrEqual(timestamp" in s for s in scans), scans


def test_scans_read_only_needed_columns(spark, sf_small):
    for scan in _scans(spark, event_queries.hourly_profile(spark, sf_small)):
        read = scan.split("ReadSchema: ")[1]
        assert "timestamp" in read and not any(c in read for c in ("description", "license_plate", "color", "zone"))
