"""The traffic forecast beats last week's counts on the week it has not seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gateflow.plans import event_queries


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_last_week(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = event_queries.forecast_traffic(spark, root).toPandas()
    assert (rows.groupby("gate").size() == 336).all() and (rows.forecast >= 0).all()
    tested = rows[rows.events.notna()]
    assert len(tested) * 2 == len(rows)
    ev = spark.read.parquet(f"{root}/gate_events.parquet").where("category != 'pedestrian' and timestamp is not null").distinct()
    counts = {(r.gate, r.hour): r["count"] for r in ev.groupBy("gate", F.date_trunc("hour", "timestamp").alias("hour")).count().collect()}
    plain = square = 0.0
    for r in tested.itertuples():
        hour = r.hour.to_pydatetime()
        assert r.events == counts.get((r.gate, hour), 0)
        plain += (counts.get((r.gate, hour - dt.timedelta(days=7)), 0) - r.events) ** 2
        square += (r.forecast - r.events) ** 2
    assert square ** 0.5 <= 0.85 * plain ** 0.5
