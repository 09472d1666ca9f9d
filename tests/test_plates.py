"""Misread plates, filled attributes and vehicle profiles against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from gateflow.plans import jobs
from gateflow.plans.warehouse import events
from gateflow.schema import EVENT_SCHEMA


def form(plate: str) -> str:
    return re.sub(r"\s+", "", plate.upper()).translate(str.maketrans("АВЕКМНОРСТУХ", "ABEKMHOPCTYX"))


def one_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def grouped(counts: dict[str, int]) -> dict[str, str]:
    """Plate per read, by comparing every pair of forms."""
    n = Counter()
    for read, events_ in counts.items():
        n[form(read)] += events_
    ranked = sorted((f for f in n if f not in ("", "-")), key=lambda f: (-n[f], f))
    place = {f: i for i, f in enumerate(ranked)}
    near = {f: [g for g in ranked if one_apart(f, g)] for f in ranked}
    heads = {f for f in ranked if all(place[f] < place[g] for g in near[f])}
    return {read: next((g for g in near[f] if g in heads), f) if (f := form(read)) not in heads else f
            for read in counts if form(read) in place}


def seen(ev) -> list:
    return ev.select(*EVENT_SCHEMA.names).distinct().collect()


def test_a_new_visits_table_is_written_once(spark, scratch, monkeypatch):
    # invented events: the exit's plate was misread, other events show which plate is meant
    rows = [(str(i), plate, "car", "white", dt.datetime(2025, 1, 1, hour, i, tzinfo=dt.timezone.utc), gate, "1", "d")
            for i, (plate, hour, gate) in enumerate([("AB123", 7, "s_car_in"), ("AB123", 8, "s_car_in"), ("AB12", 9, "s_car_out")])]
    written = []
    monkeypatch.setattr(jobs, "write_visits", lambda *args, write=jobs.write_visits, **more: written.append(args) or write(*args, **more))
    jobs.correct_misread_visits(spark, spark.createDataFrame(rows, EVENT_SCHEMA), f"{scratch}/visits")
    assert len(written) == 1
    assert sorted((r.insertion_id, r.exit_insertion_id) for r in jobs.read_visits(spark, f"{scratch}/visits").collect()) == [
        ("0", "2"), ("1", "2")]
