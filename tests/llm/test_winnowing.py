"""Fingerprints against a plain winnowing of one text at a time."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gateflow.llm import winnowing
from gateflow.llm.winnowing import fingerprint_texts, likeness, meeting_places, winnow


def plain(text: str | None, gram: int, window: int, value) -> list[tuple[int, int]]:
    """Winnowing as defined: the smallest hash of each window, the rightmost of equal ones."""
    if not text:
        return []
    grams = [value(text[i:i + gram]) for i in range(max(1, len(text) - gram + 1))]
    found = []
    for i in range(max(1, len(grams) - window + 1)):
        part = grams[i:i + window]
        least = min(h >> 32 for h in part)
        place = i + max(j for j, h in enumerate(part) if h >> 32 == least)
        if not found or found[-1][1] != place:
            found.append((grams[place], place))
    return found


def texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    mixed = ["".join(rng.choices("abcdé 漢😀", k=n)) for n in (1, 2, 5, 6, 7, 11, 12, 13, 40, 300, 1000)]
    return [None, "", *mixed, "a" * 200, "ab" * 90, mixed[-1], "\x00" * 9, "z" + mixed[-2] + "z"]


@pytest.mark.parametrize("gram, window", [(1, 1), (5, 4), (6, 9), (24, 27)])
def test_equals_plain_winnowing(monkeypatch, gram, window):
    monkeypatch.setattr(winnowing, "_BLOCK", 64)  # long texts cross several blocks
    known = {}

    def value(run: str) -> int:
        if run not in known:
            known[run] = int(winnow(pa.array([run]), gram, 1)[0][0])
        return known[run]

    rows = texts(gram)
    hashes, places, ends = winnow(pa.array(rows, pa.string()), gram, window)
    for i, text in enumerate(rows):
        got = list(zip(hashes[ends[i]:ends[i + 1]].tolist(), places[ends[i]:ends[i + 1]].tolist()))
        assert got == plain(text, gram, window, value)


def test_shared_passages_meet(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnop "
    passage = "".join(rng.choices(letters, k=winnowing.GRAM + winnowing.WINDOW - 1))
    rows = []
    for _ in range(50):
        a, b = ("".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(2))
        rows.append((len(a), len(b), a + passage + b, b + passage + a))
    made = fingerprint_texts(spark.createDataFrame(rows, "a long, b long, x string, y string"), ["x", "y"])
    for r in made.select("a", "b", meeting_places(F.col("x"), F.col("y")).alias("met")).collect():
        assert any(m.place - r.a == m.other_place - r.b and 0 <= m.place - r.a < winnowing.WINDOW for m in r.met)


def test_odd_rows_and_columns(spark):
    rows = [(1, None, 5), (1, None, 5), (2, "", 6), (None, "short", 7), (3, "short", 8), (4, "x" * 3_000_000, 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, hash long")
    made = fingerprint_texts(df)
    assert made.columns == df.columns
    got = [tuple(r) for r in made.select("doc_id", "hash", F.size("text")).collect()]
    # In a run of equal characters the rightmost hash of every window is a new place.
    longest = 3_000_000 - winnowing.GRAM - winnowing.WINDOW + 2
    assert got == [(1, 5, 0), (1, 5, 0), (2, 6, 0), (None, 7, 1), (3, 8, 1), (4, 9, longest)]
    a, b = made.where("hash = 7").alias("a"), made.where("hash in (6, 8)").alias("b")
    near = a.crossJoin(b).select("b.hash", likeness(F.col("a.text"), F.col("b.text")).alias("near")).collect()
    assert {r.hash: r.near for r in near} == {6: 0.0, 8: 1.0}
    assert fingerprint_texts(df.where("doc_id = 77")).count() == 0
