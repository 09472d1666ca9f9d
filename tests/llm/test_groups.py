"""Similar documents and lines against brute force over small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from gateflow.llm.components import connected_components
from gateflow.llm.line_dedup import drop_repeated_lines, line_groups
from gateflow.llm.ngram_join import ngram_components

DOCS = "doc_id long, text string, component string, id long"


def union(sets: dict, percent: int) -> dict:
    """Smallest key reachable by links from each key, comparing every pair."""
    group = {k: k for k in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def shingles(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def variants(seed: int) -> list[tuple]:
    """Copies and near copies of a few texts, one shared passage in many, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 12, 60, 200]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (f"\n{passage}" if rng.random() < 0.3 else ""))
    texts += [None, "", " \n ", "one", "one", "One two", "word " * 5000]
    return [(i, t, "x", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, words, percent):
    rows = variants(words)
    sets = {d: shingles(t, words) for d, t, *_ in rows}
    want = union(sets, percent)
    got = ngram_components(spark.createDataFrame(rows, DOCS), words, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(sets[d]), want[d]) for d in sets}


def test_similar_documents_with_repeated_and_null_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "e f g h"), (None, None)]
    got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={d}, n_shingles={n}, component_id={c})"
        for d, n, c in [(1, 2, 1), (1, 2, 1), (None, 2, 1), (2, 2, 2), (None, 0, None)])


def test_repeated_lines_equal_all_pairs(spark):
    rows = variants(9)[:60] + [(900, "tiny\n\ntiny\nA line that is long enough to be compared", "x", 1)]
    lines = {(d, i): x for d, t, *_ in rows for i, x in enumerate((t or "").split("\n")) if x.strip(" ")}
    group = union({k: {x[i:i + 8] for i in range(max(1, len(x) - 7))} for k, x in lines.items()}, 80)
    got = line_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in got} == group


def test_dropping_lines_keeps_rows_and_columns(spark):
    rows = [(1, "same line of some length\nmine alone, quite different"), (2, "same line of some length"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, gone int")
    got = drop_repeated_lines(docs)
    assert sorted(map(tuple, got.collect())) == [(1, rows[0][1], 5), (2, "", 5), (3, None, 5), (4, "", 5)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_components(none).count() == 0
    assert line_groups(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
