"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gateflow.llm import phrase_mining
from gateflow.llm.phrase_mining import collocations

DOCS = "text string, lang string, doc_id long, n string"


def plain(rows: list[tuple], threshold: int, longest: int, top: int) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and p[i:j] in phrases and 100 * a >= 50 * phrases[p[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, rank, p.decode(), -a, x, y, total[lang], -score)
                  for rank, (score, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)}
    return found


def texts(seed: int) -> list[tuple]:
    """Words of very different frequency, a hot phrase, repeated rows and odd texts."""
    rng = random.Random(seed)
    words = ["en", "de", "É", "é", "x-y", *(f"W{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(150):
        said = rng.choices(words, weights, k=rng.choice([1, 3, 40, 80]))
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for w in said)
        rows.append((text + (" new york city" if i % 3 == 0 else " york"), rng.choice(["en", "de", None]), i, "x"))
    return rows + rows[:20] + [(None, "en", 1, "x"), ("", "de", 2, "x"), (" .\n", "fr", 3, "x"), ("one " * 30_000, "fr", 4, "x")]


@pytest.mark.parametrize("bits, longest, top", [(25, 3, 2000), (16, 4, 7)])
def test_equals_plain_counts(spark, monkeypatch, bits, longest, top):
    monkeypatch.setattr(phrase_mining, "BITS", bits)
    rows = texts(bits)
    got = collocations(spark.createDataFrame(rows, DOCS).repartition(5), threshold=6, longest=longest, top=top)
    assert set(map(tuple, got.collect())) == plain(rows, 6, longest, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
