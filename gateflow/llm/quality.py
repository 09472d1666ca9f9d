"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and so have the feature pairs
that explain most of what is left.  The tables are learned by cyclic boosting
of shallow trees: in turn, each feature gets a small tree fitted to the
current errors.  A score is the sum of the looked-up values, so every
decision can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, ship_package, tidy
from gateflow.llm.words import text_slices, word_hashes
from gateflow.plans.warehouse import table

# Classes of UTF-8 bytes: capitals, small letters, digits, white space, sentence marks, other marks, the rest.
_CLASS = np.full(256, 6, np.uint8)
for _i, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), (9, 10, 11, 12, 13, 32), b".,;:?'\"-()",
                             [c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,;:?'\"-()"])):
    _CLASS[list(_chars)] = _i
FEATURES = ("capitals", "small", "digits", "spaces", "sentence_marks", "other_marks", "other_bytes", "log_words",
            "word_bytes", "distinct_words", "top_word", "line_words", "repeated_neighbours")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; null counts as empty, and an empty text has zeros."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode("utf-8", "surrogatepass"), np.uint8)
    n = len(texts)
    owner = np.repeat(np.arange(n), sizes)
    shares = np.bincount(owner * 7 + _CLASS[data], minlength=7 * n).reshape(n, 7) / np.maximum(sizes, 1)[:, None]
    lines = np.bincount(owner[data == 10], minlength=n) + 1
    words, ends = word_hashes(texts)
    counts = np.diff(ends)
    of = np.repeat(np.arange(n), counts)
    order = np.lexsort((words, of))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (of[order][1:] != of[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(words)))
    top = np.zeros(n)
    np.maximum.at(top, of[order][new], runs)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    some = np.maximum(counts, 1)
    return np.column_stack([
        shares, np.log1p(counts), sizes / some, np.bincount(of[order][new], minlength=n) / some, top / some,
        counts / lines, np.bincount(of[again], minlength=n) / some])


@dataclass
class AdditiveModel:
    """Intercept, bin edges per feature, a table per feature and a table per chosen pair."""

    base: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = self.base + sum(t[b[:, i]] for i, t in enumerate(self.single))
        total = total + sum((t[b[:, i], b[:, j]] for (i, j), t in self.pairs.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(grad: np.ndarray, hess: np.ndarray, leaves: int = 3, damp: float = 5.0) -> np.ndarray:
    """Values per bin of the best small tree for the bins' summed gradients and curvatures."""
    cuts = [0, len(grad)]
    g, h = np.concatenate([[0], np.cumsum(grad)]), np.concatenate([[0], np.cumsum(hess)])

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + damp)

    while len(cuts) <= leaves:
        best = max(((gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)),
                   default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + damp)) for a, b in zip(cuts, cuts[1:])])


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 24,
                 n_pairs: int = 4) -> AdditiveModel:
    """Learn the tables from features and labels 0 or 1; with one label only, the model is constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    b, total = model.bins(x), np.full(len(y), model.base)
    for _ in range(rounds):
        for i, values in enumerate(model.single):
            p = 1 / (1 + np.exp(-total))
            step = rate * _tree(np.bincount(b[:, i], y - p, len(values)), np.bincount(b[:, i], p * (1 - p), len(values)))
            values += step
            total += step[b[:, i]]

    def cells(i, j, p):
        shape = len(model.single[i]), len(model.single[j])
        at = b[:, i] * shape[1] + b[:, j]
        return (np.bincount(at, y - p, shape[0] * shape[1]).reshape(shape),
                np.bincount(at, p * (1 - p), shape[0] * shape[1]).reshape(shape))

    def quarters(grad, hess, damp=5.0):
        """The best pair of cuts, one on each axis, with a value for each quarter."""
        best = (0.0, np.zeros_like(grad))
        g, h = np.pad(grad.cumsum(0).cumsum(1), ((1, 0), (1, 0))), np.pad(hess.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
        rows, cols = np.arange(1, grad.shape[0])[:, None], np.arange(1, grad.shape[1])[None, :]
        if not rows.size or not cols.size:
            return best
        parts = [(t[rows, cols], t[rows, -1] - t[rows, cols], t[-1, cols] - t[rows, cols],
                  t[-1, -1] - t[rows, -1] - t[-1, cols] + t[rows, cols]) for t in (g, h)]
        gains = sum(a * a / (c + damp) for a, c in zip(*parts))
        r, c = np.unravel_index(np.argmax(gains), gains.shape)
        v = [a[r, c] / (k[r, c] + damp) for a, k in zip(*parts)]
        table = np.empty_like(grad)
        table[:r + 1, :c + 1], table[:r + 1, c + 1:], table[r + 1:, :c + 1], table[r + 1:, c + 1:] = v
        return float(gains[r, c]), table

    p = 1 / (1 + np.exp(-total))
    ranked = sorted(combinations(range(len(edges)), 2), key=lambda ij: -quarters(*cells(*ij, p))[0])[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(model.single[i]), len(model.single[j]))) for i, j in ranked}
    for _ in range(rounds // 3):
        for (i, j), values in model.pairs.items():
            step = rate * quarters(*cells(i, j, 1 / (1 + np.exp(-total))))[1]
            values += step
            total += step[b[:, i], b[:, j]]
    return model


def quality_features(docs: DataFrame) -> DataFrame:
    """doc_id and an array of FEATURES for every row of `docs` (doc_id, text)."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for at, n in text_slices(batch.column(1)):
                part = batch.slice(at, n)
                x = text_features(part.column(1))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, x array<double>")


@tidy
def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, sample: int = 50_000) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs`; score is the probability of good quality.

    Learns from at most `sample` rows of `labels` (doc_id, quality 0 or 1)
    where `may_learn` holds, chosen by a hash of doc_id.  Every text is scored
    whole; null and empty texts too.  Without labels every score is 0.5.
    """
    features = save(quality_features(docs), "features")
    known = (labels.where(may_learn & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id")).limit(sample))
    rows = features.join(known, "doc_id").orderBy("doc_id").limit(sample).select("x", "quality").toPandas()
    model = fit_additive(np.array(rows.x.tolist()).reshape(-1, len(FEATURES)), rows.quality.to_numpy(float))

    def run(batches):
        for batch in batches:
            score = model.score(batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return features.mapInArrow(run, "doc_id long, score double, predicted int")


def held_out() -> Column:
    """Whether a document's label is kept for testing: one in three, by checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned without the held-out labels."""
    scores = score_quality(table(spark, root, "documents"), table(spark, root, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
