"""Benchmark decontamination by latent semantic retrieval.

Pieces of the benchmark passages and overlapping windows of the documents are
TF-IDF vectors, with document frequencies counted over all documents.  A
randomised SVD of the pieces, its products spread over the cluster, gives a
latent space of `rank` directions in which every window is compared with every
piece.  A piece keeps only part of its length there, so the product of a
window and a piece is measured against that of the piece with itself: a copy
scores alike however many passages the benchmark holds.  Windows that come
close are checked word by word: the longest common subsequence with the whole
passage, and for looser paraphrases also with its answer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.cluster import ship_package
from gateflow.llm.words import split_words, text_slices
from gateflow.plans.warehouse import table

WINDOW, STRIDE = 16, 8
PIECE = 2 * WINDOW  # most words of a passage that windows are compared with at once
LOT = 256  # pieces of passages in a task of the SVD
OVERSAMPLE = 8  # directions of the randomised SVD beyond those that are kept
AROUND = 64  # least number of words on both sides of a window in which the passage is looked for


def bare_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word without marks around it and in lower case, offsets per text)."""
    flat, offsets = split_words(texts)
    coded = flat.dictionary_encode()
    bare = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    words = bare.to_numpy(zero_copy_only=False)
    at = coded.indices.to_numpy()
    hashes = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    kept = np.asarray(pc.not_equal(bare, ""))[at] if len(words) else np.zeros(0, bool)
    return hashes[at][kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of `a`."""
    places: dict[int, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


@dataclass
class Passages:
    """A block of benchmark passages, small enough for every worker."""

    ids: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray  # sorted hashes of all their words
    weights: np.ndarray | None = None  # idf per term, and last that of any other word
    pieces: list[tuple[int, int, int]] = field(default_factory=list)  # passage number, first word, end
    basis: np.ndarray | None = None  # latent vector of each term times its weight; zeros for any other word
    latent: np.ndarray | None = None  # latent vector of each piece over its squared length

    def places(self, words: np.ndarray) -> np.ndarray:
        """Term numbers of words; len(terms) for any other word."""
        at = np.searchsorted(self.terms, words)
        return np.where(self.terms[np.minimum(at, len(self.terms) - 1)] == words, at, len(self.terms))


def _frequencies(passages: Passages):
    """Rows (term, n): in how many texts each term occurs, and the number of texts as term -1."""

    def run(batches):
        found, total, size = np.zeros(len(passages.terms) + 1, np.int64), 0, len(passages.terms) + 1
        for batch in batches:
            for at, n in text_slices(batch.column(0)):
                words, ends = bare_words(batch.column(0).slice(at, n))
                term, owner = passages.places(words), np.repeat(np.arange(n), np.diff(ends))
                known = term < size - 1
                found += np.bincount(np.unique(owner[known] * size + term[known]) % size, minlength=size)
                total += n
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], total))],
                                         names=["term", "n"])
    return run


def _pieces(passages: Passages) -> list[tuple[int, int, int]]:
    """(passage number, first word, end) of pieces of about equal length, together the whole of each passage."""
    found = []
    for i, words in enumerate(passages.words):
        ends = np.linspace(0, len(words), -(-len(words) // PIECE) + 1).astype(int).tolist()
        found += [(i, a, b) for a, b in zip(ends, ends[1:])]
    return found


def _vectors(passages: Passages, lot: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, term, value) of the pieces' TF-IDF vectors of length 1, by piece."""
    size = len(passages.terms) + 1
    terms = [passages.places(passages.words[i][a:b]) for i, a, b in passages.pieces[lot.start:lot.stop]]
    cells, times = np.unique(np.repeat(np.arange(len(lot)), [len(t) for t in terms]) * size + np.concatenate(terms), return_counts=True)
    piece, term = np.divmod(cells, size)
    values = times * passages.weights[term]
    return piece, term, values / np.sqrt(np.bincount(piece, values ** 2))[piece]


def _product(spark: SparkSession, passages: Passages, matrix: np.ndarray, by_term: bool = False) -> np.ndarray:
    """The matrix of piece vectors times `matrix`, or with `by_term` its transpose times it; each task takes a lot of pieces."""
    lots = [range(i, min(i + LOT, len(passages.pieces))) for i in range(0, len(passages.pieces), LOT)]

    def run(batches):
        for lot in (lots[x] for batch in batches for x in batch.column(0).to_pylist()):
            piece, term, values = _vectors(passages, lot)
            rows, other = (term, piece + lot.start) if by_term else (piece + lot.start, term)
            order = np.argsort(rows, kind="stable")
            found, first = np.unique(rows[order], return_index=True)
            sums = np.add.reduceat(values[order, None] * matrix[other[order]], first, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.int64).tobytes()], pa.binary()),
                                              pa.array([sums.astype(np.float32).tobytes()], pa.binary())], names=["rows", "sums"])

    total = np.zeros((len(passages.terms) if by_term else len(passages.pieces), matrix.shape[1]), np.float32)
    for r in spark.range(0, len(lots), 1, len(lots)).mapInArrow(run, "rows binary, sums binary").toLocalIterator():
        total[np.frombuffer(r.rows, np.int64)] += np.frombuffer(r.sums, np.float32).reshape(-1, matrix.shape[1])
    return total


def _fit(spark: SparkSession, passages: Passages, rank: int) -> None:
    """Set the latent space: a randomised SVD with one power iteration.

    Its matrices have a row per piece or term of the block and a column per
    direction, a size that the block bounds.
    """
    wide = min(rank + OVERSAMPLE, len(passages.pieces))
    sketch = np.random.default_rng(0).standard_normal((len(passages.terms), wide), dtype=np.float32)
    for _ in range(2):
        range_of = np.linalg.qr(_product(spark, passages, sketch))[0]
        sketch = _product(spark, passages, range_of, by_term=True)
    basis = np.linalg.svd(sketch, full_matrices=False)[0][:, :rank]
    latent = _product(spark, passages, basis)
    passages.latent = latent / np.maximum((latent ** 2).sum(axis=1, keepdims=True), 1e-6)
    passages.basis = np.concatenate([basis * passages.weights[:-1, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)


def _near_windows(passages: Passages, term: np.ndarray, starts: np.ndarray, stops: np.ndarray, least: np.ndarray):
    """(window, passage number) where a window's product with a piece reaches `least` of the piece's own."""
    longest = np.sqrt((passages.latent ** 2).sum(axis=1).max())
    owners = np.array([i for i, _, _ in passages.pieces])

    def latent_sums(firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        cells = firsts[:, None] + np.arange(STRIDE)
        use = np.where(cells < ends[:, None], term[np.minimum(cells, len(term) - 1)], len(passages.terms))
        return passages.basis[use].sum(axis=1)

    for at in range(0, len(starts), 1024):
        lot = slice(at, at + 1024)
        first, end = starts[lot], stops[lot]
        half = latent_sums(first, end)
        # A window's second half is the first half of the next one, except at the end of a text or lot.
        last = np.flatnonzero(np.append(first[1:] != first[:-1] + STRIDE, True) | (end < first + WINDOW))
        windows = half + np.concatenate([half[1:], half[:1]])
        windows[last] = half[last] + latent_sums(first[last] + STRIDE, end[last])
        # No product is larger than that of the two lengths.
        close = np.flatnonzero(np.sqrt((windows ** 2).sum(axis=1)) * longest >= least[lot])
        w, p = np.nonzero(windows[close] @ passages.latent.T >= least[lot][close, None])
        yield from zip((close[w] + at).tolist(), owners[p].tolist())


def _search(passages: Passages, cosine: float, exact: float, loose: float):
    """Rows (doc_id, item_id, similarity, first_word) for the passages found in each text."""

    def run(batches):
        for batch in batches:
            for at, n in text_slices(batch.column(1)):
                part = batch.slice(at, n)
                words, ends = bare_words(part.column(1))
                if not len(words):
                    continue
                term = passages.places(words)
                square = passages.weights[term] ** 2
                counts = np.diff(ends)
                per = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
                owner = np.repeat(np.arange(n), per)
                starts = ends[owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per))
                stops = np.minimum(starts + WINDOW, ends[owner + 1])
                whole = np.concatenate([[0], np.cumsum(square)])
                least = cosine * np.sqrt(np.maximum(whole[stops] - whole[starts], 1e-12))
                near = set(_near_windows(passages, term, starts, stops, least))
                found: dict[tuple[int, int], tuple[float, int]] = {}
                for w, i in near:
                    doc, start, passage = int(owner[w]), int(starts[w]), passages.words[i].tolist()
                    reach = max(AROUND, len(passage))
                    region = words[max(ends[doc], start - reach):min(ends[doc + 1], start + WINDOW + reach)].tolist()
                    if sum(map(set(region).__contains__, passage)) < loose * len(passage):
                        continue  # too few of its words occur here, in whatever order
                    share = common_length(passage, region) / len(passage)
                    answer = passages.answers[i].tolist()
                    if share >= exact or share >= loose and common_length(answer, region) >= exact * len(answer):
                        key = doc, i
                        found[key] = max(found.get(key, (0.0, 0)), (share, int(ends[doc]) - start))
                keys = list(found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([d for d, _ in keys], pa.int64())),
                     pa.array([int(passages.ids[i]) for _, i in keys], pa.int64()),
                     pa.array([found[k][0] for k in keys], pa.float64()), pa.array([-found[k][1] for k in keys], pa.int64())],
                    names=["key", "item_id", "similarity", "first_word"])
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", cosine: float = 0.3, exact: float = 0.8,
                  loose: float = 0.6, rank: int = 256, block: int = 4096) -> DataFrame:
    """(key, item_id, similarity, first_word) for each benchmark passage that a document contains.

    A passage counts as found where at least `exact` of its words occur in
    order near one place, or `loose` of them and `exact` of its answer's.  The
    answer is the column of that name, otherwise the passage's last quarter.
    Passages go in blocks of about `block` pieces, each a pass over the
    documents, with a latent space of `rank` directions.  Null and empty texts contain
    nothing; passages without words are never found.
    """
    spark = docs.sparkSession
    ship_package(spark)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"),
                             answer.alias("answer")).where("item_id is not null and text is not null")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text"))
    pieces = items.agg(F.sum(F.ceil(F.size(F.split("text", r"\s+")) / PIECE))).first()[0] or 0
    blocks, found = max(1, -(-pieces // block)), None
    for b in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        rows = mine.orderBy("item_id", "text").collect()
        words, ends = bare_words(pa.array([r.text for r in rows], pa.string()))
        said, stops = bare_words(pa.array([r.answer for r in rows], pa.string()))
        lists = [words[x:y] for x, y in zip(ends, ends[1:])]
        full = [i for i, w in enumerate(lists) if len(w)]
        if not full:
            continue
        answers = [said[stops[i]:stops[i + 1]] for i in full]
        lists = [lists[i] for i in full]
        passages = Passages(np.array([rows[i].item_id for i in full]), lists,
                            [a if len(a) else w[-max(1, len(w) // 4):] for a, w in zip(answers, lists)], np.unique(words))
        counts = {r.term: r.n for r in texts.select("text").mapInArrow(_frequencies(passages), "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        total = counts.pop(-1, 0)
        seen = np.zeros(len(passages.terms) + 1)
        seen[list(counts)] = list(counts.values())
        passages.weights = np.log((total + 1) / (seen + 1)) + 0.1

        passages.pieces = _pieces(passages)
        _fit(spark, passages, rank)
        hits = texts.mapInArrow(_search(passages, cosine, exact, loose),
                                "key long, item_id long, similarity double, first_word long")
        found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], "key long, item_id long, similarity double, first_word long")
    return found.withColumnRenamed("key", key)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark passages, whole or paraphrased."""
    return find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
