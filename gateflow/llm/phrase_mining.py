"""Collocations by dynamic itemset counting over word phrases.

The corpus is cut into shards that are visited in turns.  All lengths are
counted side by side: a longer phrase becomes active once both phrases it
overlaps, without its last and without its first word, have reached the
threshold.  From then on each visit counts it, until it has seen every shard
once.  Phrases that reach it within a few texts start the longer ones with the
next visit, those that need the sum over all shards do after a full turn.

Which phrases are active is known to the tasks from bit tables of a fixed size,
sent compressed.
A bit that is set by another phrase only makes a rare phrase be counted too;
counts are exact in any case.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, ship_package
from gateflow.llm.words import mix, text_slices
from gateflow.plans.warehouse import table
from gateflow.session import fresh_dir

BITS = 25  # each bit table has 2 ** BITS bits, 4 MB
_BUCKET = 1 << 15  # bits in a row of Spark's bitmap functions

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def piece_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words in lower case, the piece each one stands in, offsets per text).

    Pieces end at punctuation, line breaks and the ends of texts.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    letters = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    new_text = np.bincount(ends, minlength=len(letters) + 1)[:len(letters)].astype(np.int32)
    inside = ~_GAPS[letters]
    first = inside & (new_text > 0)
    first[1:] |= inside[1:] & ~inside[:-1]
    at = np.flatnonzero(first)
    piece = np.cumsum(_BREAKS[letters] + new_text, dtype=np.int32)[at]
    kept = _LOWER[letters[inside]]
    cuts = np.append((np.cumsum(inside, dtype=np.int32) - 1)[at], len(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.utf8(), len(at), [None, pa.py_buffer(cuts), pa.py_buffer(kept)])
    return words, piece, np.searchsorted(at, ends)


def _opened(tables: list[bytes] | None) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(t), np.uint8) for t in tables or []]


def _has(tables: list[np.ndarray], length: int, codes: np.ndarray) -> np.ndarray:
    """Whether the bit of each phrase of a length is set; without tables none is."""
    if not tables:
        return np.zeros(len(codes), bool)
    bits = tables[length - 1]
    at = codes & (8 * len(bits) - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _longer(head, last):
    """Code of a phrase from that of its words but the last and that of the last; `_frequent_phrases` repeats it in SQL."""
    return (head << 1) ^ last


def _added_up(heads: np.ndarray, lasts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Every distinct phrase once, as rows of heads, last words and sums of counts."""
    at, distinct = pd.factorize(_longer(heads, lasts))
    some = np.zeros(len(distinct), np.int64)
    some[at] = np.arange(len(at))
    return np.stack([heads[some], lasts[some], np.bincount(at, n, len(distinct)).astype(np.int64)])


FOUND = "length int, bucket int, phrases binary, lang string, word string, code long, n long"


def _count(longest: int, buckets: int, threshold: int, active: list[bytes], before: list[bytes] | None):
    """Counts of phrases that are active now and weren't before; on a first visit also of single words.

    Words are rows of their own, and so are the codes of phrases that reach
    the threshold at once.  All phrases, most of which are rare, go by hash
    into buckets, each an array of heads, last words and counts.
    """

    def run(batches):
        new_tables, old_tables = _opened(active), _opened(before)
        for batch in batches:
            for start, size in text_slices(batch.column(1), 8_000_000):
                part = batch.slice(start, size)
                words, piece, ends = piece_words(part.column(1))
                if not len(words):
                    continue
                coded = words.dictionary_encode()
                spoken = mix(pd.util.hash_array(part.column(0).to_numpy(zero_copy_only=False), categorize=False))
                codes = (pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
                         [coded.indices.to_numpy()] ^ np.repeat(spoken, np.diff(ends))).view(np.int64)
                if before is None:
                    _, at, n = np.unique(codes, return_index=True, return_counts=True)
                    owner, none = np.searchsorted(ends, at, "right") - 1, pa.nulls(len(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.ones(len(at), np.int32)), none.cast(pa.int32()), none.cast(pa.binary()),
                         part.column(0).take(pa.array(owner)), words.take(pa.array(at)), pa.array(codes[at]), pa.array(n)],
                        names=["length", "bucket", "phrases", "lang", "word", "code", "n"])
                head, now, then = codes, _has(new_tables, 1, codes), _has(old_tables, 1, codes)
                for length in range(2, longest + 1):
                    last = len(codes) - length + 1
                    if last < 1:
                        break
                    whole = piece[:last] == piece[length - 1:]
                    now, then = now[:last] & now[1:last + 1] & whole, then[:last] & then[1:last + 1] & whole
                    at = np.flatnonzero(now & ~then)
                    head, last_word = head[:last], codes[length - 1:]
                    if len(at):
                        yield _bucketed(length, _added_up(head[at], last_word[at], np.ones(len(at))), buckets, threshold)
                    head = _longer(head, last_word)
                    if length < longest:
                        now &= _has(new_tables, length, head)
                        then &= _has(old_tables, length, head)
    return run


def _bucketed(length: int, phrases: np.ndarray, buckets: int, threshold: int) -> pa.RecordBatch:
    codes = _longer(phrases[0], phrases[1])
    bucket = (mix(codes.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, cuts = np.unique(bucket[order], return_index=True)
    parts = [np.ascontiguousarray(r).tobytes() for r in np.split(phrases[:, order], cuts[1:], axis=1)]
    often = phrases[2] >= threshold
    early, n = codes[often], phrases[2][often]
    total, none = len(used) + len(early), pa.nulls(len(used) + len(early), pa.utf8())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(total, length, np.int32)), pa.array([*used.tolist(), *[None] * len(early)], pa.int32()),
         pa.array([*parts, *[None] * len(early)], pa.binary()), none, none,
         pa.array([*[None] * len(used), *early.tolist()], pa.int64()), pa.array([*[None] * len(used), *n.tolist()], pa.int64())],
        names=["length", "bucket", "phrases", "lang", "word", "code", "n"])


def _frequent_words(counts: DataFrame, threshold: int) -> DataFrame:
    """code, codes and n of the words in `counts` that occur there at least `threshold` times."""
    return (counts.where("length = 1").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)
            .select("code", F.array("code").alias("codes"), "n"))


def _frequent_phrases(counts: DataFrame, heads: DataFrame, threshold: int) -> DataFrame:
    """code, codes and n of the phrases of one length that occur at least `threshold` times; `heads` has the shorter ones."""

    def run(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.int64).reshape(3, -1) for b in rows.column("phrases").to_pylist()]
        found = _added_up(*np.concatenate(parts, axis=1))
        return pa.Table.from_arrays([pa.array(x) for x in found[:, found[2] >= threshold]], names=["head", "last", "n"])

    found = (counts.where("bucket is not null").select("bucket", "phrases").groupBy("bucket")
             .applyInArrow(run, "head long, last long, n long"))
    return found.join(heads.select(F.col("code").alias("head"), "codes"), "head").select(
        F.shiftleft("head", 1).bitwiseXOR(F.col("last")).alias("code"), F.concat("codes", F.array("last")).alias("codes"), "n")


def _marked(tables: list[bytes], frequent: DataFrame, longest: int) -> list[bytes]:
    """`tables`, one for each phrase length below the longest, with the bits of more phrases (length, code) set."""
    place = F.col("code").bitwiseAND(F.lit((1 << BITS) - 1)) + 1
    rows = (frequent.where(F.col("length") < longest).select("length", place.alias("place"))
            .groupBy("length", F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    found = [t.copy() for t in _opened(tables)] or [np.zeros((1 << BITS) // 8, np.uint8) for _ in range(1, longest)]
    for r in rows:
        at = (r.bucket - 1) * _BUCKET // 8
        found[r.length - 1][at:at + len(r.bits)] |= np.frombuffer(r.bits, np.uint8)
    return [zlib.compress(bits.tobytes(), 1) for bits in found]


def phrase_counts(docs: DataFrame, threshold: int = 10, longest: int = 3,
                  shards: int = 4) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What occurs at least `threshold` times: phrases (codes, n) and the words in them (code, lang, word).

    `codes` has the code of each word of the phrase, single words included.
    The third table has the number of all words, (lang, n).  Texts without a language count under `und`.  Every shuffle partition must
    be able to hold its share of the distinct phrases in memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = fresh_dir(spark, "shards")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    text = F.col("text").cast("string").alias("text")
    (docs.select(lang, text).where("text != ''").withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    cut = spark.read.schema("lang string, text string, shard int").parquet(path)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    active: list[bytes] = []
    seen: list[list[bytes] | None] = [None] * shards  # what was active when a shard was visited last
    counts, total, done = None, None, None
    for length in range(1, longest + 1):
        for shard in range(shards):
            if seen[shard] == active:
                continue  # it would count nothing new
            visit = _count(longest, buckets, threshold, active, seen[shard])
            found = save(cut.where(F.col("shard") == shard).select("lang", "text").mapInArrow(visit, FOUND), "phrases")
            counts, seen[shard] = found if counts is None else counts.union(found), active
            if length < longest:
                active = _marked(active, found.where(F.col("n") >= threshold), longest)
        # Every phrase of this length has now been counted in every shard.
        mine = counts.where(F.col("length") == length)
        total = save(_frequent_phrases(mine, total, threshold) if length > 1 else _frequent_words(mine, threshold), "frequent")
        if done is None:
            done, often = total, total.select("code")
        else:
            done = done.union(total)
        if length < longest:
            active = _marked(active, total.withColumn("length", F.lit(length)), longest)
    words = counts.where("length = 1")
    named = words.select("code", "lang", "word").join(often, "code", "left_semi").distinct()
    return done.select("codes", "n"), save(named, "words"), save(words.groupBy("lang").agg(F.sum("n").alias("n")), "sizes")


def collocations(docs: DataFrame, threshold: int = 10, longest: int = 3, top: int = 2000, covered: int = 50,
                 shards: int = 4) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language whose words attract each other.

    a counts the phrase, l and r its two parts at the cut where
    score = floor(1000000 * a * a / (l * r)) is lowest, n all words of the
    language.  Words are lower-cased in A-Z; phrases don't cross punctuation
    or line breaks.  A phrase is left out where a longer one holds it and has
    at least `covered` percent of its count.  Null and empty texts have no
    words, repeated rows count each time, a null language is `und`.  Words are
    told apart by 64-bit hashes.
    """
    frequent, words, sizes = phrase_counts(docs, threshold, longest, shards)
    frequent = frequent.withColumnRenamed("n", "a")
    phrases = frequent.where(F.size("codes") > 1)

    size = F.size("codes")
    cuts = phrases.select("codes", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("codes", "a", "k", F.slice("codes", F.lit(1), F.col("k")).alias("left"),
                       F.slice("codes", F.col("k") + 1, size - F.col("k")).alias("right"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    scored = (cuts.join(frequent.select(F.col("codes").alias("left"), F.col("a").alias("l")), "left")
              .join(frequent.select(F.col("codes").alias("right"), F.col("a").alias("r")), "right")
              .withColumns(exact).withColumn("score", F.expr("(a * a * 1000000) div (l * r)"))
              .groupBy("codes", F.col("a").cast("long").alias("a"))
              .agg(F.min(F.struct("score", "k", F.col("l").cast("long").alias("l"), F.col("r").cast("long").alias("r"))).alias("cut")))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("codes", i, n))))
    holders = (phrases.where(size > 2).select(F.explode(spans).alias("codes"), "a")
               .groupBy("codes").agg(F.max("a").alias("longer")))
    kept = (scored.join(holders, "codes", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))))

    named = (kept.select("codes", F.posexplode("codes").alias("at", "code"))
             .join(words, "code")
             .groupBy("codes", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("codes", "lang", F.array_join(F.col("words.word"), " ").alias("phrase")))
    rows = kept.join(named, "codes").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language of the documents."""
    return collocations(table(spark, root, "documents"))
