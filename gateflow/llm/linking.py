"""Groups of similar sets: from shared signatures to verified connected components.

An item is a set of hashes under a 64-bit id; items that may be similar share
at least one signature.  Everything here keeps work near-linear in hot
signatures without dropping a pair:

1. every item is compared with the most central one under each of its
   signatures, the one that shares signatures with most others; verified links
   merge items into components.  Variants of one original thus meet it here;
2. in signatures that still hold several components, the items are compared
   with more central ones of other components;
3. only signatures that are mixed even then are looked at in all pairs across
   components.  A bit sketch of each set rules out most of them inside the
   join: each differing bit stands for an element that only one of the sets
   has, so no true link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, tidy
from gateflow.llm.components import connected_components
from gateflow.llm.words import text_slices

SKETCH = [f"s{i}" for i in range(16)]
ABOUT_SCHEMA = "size long, " + ", ".join(f"{s} long" for s in SKETCH)
# How many central items of a signature the others are compared with, round by round.
CENTRES = (1, 16)
LISTED = 32  # signatures of an item that are kept beside it
SetsOf = Callable[[pa.Array], list[np.ndarray]]
TextsOf = Callable[[DataFrame], DataFrame]


def describe(sets: list[np.ndarray]) -> list[pa.Array]:
    """The columns of ABOUT_SCHEMA for sets of distinct uint64 hashes."""
    bits = 64 * len(SKETCH)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cells = (np.concatenate(sets) >> np.uint64(33)).astype(np.int64) % bits if sets else np.zeros(0, np.int64)
    odd = np.bincount(owner * bits + cells, minlength=len(sets) * bits).astype(np.uint8) & 1
    words = np.packbits(odd.reshape(len(sets), bits), axis=1).view(np.int64)
    return [pa.array([len(s) for s in sets], pa.int64()),
            *(pa.array(np.ascontiguousarray(words[:, i])) for i in range(len(SKETCH)))]


def described(texts: DataFrame, sets_of: SetsOf) -> DataFrame:
    """id and ABOUT_SCHEMA for texts (id, text)."""

    def run(batches):
        for batch in batches:
            for at, n in text_slices(batch.column(1), 100_000):
                part = batch.slice(at, n)
                yield pa.RecordBatch.from_arrays([part.column(0), *describe(sets_of(part.column(1)))],
                                                 names=["id", "size", *SKETCH])

    return texts.mapInArrow(run, f"id long, {ABOUT_SCHEMA}")


def _possible(a: str, b: str, threshold: float) -> Column:
    """Whether two sets can reach the threshold, from sizes and sketches alone."""
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    differing = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    allowed = (small + large) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-6)
    return (small >= large * F.lit(threshold) - F.lit(1e-6)) & (differing <= allowed)


def _verified(pairs: DataFrame, texts: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' sets have a Jaccard similarity of at least percent / 100."""

    def compare(batches):
        for batch in batches:
            for at, n in text_slices(batch.column(2), 300_000):
                part, kept = batch.slice(at, n), []
                for p, q in zip(sets_of(part.column(2)), sets_of(part.column(3))):
                    both = np.concatenate([p, q])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    kept.append(100 * shared >= percent * (len(p) + len(q) - shared))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    found = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return save(found.mapInArrow(compare, "a long, b long"), "links")


def _of_several(members: DataFrame, what: str) -> DataFrame:
    """The rows of `members` whose signature holds several values of `what`.

    A join brings the answer back to the rows, so that a signature with very
    many of them needn't stay in one task.
    """
    several = (members.groupBy("sig").agg(F.min(what).alias("low"), F.max(what).alias("high"))
               .where("low < high").select("sig"))
    return members.join(several, "sig")


def shared_signatures(entries: DataFrame) -> DataFrame:
    """The distinct rows of `entries` (sig, id) whose signature several ids have."""
    return _of_several(entries.select("sig", "id"), "id").distinct()


def _with_centres(members: DataFrame, centres: int) -> DataFrame:
    """Pairs (a, b), a < b, of every item and the most central ones of other components under each of its signatures."""
    holders = members.groupBy("sig").agg(F.count(F.lit(1)).alias("holders"))
    known = members.join(holders, "sig").groupBy("id").agg(F.sum("holders").alias("known"))
    order = Window.partitionBy("sig").orderBy(F.desc("known"), F.desc("id"))
    chosen = (members.join(known, "id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= centres)
              .select("sig", F.col("id").alias("centre"), F.col("component").alias("around")))
    return (members.join(chosen, "sig").where("component != around")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


@tidy
def similar_groups(shared: DataFrame, texts_of: TextsOf, sets_of: SetsOf, percent: int,
                   about: DataFrame | None = None) -> DataFrame:
    """(id, component) for every item linked to another one.

    `shared` comes from `shared_signatures`, saved.  `texts_of` turns a table
    of ids into (id, text) and `sets_of` a batch of texts into sets; two items
    link when 100 * shared >= percent * union.  With `about` (id and
    ABOUT_SCHEMA, once per item) texts are read only for items with a possible
    partner, otherwise once for all items under a shared signature.
    """
    threshold = percent / 100
    texts = None
    if about is None:
        texts = save(texts_of(shared.select("id").distinct()), "texts")
        about = save(described(texts, sets_of), "about")

    def verified(pairs: DataFrame) -> DataFrame:
        read = texts
        if read is None:
            ids = save(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "ids")
            read = save(texts_of(ids), "texts")
        return _verified(pairs, read, sets_of, percent)

    def possible(pairs: DataFrame) -> DataFrame:
        return (pairs.join(about.alias("x"), F.col("a") == F.col("x.id")).join(about.alias("y"), F.col("b") == F.col("y.id"))
                .where(_possible("x", "y", threshold)).select("a", "b"))

    members, seen, links = shared.select("sig", "id", F.col("id").alias("component")), None, None
    for centres in CENTRES:
        pairs = possible(_with_centres(members, centres))
        pairs = save(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "pairs")
        found = verified(pairs)
        seen, links = (pairs, found) if seen is None else (seen.union(pairs), links.union(found))
        groups = connected_components(links)
        labelled = (shared.select("sig", "id").join(groups, "id", "left")
                    .withColumn("component", F.coalesce("component", "id")))
        members = save(_of_several(labelled, "component"), "mixed")

    # Two items with many signatures in common come out of the join once, under the first of them.
    sigs = members.groupBy("id").agg(F.collect_set("sig").alias("sigs"))
    short = sigs.select("id", F.when(F.size("sigs") <= LISTED, F.col("sigs")).alias("sigs"))
    mixed = save(members.join(about, "id").join(short, "id"), "sketches")
    x, y = mixed.alias("x"), mixed.alias("y")
    once = F.coalesce(F.array_min(F.array_intersect("x.sigs", "y.sigs")) == F.col("x.sig"), F.lit(True))
    across = (x.join(y, (F.col("x.sig") == F.col("y.sig")) & (F.col("x.id") < F.col("y.id"))
                     & (F.col("x.component") != F.col("y.component")) & _possible("x", "y", threshold) & once)
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
              .join(seen, ["a", "b"], "left_anti"))
    return connected_components(links.union(verified(save(across, "pairs"))))
