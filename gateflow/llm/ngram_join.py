"""Set-similarity join of documents on word n-grams, by token-combination prefixes.

A document's tokens are the hashes of its n-word shingles, in one global
order.  Two similar sets must share several tokens near the front of that
order, so only an extended prefix of each set is indexed:

* a token that few sets have in their prefix is indexed by itself;
* frequent tokens (shared passages, boilerplate) are indexed in pairs.  They
  fall into hash classes, one fewer than the tokens that similar sets are
  bound to share there, so two of those land in one class and the pair
  matches; documents that share only one passage meet in few pairs.

Candidates are verified on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.cluster import save, ship_package, tidy
from gateflow.llm.linking import ABOUT_SCHEMA, SKETCH, describe, shared_signatures, similar_groups
from gateflow.llm.words import mix, shingle_sets, text_slices
from gateflow.plans.warehouse import table

# Holders above which a token counts as frequent.
FREQUENT = 8


def size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """(size band, hash classes) under which a set meets every set it can be similar to.

    Bands are powers of two; a set also enters the band of its largest possible partner.
    """
    found = {}
    for n in (size, 100 * size // percent):
        band = int(n).bit_length()
        found[band] = max(1, (100 - percent) * (1 << band) // 200)
    return sorted(found.items())


def prefix_length(size: int, percent: int) -> int:
    """Tokens to index: those that may be missing in a partner, and one more than the hash classes."""
    missing = size - -(-percent * size // 100)
    return missing + 1 + max(classes for _, classes in size_classes(size, percent))


def _prefixes(words: int, percent: int):
    def run(batches):
        for batch in batches:
            for at, n in text_slices(batch.column(1)):
                part = batch.slice(at, n)
                sets = shingle_sets(part.column(1), words)
                ids = [int(mix(np.array([np.bitwise_xor.reduce(mix(s)) ^ np.uint64(len(s))]))[0].astype(np.int64))
                       if len(s) else None for s in sets]
                tokens = [s[:prefix_length(len(s), percent)].astype(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(ids, pa.int64()), *describe(sets),
                     pa.array(tokens, pa.list_(pa.int64()))], names=["doc_id", "row", "id", "size", *SKETCH, "tokens"])
    return run


@tidy
def ngram_components(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Documents link when the Jaccard similarity of their shingle sets is at
    least percent / 100 (over 50).  A text of fewer than `words` words has one
    shingle, its whole word sequence.  component_id is the smallest doc_id
    reachable by links; a document without words, or with null text, stands
    alone.  Rows that repeat a doc_id are judged each by its own text; rows
    with a null doc_id get a null component unless another document is linked.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row"))
    marked = save(texts.mapInArrow(_prefixes(words, percent),
                                   f"doc_id long, row long, id long, {ABOUT_SCHEMA}, tokens array<long>"), "prefixes")

    sets = marked.where("id is not null").select("id", "size", "tokens").dropDuplicates(["id"])
    w = Window.partitionBy("sig")
    indexed = save(sets.select("id", "size", F.explode("tokens").alias("sig"))
                   .withColumn("holders", F.count(F.lit(1)).over(w)).where("holders > 1"), "tokens")
    classes = F.explode(F.array_distinct(F.array(
        *(F.length(F.bin(n)) for n in (F.col("size"), F.floor(100 * F.col("size") / percent))))))
    pairs = (indexed.where(F.col("holders") > FREQUENT).select("id", "sig", classes.alias("band"))
             .withColumn("class", F.pmod(F.xxhash64("sig"), F.greatest(
                 F.lit(1), F.floor((100 - percent) * F.pow(F.lit(2), "band") / 200))))
             .groupBy("id", "band", "class").agg(F.collect_list("sig").alias("all")).where(F.size("all") > 1)
             .select("id", "band", "all", F.explode("all").alias("one"))
             .select("id", "band", "one", F.explode(F.filter("all", lambda t: t > F.col("one"))).alias("other"))
             .select(F.xxhash64("band", "one", "other").alias("sig"), "id"))
    entries = indexed.where(F.col("holders") <= FREQUENT).select("sig", "id").union(pairs)

    def texts_of(ids: DataFrame) -> DataFrame:
        chosen = ids.join(marked, "id").groupBy("id").agg(F.min("row").alias("row"))
        return texts.join(chosen, "row").select("id", "text")

    about = save(marked.where("id is not null").groupBy("id").agg(*(F.max(c).alias(c) for c in ["size", *SKETCH])),
                 "about")
    groups = similar_groups(save(shared_signatures(entries), "signatures"), texts_of,
                            lambda batch: shingle_sets(batch, words), percent, about)
    labelled = (marked.select("doc_id", "id", "size").join(groups, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    first = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return ngram_components(table(spark, root, "documents"))
