"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) over what the stage before
it kept.  All but the last return the columns of `documents`; `run` writes and
rereads every result, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.cluster import save
from gateflow.llm.decontamination import find_passages
from gateflow.llm.line_dedup import drop_repeated_lines
from gateflow.llm.ngram_join import ngram_components
from gateflow.llm.packing import pack_documents
from gateflow.llm.quality import held_out, score_quality
from gateflow.plans.warehouse import table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scores = score_quality(docs, table(spark, sf_dir, "labels"), ~held_out())
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti")


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with no text left go."""
    kept = drop_repeated_lines(docs).where(F.trim("text") != "")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles."""
    copies = ngram_components(docs, words=5, percent=80).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = find_passages(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_similar_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), "stage")
    return docs
