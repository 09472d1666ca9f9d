"""An index of the event table's keys, so that a small batch needn't scan the table for them.

Track ids count up at each gate, so a batch's ids lie close together.  The
index deals the blocks of ids of all gates out to a fixed number of folders.  A
batch reads only the folders that its own keys fall into, and of them only the
keys in its own blocks.  The number of folders and files doesn't grow with the
number of gates, so a batch from all gates lists no more of them than a small one.

The event table stays the only record of what is stored: before each use the
index takes in the keys of event files that it hasn't read yet, whichever job
wrote them.  A run that stops halfway leaves at most keys that are taken in
again.  Where event files have gone, as after a compaction, a new index is
built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.schema import EVENT_KEY
from gateflow.sources.events import read_events, table_exists

BLOCK = 16_384  # ids of a gate that lie together
FOLDERS = 256


def _block() -> Column:
    """The block of a key; ids that aren't whole numbers share their gate's first one."""
    number = F.floor(F.coalesce(F.col("insertion_id").try_cast("bigint"), F.lit(0)) / BLOCK)
    return F.xxhash64("gate", number)


def _folder() -> Column:
    return F.pmod(F.col("block"), F.lit(FOLDERS)).cast("int")


def _names(files: list[str]) -> set[str]:
    return {f.rsplit("/", 1)[-1] for f in files}


def refresh_key_index(spark: SparkSession, table_path: str, index_path: str) -> str | None:
    """Take in the keys of new event files; returns the folder of the index, None without a table.

    The names of all event files pass through the driver, as in any read of
    the table; only new files are opened.
    """
    if not table_exists(spark, table_path):
        return None
    files = spark.read.parquet(table_path).inputFiles()
    index_path, version = f"{index_path}/folders={FOLDERS}", 1
    while table_exists(spark, f"{index_path}/{version + 1}/files"):
        version += 1
    current, known = f"{index_path}/{version}", set()
    if table_exists(spark, f"{current}/files"):
        known = {r.name for r in spark.read.parquet(f"{current}/files").collect()}
        if known - _names(files):
            current, known = f"{index_path}/{version + 1}", set()
    new = [f for f in files if f.rsplit("/", 1)[-1] not in known]
    if new:
        keys = spark.read.parquet(*new) if known else read_events(spark, table_path)
        # the table holds each event once; a key kept twice would do no harm
        (keys.select(*EVENT_KEY).withColumn("block", _block()).withColumn("folder", _folder())
         .hint("rebalance", "folder").write.mode("append").partitionBy("folder").parquet(f"{current}/keys"))
        spark.createDataFrame([(n,) for n in sorted(_names(new))], "name string").write.mode("append").parquet(f"{current}/files")
    return current


def indexed_keys_near(batch: DataFrame, index: str | None) -> DataFrame | None:
    """The stored keys in the blocks that the batch's keys fall into; None where their folders hold none."""
    if index is None:
        return None
    spark = batch.sparkSession
    blocks = batch.select(_block().alias("block")).distinct()
    folders = [r.folder for r in blocks.select(_folder().alias("folder")).distinct().collect()]
    paths = [p for p in (f"{index}/keys/folder={f}" for f in folders) if table_exists(spark, p)]
    if not paths:
        return None
    stored = spark.read.schema("gate string, insertion_id string, block bigint").parquet(*paths)
    return stored.join(blocks, "block", "left_semi").select(*EVENT_KEY)
