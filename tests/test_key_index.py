"""The key index follows the event table and reads only near a batch's keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from gateflow.schema import EVENT_COLUMNS, EVENT_KEY, EVENT_SCHEMA
from gateflow.sources.events import write_events
from gateflow.sources.key_index import BLOCK, FOLDERS, indexed_keys_near, refresh_key_index


def events(spark, ids, gate="g_in"):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, "AB", "car", "white", at, gate, "1", "d") for i in ids], EVENT_SCHEMA)


def test_reads_stay_small_as_the_table_grows(spark, scratch):
    table, read = f"{scratch}/events", []
    batch = events(spark, ["3", "4"])
    for start in (0, 20, 60):
        ids = [str(k * BLOCK + 9) for k in range(start, 2 * start + 20)]
        write_events(events(spark, ids), table)
        index = refresh_key_index(spark, table, f"{table}_keys")
        read.append(indexed_keys_near(batch, index).count())
    assert read == [1, 1, 1]
    assert spark.read.parquet(f"{index}/keys").select(*EVENT_KEY).distinct().count() == 140


def test_many_gates_share_a_fixed_number_of_folders(spark, scratch):
    table = f"{scratch}/events"
    ids = spark.range(3000).select(F.concat(F.lit("g"), F.col("id").cast("string"), F.lit("_in")).alias("gate"))
    rows = events(spark, ["5"]).drop("gate").crossJoin(ids).select(*EVENT_COLUMNS)
    write_events(rows, table)
    index = refresh_key_index(spark, table, f"{table}_keys")
    stored = spark.read.parquet(f"{index}/keys")
    assert stored.count() == 3000
    assert stored.select("folder").distinct().count() <= FOLDERS and len(stored.inputFiles()) <= 2 * FOLDERS
    assert indexed_keys_near(rows, index).count() == 3000
