"""Per-group top-n over events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateflow.schema import EVENT_COLUMNS, EVENT_KEY


def latest_per_gate(ev: DataFrame, n: int = 5) -> DataFrame:
    """The last n events of each gate, newest first, ties by insertion_id.

    `dense_rank() <= n` plans as a WindowGroupLimit, which keeps at most n
    ranks per gate on the map side before the shuffle, so a busy gate costs
    no more than a quiet one once the first stage is done.  Stored copies of
    an event tie on every order column and so share a rank; they are dropped
    from the few surviving rows.
    """
    order = [F.col("timestamp").desc_nulls_last(), F.col("insertion_id").asc_nulls_last()]
    w = Window.partitionBy("gate").orderBy(*order)
    return (ev.withColumn("rank", F.dense_rank().over(w))
              .where(F.col("rank") <= n)
              .dropDuplicates(EVENT_KEY)
              .select(F.col("rank").cast("int").alias("rank"), *EVENT_COLUMNS))
