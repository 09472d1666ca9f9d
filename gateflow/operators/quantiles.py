"""Exact and approximate medians that never gather a column into one task.

The exact median ranks values with a global sort: Spark range-partitions the
sorted rows from a sample, so a partition holds a balanced slice even when
one value is very common (ties are split by extra order columns).  The input
is checkpointed once (so the sort's sampling pass does not evaluate it a
second time), the sorted rows are checkpointed too, and each row's global
rank is its partition's offset plus its position inside the partition, read
from `monotonically_increasing_id` (partition id in the high bits, position
in the low 33 bits).  The offsets table has one row per partition, a bound
that does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateflow.session import work_dir

_POSITION_BITS = 33


def ranked(ordered: DataFrame, col: str) -> DataFrame:
    """Rows of an already sorted, checkpointed frame with `_rank`, 0-based."""
    mono = F.monotonically_increasing_id()
    with_pos = ordered.select(col, mono.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
                              F.shiftright(mono, _POSITION_BITS).alias("_part"))
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (with_pos.join(F.broadcast(offsets), "_part")
                    .select(col, (F.col("_offset") + F.col("_pos")).alias("_rank")))


def exact_median(values: DataFrame, col: str, tie_cols: Sequence[str] = ()) -> DataFrame:
    """One row: n, mean and median of `col` (the mean of the two middle values when n is even)."""
    spark = values.sparkSession
    work_dir(spark)
    staged = values.select(col, *tie_cols).checkpoint(eager=True)
    n, mean = staged.agg(F.count(F.lit(1)), F.avg(F.col(col).cast("double"))).first()
    if not n:
        return spark.createDataFrame([(0, None, None)], "n bigint, mean double, median double")
    ordered = staged.orderBy(F.col(col), *[F.col(c) for c in tie_cols]).checkpoint(eager=True)
    lo, hi = (n - 1) // 2, n // 2
    middle = ranked(ordered, col).where(F.col("_rank").isin(lo, hi))
    return middle.agg(F.lit(n).cast("bigint").alias("n"), F.lit(mean).cast("double").alias("mean"),
                      F.avg(F.col(col).cast("double")).alias("median"))
