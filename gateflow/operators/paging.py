"""Ordering, top-n and paging.

Pages are read with `orderBy(...).offset(...).limit(...)`, which Spark plans
as a bounded top-k (`TakeOrderedAndProject`): each task keeps at most
offset + limit rows, so a page of a huge table never sorts the table.  The
total is a separate count aggregate joined on as one broadcast row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(time_col: str = "timestamp", ties: Sequence[str] = ("gate", "insertion_id")) -> list[Column]:
    """Newest first, NULL instants last, then the tie columns ascending."""
    return [F.col(time_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]


def distinct_page(df: DataFrame, order: Sequence[Column], first: int, last: int,
                  key: Sequence[str] = ("gate", "insertion_id"), rank_col: str = "rank") -> DataFrame:
    """Positions first..last (1-based) of an order over rows that may hold copies.

    The order must end with the key, so distinct rows never tie and copies of
    one row tie on everything.  `dense_rank() <= last` then counts each row
    once, and Spark plans it as a WindowGroupLimit that keeps at most `last`
    ranks per task before the single-partition exchange: no full sort and no
    de-duplication shuffle of the table.
    """
    ranked = df.withColumn(rank_col, F.dense_rank().over(Window.orderBy(*order)))
    return (ranked.where((F.col(rank_col) >= first) & (F.col(rank_col) <= last))
                  .dropDuplicates(list(key))
                  .withColumn(rank_col, F.col(rank_col).cast("int")))


def distinct_count(df: DataFrame, key: Sequence[str] = ("gate", "insertion_id")) -> Column:
    """The number of distinct keys, as a scalar-subquery column."""
    return df.select(*key).distinct().agg(F.count(F.lit(1))).scalar()


def paginate_distinct(df: DataFrame, order: Sequence[Column], page: int = 1, page_size: int = 10,
                      with_totals: bool = True, key: Sequence[str] = ("gate", "insertion_id")) -> DataFrame:
    """paginate() for rows that may hold stored copies; each row counts once."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    rows = distinct_page(df, order, (page - 1) * page_size + 1, page * page_size, key, "_pos")
    rows = rows.orderBy("_pos").drop("_pos")
    if not with_totals:
        return rows
    total = distinct_count(df, key)
    return (rows.withColumn("total_records", total)
                .withColumn("total_pages",
                            F.ceil(F.col("total_records") / F.lit(page_size)).cast("bigint")))


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1, page_size: int = 10,
             with_totals: bool = True) -> DataFrame:
    """Rows (page-1)*page_size+1 .. page*page_size of an order, with totals.

    total_records counts all rows; total_pages rounds up.  A page past the end
    is empty.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    rows = df.orderBy(*order).offset((page - 1) * page_size).limit(page_size)
    if not with_totals:
        return rows
    total = df.agg(F.count(F.lit(1))).scalar()
    return (rows.withColumn("total_records", total)
                .withColumn("total_pages",
                            F.ceil(F.col("total_records") / F.lit(page_size)).cast("bigint")))


def with_row_numbers(df: DataFrame, col: str = "row_no") -> DataFrame:
    """Number rows 1.. in their current partition order without one-task windows.

    For a deterministic input (a file scan or a checkpoint), each row's number
    is its partition's offset plus its position there, read from
    `monotonically_increasing_id` (partition in the high bits, position in
    the low 33).  The offsets table has one row per partition.
    """
    mono = F.monotonically_increasing_id()
    tagged = df.select("*", F.shiftright(mono, 33).alias("_part"),
                       mono.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
                  .drop("_part", "_pos", "_offset"))


def with_file_row_numbers(scan: DataFrame, col: str = "row_no") -> DataFrame:
    """Number the rows of a file scan 1.. in file order: by path, then position.

    For output written as ordered part files (`part-00000`, `part-00001`, ...)
    this is the written order, however Spark packs or splits the files when
    reading them back.  Inside one split, rows keep their order and
    `monotonically_increasing_id` counts up; a small table of split sizes
    (one row per split) gives each split's offset.
    """
    tagged = scan.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_mono"))
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_size"),
                                                   F.min("_mono").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), ["_file", "_block"])
                  .withColumn(col, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
                  .drop("_file", "_block", "_mono", "_first", "_offset"))
