"""Live counters over the event stream: daily entries/exits and sliding windows.

Rows can be stored days after newer rows, and a row can be stored twice, so
a watermark would either drop late rows or keep state for ever.  Counts are
additive, so each micro-batch

1. keeps the batch's countable events that no earlier batch has seen (checked
   against the staged keys, read only for the days the batch touches), and
   stages their keys under its own `batch_id`, replacing what it staged before
   if the batch runs again after a failure;
2. counts just those new rows per day or per window, and writes the counts
   to a change log under `batch_id=<n>`, again replacing its own folder.

Reading sums the change log per day or window.  A re-run batch finds the
same new rows (only earlier batches count as seen) and writes the same
counts, so a restart neither loses nor double counts, and a batch's cost
follows its own size, not the size of the days it touches.

The stream itself selects the few columns that are counted: a batch is read
more than once, and Spark can't leave out columns of its files any more.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gateflow.functions.events import is_entry, is_exit, is_vehicle
from gateflow.schema import EVENT_COLUMNS, EVENT_KEY
from gateflow.sources.events import table_exists
from gateflow.streaming.common import with_trigger
from gateflow.streaming.staging import stage_new, write_batch

# Versions of the activity feed that stay on disk, so readers of one aren't cut off by the next.
FEED_VERSIONS = 3


def _folded_path(changes_path: str) -> str:
    return f"{changes_path.rstrip('/')}_folded"


def _latest_fold(spark: SparkSession, changes_path: str, at_most: int | None = None) -> int | None:
    """The newest fold (its last batch id), optionally no newer than `at_most`."""
    path = _folded_path(changes_path)
    if not table_exists(spark, path):
        return None
    folds = spark.read.parquet(path)
    if at_most is not None:
        folds = folds.where(F.col("upto") <= at_most)
    return folds.agg(F.max("upto")).first()[0]


def summed_changes(spark: SparkSession, changes_path: str, key: list[str],
                   upto: int | None = None) -> DataFrame:
    """The change log summed per key (over batches up to `upto` when given).

    Reads the newest fold that covers the range plus the batches after it, so
    the cost follows the batches since the last fold, not the whole history.
    """
    log = spark.read.parquet(changes_path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    values = [c for c in log.columns if c not in key and c != "batch_id"]
    fold = _latest_fold(spark, changes_path, upto)
    if fold is not None:
        folded = (spark.read.parquet(_folded_path(changes_path)).where(F.col("upto") == fold)
                  .select(*key, *values))
        log = log.where(F.col("batch_id") > fold).select(*key, *values).unionByName(folded)
    return log.groupBy(*key).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])


def fold_changes(spark: SparkSession, changes_path: str, key: list[str]) -> int | None:
    """Write the change log's sum so far as a fold; return the last batch it covers.

    The fold goes to `<log>_folded/upto=<last batch>`; batch folders stay in
    place for whatever retention the deployment applies.  Safe while the
    stream runs: readers add the batches after the newest fold.
    """
    upto = spark.read.parquet(changes_path).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current = _latest_fold(spark, changes_path)
    if current is not None and current >= upto:
        return current
    summed = summed_changes(spark, changes_path, key, upto).checkpoint(eager=True)
    summed.write.mode("overwrite").parquet(f"{_folded_path(changes_path)}/upto={upto}")
    return upto


def stream_daily_counts(spark: SparkSession, events: DataFrame, staging_path: str, changes_path: str,
                        checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Running vehicle entries and exits per UTC day."""
    from gateflow.session import work_dir
    work_dir(spark)

    counted = events.where(is_vehicle() & (is_entry() | is_exit())).select(*EVENT_KEY, "timestamp")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = stage_new(spark, batch, EVENT_KEY, staging_path, batch_id)
        delta = (new.groupBy(F.col("event_date").alias("day"))
                    .agg(F.count_if(is_entry()).alias("entries"), F.count_if(is_exit()).alias("exits")))
        write_batch(delta, changes_path, batch_id)

    writer = counted.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


DAILY_KEY = ["day"]
PANE_KEY = ["pane_us"]


def read_daily_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    out = summed_changes(spark, changes_path, DAILY_KEY).where((F.col("entries") + F.col("exits")) > 0)
    return out.select(F.col("day").cast("date"), "entries", "exits")


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _window_starts(t: Column, size_us: int, slide_us: int) -> Column:
    """Starts of the sliding windows [s, s + size) holding t; s is a multiple of slide."""
    if slide_us > size_us:
        raise ValueError("windows may overlap or touch, but not leave gaps")
    last = t - F.pmod(t, F.lit(slide_us))
    first = last - F.floor((last - t + F.lit(size_us - 1)) / F.lit(slide_us)) * F.lit(slide_us)
    return F.sequence(first, last, F.lit(slide_us))


def stream_recent_counts(spark: SparkSession, events: DataFrame, staging_path: str, changes_path: str,
                         checkpoint_path: str, size: dt.timedelta = dt.timedelta(minutes=10),
                         slide: dt.timedelta = dt.timedelta(minutes=1),
                         trigger: dict | None = None) -> StreamingQuery:
    """Entries and exits of any category over sliding windows (half-open).

    An event is counted once, in its pane: the stretch of time that all windows
    hold whole or not at all.  `read_recent_counts` adds panes up to windows.
    """
    from gateflow.session import work_dir
    work_dir(spark)
    if slide > size:
        raise ValueError("windows may overlap or touch, but not leave gaps")
    pane = F.lit(math.gcd(_micros(size), _micros(slide)))
    counted = events.where(is_entry() | is_exit()).select(*EVENT_KEY, "timestamp")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = stage_new(spark, batch, [*EVENT_KEY, "timestamp"], staging_path, batch_id)
        at = F.unix_micros("timestamp")
        delta = new.groupBy((at - F.pmod(at, pane)).alias("pane_us")).agg(
            F.count_if(is_entry()).alias("entries"), F.count_if(is_exit()).alias("exits"))
        write_batch(delta, changes_path, batch_id)

    writer = counted.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def read_recent_counts(spark: SparkSession, changes_path: str, size: dt.timedelta = dt.timedelta(minutes=10),
                       slide: dt.timedelta = dt.timedelta(minutes=1)) -> DataFrame:
    """The windows that hold an entry or exit; size and slide as in the stream."""
    panes = summed_changes(spark, changes_path, PANE_KEY)
    start = F.explode(_window_starts(F.col("pane_us"), _micros(size), _micros(slide))).alias("start")
    windows = panes.select(start, "entries", "exits").groupBy("start").agg(
        F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))
    return windows.select(F.timestamp_micros("start").alias("window_start"),
                          F.timestamp_micros(F.col("start") + F.lit(_micros(size))).alias("window_end"), "entries", "exits")


def _feed_version(feed_path: str, batch_id: int) -> str:
    return f"{feed_path.rstrip('/')}/version={batch_id % FEED_VERSIONS}"


def _at_newest_instants(rows: DataFrame, n: int) -> DataFrame:
    """The rows at the n newest instants: few of a large batch, and the n newest events are among them."""
    instants = rows.where("timestamp is not null").select(F.unix_micros("timestamp").alias("at")).distinct()
    newest = [r.at for r in instants.orderBy(F.desc("at")).limit(n).collect()]
    return rows if len(newest) < n else rows.where(F.col("timestamp") >= F.timestamp_micros(F.lit(newest[-1])))


def stream_activity_feed(spark: SparkSession, events: DataFrame, feed_path: str, checkpoint_path: str,
                         n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """The n newest vehicle events, kept current.

    Each batch merges its vehicle rows with the previous batch's top n and
    keeps the top n (copies dropped by key), written as the batch's version
    in place of the one FEED_VERSIONS batches ago.  Only the rows at the n
    newest instants are compared in full.  A row that is not in the top n now can never enter it later, so no other
    state is needed, however late rows arrive.
    """
    from gateflow.functions.events import direction
    from gateflow.operators.paging import newest_first
    from gateflow.session import work_dir
    work_dir(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(is_vehicle()).select(*EVENT_COLUMNS)
        if batch_id:
            rows = rows.unionByName(spark.read.parquet(_feed_version(feed_path, batch_id - 1)).select(*EVENT_COLUMNS))
        top = (_at_newest_instants(rows, n).dropDuplicates(EVENT_KEY).orderBy(*newest_first()).limit(n)
                   .withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())).cast("int"))
                   .withColumn("direction", direction("gate")))
        top.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_feed_version(feed_path, batch_id))

    writer = events.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def read_activity_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    versions = spark.read.parquet(feed_path)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == last).select("rank", *EVENT_COLUMNS, "direction")
