"""Continuous ingest of upload messages and their fan-out to several sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gateflow.operators import ingest
from gateflow.schema import EVENT_COLUMNS
from gateflow.sources.csv_text import csv_ready
from gateflow.sources.events import write_events
from gateflow.sources.key_index import indexed_keys_near, refresh_key_index
from gateflow.sources.payloads import PAYLOAD_COLUMNS, ARCHIVE_OPTIONS
from gateflow.streaming.common import payload_stream, with_trigger


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows as its own partition, replacing it if the batch runs again."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _ingest_batch(spark: SparkSession, batch: DataFrame, table_path: str, quarantine_path: str,
                  batch_id: int) -> None:
    """Validate, quarantine, and append the batch's first sightings of new keys.

    Re-running a batch after a failure appends nothing twice: keys already in
    the table are skipped, and the batch's rejects replace its own quarantine
    partition.  Stored keys come from an index beside the table, so a batch
    reads as much from a large table as from a small one.
    """
    checked = ingest.validate_payloads(batch)
    rejects = checked.where(~F.col("is_valid")).select("payload_id", "gate", "received_at",
                                                       "raw_json", "reason")
    _write_batch_partition(rejects, quarantine_path, batch_id)
    firsts = ingest.ingest_events(batch, None).select(*EVENT_COLUMNS).checkpoint(eager=True)
    stored = indexed_keys_near(firsts, refresh_key_index(spark, table_path, f"{table_path.rstrip('/')}_keys"))
    new = firsts if stored is None else ingest.new_events(firsts, stored).checkpoint(eager=True)
    if not new.isEmpty():
        write_events(new, table_path)


def stream_ingest_payloads(spark: SparkSession, landing_path: str, table_path: str,
                           checkpoint_path: str, quarantine_path: str | None = None,
                           trigger: dict | None = None, glob: str | None = None,
                           max_files_per_trigger: int | None = None,
                           landing_format: str = "parquet") -> StreamingQuery:
    """Validate, flatten and append landed messages once per key, continuously.

    landing_format: `parquet` (message tables) or `files` (one body per file
    in `gate=<route>/` folders).

    The stream's offsets live in the checkpoint; the event table itself is
    the de-duplication state (each batch's keys are looked up in it), so a
    restart resumes exactly where the last committed batch ended.
    """
    from gateflow.session import work_dir
    work_dir(spark)
    qpath = quarantine_path or f"{table_path.rstrip('/')}_quarantine"
    if landing_format == "files":
        from gateflow.sources.payloads import payload_file_stream
        stream = payload_file_stream(spark, landing_path, max_files_per_trigger)
    else:
        stream = payload_stream(spark, landing_path, glob, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: _ingest_batch(spark, df, table_path, qpath, batch_id))
              .option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger).start()


def stream_fan_out(spark: SparkSession, landing_path: str, archive_path: str, mirror_path: str,
                   inbox_path: str, table_path: str, checkpoint_root: str,
                   trigger: dict | None = None, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Deliver every landed message to the archive, a mirror and the ingest, each once.

    One streaming query per sink, each with its own checkpoint, so a sink
    that fails does not hold back the others and catches up on restart.
    archive: CSV text files (the file sink commits each batch exactly once).
    mirror: Parquet copies of the messages (file sink).
    ingest: the messages are kept in an inbox table (one partition per
    micro-batch, replaced if the batch runs again) and ingested into the
    event table.
    """
    root = checkpoint_root.rstrip("/")

    def source():
        return payload_stream(spark, landing_path, glob, max_files_per_trigger).select(*PAYLOAD_COLUMNS)

    archive = with_trigger(
        csv_ready(source()).writeStream.format("csv")
        .options(**ARCHIVE_OPTIONS)
        .option("path", archive_path).option("checkpointLocation", f"{root}/archive"),
        trigger).start()
    mirror = with_trigger(
        source().writeStream.format("parquet")
        .option("path", mirror_path).option("checkpointLocation", f"{root}/mirror"),
        trigger).start()

    def to_inbox(df: DataFrame, batch_id: int) -> None:
        _write_batch_partition(df, inbox_path, batch_id)
        _ingest_batch(spark, df, table_path, f"{table_path.rstrip('/')}_quarantine", batch_id)

    inbox = with_trigger(
        source().writeStream.foreachBatch(to_inbox).option("checkpointLocation", f"{root}/ingest"),
        trigger).start()
    return [archive, mirror, inbox]


def read_fan_out(spark: SparkSession, archive_path: str, mirror_path: str, inbox_path: str) -> DataFrame:
    """What each sink holds: one row per sink and message."""
    from gateflow.sources.payloads import read_archive
    parts = [read_archive(spark, archive_path).withColumn("sink", F.lit("archive")),
             spark.read.parquet(mirror_path).select(*PAYLOAD_COLUMNS).withColumn("sink", F.lit("mirror")),
             spark.read.parquet(inbox_path).select(*PAYLOAD_COLUMNS).withColumn("sink", F.lit("ingest"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("sink", *PAYLOAD_COLUMNS)
