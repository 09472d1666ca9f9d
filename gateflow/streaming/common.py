"""Stream sources and trigger helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gateflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, PAYLOAD_SCHEMA


def event_stream(spark: SparkSession, path: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Event files landing in a folder (or its sub-folders), read as a stream in arrival order."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*EVENT_COLUMNS)


def payload_stream(spark: SparkSession, path: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload messages landing in a folder (or its sub-folders), read as a stream."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments; default: process what is available, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))
