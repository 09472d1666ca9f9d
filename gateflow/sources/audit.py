"""The export audit log: one row per export a user made."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.schema import AUDIT_SCHEMA
from gateflow.sources.events import table_exists


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(path) if table_exists(spark, path) \
        else spark.createDataFrame([], AUDIT_SCHEMA)


def append_audit(spark: SparkSession, path: str, file_name: str, fmt: str, export_type: str,
                 filters: dict, record_count: int, user: str | None,
                 when: dt.datetime | None = None) -> DataFrame:
    """Append one audit row; the id follows the largest id stored (one writer)."""
    when = when or dt.datetime.now(dt.timezone.utc)
    last = read_audit(spark, path).agg(F.max("id")).first()[0]
    row = [(int(last or 0) + 1, file_name, fmt, export_type,
            json.dumps(filters, sort_keys=True, default=str), int(record_count), user, when)]
    out = spark.createDataFrame(row, AUDIT_SCHEMA)
    out.write.mode("append").parquet(path)
    return out
