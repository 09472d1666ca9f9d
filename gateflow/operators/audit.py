"""Review of the export audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gateflow.functions.jsontext import is_json_object

_FILTERS_SCHEMA = ("startDate string, endDate string, categories array<string>, "
                   "colors array<string>, gates array<string>, licensePrefix string")


def export_history(audit: DataFrame, keep: int | None = 10) -> DataFrame:
    """The `keep` latest exports (later id wins ties), oldest first, numbered from 1.

    A missing user shows as `System`.  The ordering limit runs as a bounded
    top-k; the numbering window sees at most `keep` rows.  `keep=None` lists
    the whole log (numbered by a sort of the log, which stays small: one row
    per export).
    """
    latest = audit if keep is None else \
        audit.orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(keep)
    oldest_first = Window.orderBy(F.col("timestamp").asc_nulls_first(), F.col("id").asc())
    return latest.select(
        F.row_number().over(oldest_first).cast("int").alias("seq"),
        "id", "file_name", "format", "export_type", "filters", "record_count",
        F.coalesce(F.col("user"), F.lit("System")).alias("user"), "timestamp")


def _date_part(text) -> F.Column:
    """The date part of a date or ISO time text, NULL when any of it is unreadable."""
    t = F.trim(text)
    head = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})([T ].*)?$", 1)
    return F.when((head != "") & t.try_cast("timestamp").isNotNull(), head.try_cast("date"))


def audit_filters(audit: DataFrame) -> DataFrame:
    """The free-form filter JSON of each export as typed columns.

    licensePrefix may be text or a list; it becomes a list either way.  When
    filters is not a JSON object every parsed column is NULL.
    """
    body = F.regexp_replace(F.col("filters"), r"^\s+|\s+$", "")
    valid = is_json_object(body)
    parsed = F.from_json(body, _FILTERS_SCHEMA)
    prefix_list = F.from_json(body, "licensePrefix array<string>")["licensePrefix"]
    prefixes = F.coalesce(prefix_list, F.when(parsed["licensePrefix"].isNotNull(), F.array(parsed["licensePrefix"])))

    def when_valid(c):
        return F.when(valid, c)

    return audit.select(
        "id", "timestamp",
        F.coalesce(F.regexp_replace(F.col("user"), r"^\s+|\s+$", ""), F.lit("System")).alias("user"),
        "export_type", "format", "record_count",
        valid.alias("filters_valid"),
        when_valid(_date_part(parsed["startDate"])).alias("start_date"),
        when_valid(_date_part(parsed["endDate"])).alias("end_date"),
        when_valid(parsed["categories"]).alias("categories"),
        when_valid(parsed["colors"]).alias("colors"),
        when_valid(parsed["gates"]).alias("gates"),
        when_valid(prefixes).alias("license_prefixes"))
