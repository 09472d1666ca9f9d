"""Table layouts used across gateflow."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a stored gate event, in table order.
EVENT_COLUMNS = ["insertion_id", "license_plate", "category", "color",
                 "timestamp", "gate", "zone", "description"]

# The key of a gate event: a camera track id is unique per gate only.
EVENT_KEY = ["gate", "insertion_id"]

EVENT_SCHEMA = T.StructType([
    T.StructField("insertion_id", T.StringType()),
    T.StructField("license_plate", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("gate", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("description", T.StringType()),
])

# The older deployment's layout: serial id, integer track id and zone, and a
# wall-clock timestamp without zone.
LEGACY_EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("insertion_id", T.LongType()),
    T.StructField("license_plate", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("gate", T.StringType()),
    T.StructField("zone", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

# One landed upload message.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.StringType()),
    T.StructField("gate", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw_json", T.StringType()),
])

# The parts of a message body that gateflow reads.  Cells stay text; a JSON
# null cell becomes a NULL element, and each row is parsed on its own.  cube_id is a JSON number kept as text.
PAYLOAD_BODY_SCHEMA = T.StructType([
    T.StructField("cube_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("data_start_timestamp", T.StringType()),
    T.StructField("data_end_timestamp", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("data", T.ArrayType(T.StringType())),
    ])),
])

# Event export files and CSV snapshots: all text, in export column order.
EXPORT_COLUMNS = ["timestamp", "license_plate", "category", "color",
                  "gate", "zone", "description", "insertion_id"]
SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])

VISIT_COLUMNS = ["insertion_id", "license_plate", "category", "color",
                 "entry_gate", "entry_time", "exit_gate", "exit_time",
                 "zone", "description", "exit_insertion_id", "duration"]

AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("export_type", T.StringType()),
    T.StructField("filters", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])
