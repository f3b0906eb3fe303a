"""Table schemas and validation constants shared by every job.

Raw events are read with a fixed, all-nullable schema and never an inferred
one; the date folder ``dt`` travels as a plain string column next to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types accepted by validation; the match is exact and case-sensitive.
ALLOWED_EVENT_TYPES: tuple[str, ...] = ("click", "view", "purchase")

# Fields that must be present (non-null) for a raw record to be valid.
REQUIRED_FIELDS: tuple[str, ...] = ("event_id", "user_id", "event_ts")

# Business key of an event inside one date partition.
DEDUP_KEY: tuple[str, ...] = ("dt", "event_id")

PARTITION_COLUMN = "dt"

# One raw record as the producers write it.
RAW_RECORD = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("event_ts", T.DoubleType(), True),
        T.StructField("event_date", T.StringType(), True),
    ]
)
RAW_FIELDS: tuple[str, ...] = tuple(f.name for f in RAW_RECORD.fields)

# Raw records plus the date folder they landed in.
RAW_SCHEMA = T.StructType(RAW_RECORD.fields + [T.StructField("dt", T.StringType(), True)])

# Output column order of raw record queries.
RAW_COLUMNS: tuple[str, ...] = ("dt",) + RAW_FIELDS

# Curated rows: the raw fields in order, then the ingestion time of the write.
CURATED_FIELDS: tuple[str, ...] = RAW_FIELDS + ("ingested_at",)
CURATED_SCHEMA = T.StructType(
    RAW_RECORD.fields
    + [
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)
CURATED_COLUMNS: tuple[str, ...] = ("dt",) + CURATED_FIELDS

DAILY_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType(), True),
        T.StructField("total_events", T.LongType(), True),
        T.StructField("dau", T.LongType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)
DAILY_METRICS_COLUMNS: tuple[str, ...] = ("event_date", "total_events", "dau")

EVENTS_BY_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("events", T.LongType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)
EVENTS_BY_TYPE_COLUMNS: tuple[str, ...] = ("event_date", "event_type", "events")

INGEST_STATS_COLUMNS: tuple[str, ...] = ("dt", "raw", "valid", "dedup", "dup_removed", "dup_rate")

# The raw landing log: one row per line of a received raw file.
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# One row per job run and date: the append-only audit table.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("job", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("written_at_utc", T.TimestampType(), True),
        T.StructField("elapsed_seconds", T.DoubleType(), True),
        T.StructField("raw", T.LongType(), True),
        T.StructField("valid", T.LongType(), True),
        T.StructField("dedup", T.LongType(), True),
        T.StructField("dup_removed", T.LongType(), True),
        T.StructField("dup_rate", T.DoubleType(), True),
        T.StructField("total_events", T.LongType(), True),
        T.StructField("dau", T.LongType(), True),
        T.StructField("events_requested", T.LongType(), True),
        T.StructField("recovered", T.LongType(), True),
        T.StructField("forced", T.BooleanType(), True),
        T.StructField("input_path", T.StringType(), True),
        T.StructField("output_paths", T.ArrayType(T.StringType()), True),
        T.StructField("ingest_status", T.StringType(), True),
        T.StructField("aggregate_status", T.StringType(), True),
    ]
)

# Flat history of captured audit documents (one row per document version).
AUDIT_HISTORY_COLUMNS: tuple[str, ...] = (
    "path",
    "job",
    "dt",
    "status",
    "reason",
    "error",
    "written_at_utc",
    "captured_at",
    "elapsed_seconds",
    "raw",
    "valid",
    "dedup",
    "dup_removed",
    "dup_rate",
    "total_events",
    "dau",
    "events_requested",
    "forced",
)
