"""Import captured audit documents into an append-only flat audit table.

Importing is a merge: a version already in the table (same path and
written time) is appended again only when a batch holds an earlier capture
of it, and readers see each version once with its earliest capture. So
importing the same captures twice changes nothing, and batches may be
imported in any order. Captures that are not valid JSON go to a reject
table of ``doc_id, path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayledger.operators.audit_history import (
    audit_versions,
    earliest_versions,
    merge_versions,
    rejected_captures,
)
from dayledger.schemas import AUDIT_HISTORY_COLUMNS
from dayledger.sources.storage import path_exists

AUDIT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("written_at_utc", T.TimestampType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
        T.StructField("raw", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("dedup", T.LongType()),
        T.StructField("dup_removed", T.LongType()),
        T.StructField("dup_rate", T.DoubleType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("dau", T.LongType()),
        T.StructField("events_requested", T.LongType()),
        T.StructField("forced", T.BooleanType()),
    ]
)
REJECT_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("path", T.StringType())])


def _read_or_empty(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, root):
        return spark.read.schema(schema).parquet(root)
    return spark.createDataFrame([], schema)


def read_audit_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The flat audit history: each version once, with its earliest capture."""
    stored = _read_or_empty(spark, history_root, AUDIT_HISTORY_SCHEMA)
    return earliest_versions(stored).select(*AUDIT_HISTORY_COLUMNS)


def read_audit_rejects(spark: SparkSession, rejects_root: str) -> DataFrame:
    return _read_or_empty(spark, rejects_root, REJECT_SCHEMA)


def import_audit_captures(
    spark: SparkSession, captures: DataFrame, history_root: str, rejects_root: str
) -> None:
    """Append the new versions and new rejects found in ``captures``."""
    existing = _read_or_empty(spark, history_root, AUDIT_HISTORY_SCHEMA)
    new_versions = merge_versions(existing, audit_versions(captures))
    new_versions.select(*AUDIT_HISTORY_COLUMNS).write.mode("append").parquet(history_root)
    old_rejects = read_audit_rejects(spark, rejects_root)
    new_rejects = rejected_captures(captures).join(old_rejects.select("doc_id"), "doc_id", "left_anti")
    new_rejects.write.mode("append").parquet(rejects_root)
