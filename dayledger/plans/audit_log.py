"""Append-only run-audit table.

Each job run appends one row per date it handled: status (``success``,
``skipped`` or ``failed``), the reason of a skip, the error of a failure, the
counts it produced and its elapsed time. Earlier rows are never rewritten, so
a skip does not hide the counts of the run before it.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.schemas import AUDIT_SCHEMA
from dayledger.sources.storage import path_exists

AUDIT_FIELDS = [f.name for f in AUDIT_SCHEMA.fields]


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def audit_row(**fields: Any) -> dict[str, Any]:
    """A full audit row; fields not given are null."""
    unknown = set(fields) - set(AUDIT_FIELDS)
    if unknown:
        raise ValueError(f"Unknown audit fields: {sorted(unknown)}")
    row = {name: None for name in AUDIT_FIELDS}
    row.update(fields)
    if row["written_at_utc"] is None:
        row["written_at_utc"] = utc_now()
    return row


def append_audit(spark: SparkSession, audit_root: str, rows: list[dict[str, Any]]) -> None:
    """Append rows to the audit table. The rows are one per date of one run."""
    if not rows:
        return
    ordered = [tuple(r[name] for name in AUDIT_FIELDS) for r in rows]
    spark.createDataFrame(ordered, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_root)


def read_audit(spark: SparkSession, audit_root: str) -> DataFrame:
    """The whole audit history (empty when nothing was recorded yet)."""
    if not path_exists(spark, audit_root):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_root)


def runs_by_date_and_job(audit: DataFrame) -> DataFrame:
    """Audit rows numbered per ``(dt, job)`` in the order they were written."""
    from pyspark.sql import Window

    w = Window.partitionBy("dt", "job").orderBy("written_at_utc", "run_id")
    return audit.withColumn("run", F.row_number().over(w).cast("int"))


def refresh_records(audit: DataFrame) -> DataFrame:
    """One row per refresh of a date, with the outcome of both its jobs.

    ``run`` numbers a date's refreshes. ``downstream_force`` tells whether the
    metrics were forced: by the caller, or since the date was curated anew.
    Counts are null where curation was skipped. A failed refresh has its error
    only; its jobs' own rows have the same ``run_id``.
    """
    records = runs_by_date_and_job(audit.where(F.col("job") == "pipeline"))
    return records.select(
        "dt", "run", "status", F.when(F.col("status") == "success", F.col("forced")).alias("downstream_force"),
        "ingest_status", "raw", "valid", "dedup", "dup_rate", "aggregate_status", "error", "run_id",
    )
