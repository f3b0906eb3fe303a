"""Reconcile stored ingest counts with both metric tables, per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.plans.audit_log import read_audit
from dayledger.plans.jobs import read_daily_metrics, read_events_by_type
from dayledger.plans.layout import Layout


def reconcile(ingest_counts: DataFrame, daily: DataFrame, by_type: DataFrame) -> DataFrame:
    """Per date: ``dt, dedup, total_events, type_sum, dau, ok``.

    ``ok`` is true exactly when ``dedup = total_events = type_sum`` and
    ``dau <= total_events``; a date without per-type rows has ``type_sum`` 0.
    """
    sums = by_type.groupBy(F.col("event_date").alias("dt")).agg(F.sum("events").cast("bigint").alias("type_sum"))
    d = daily.select(F.col("event_date").alias("dt"), "total_events", "dau")
    joined = ingest_counts.select("dt", "dedup").join(d, "dt", "full").join(sums, "dt", "left")
    type_sum = F.coalesce(F.col("type_sum"), F.lit(0)).cast("bigint")
    ok = (
        (F.col("dedup") == F.col("total_events"))
        & (F.col("total_events") == type_sum)
        & (F.col("dau") <= F.col("total_events"))
    )
    return joined.select("dt", "dedup", "total_events", type_sum.alias("type_sum"), "dau",
                         F.coalesce(ok, F.lit(False)).alias("ok"))


def latest_ingest_counts(audit: DataFrame) -> DataFrame:
    """The counts of the latest successful ingest per date."""
    from dayledger.operators.audit_history import pick_per_key

    ok = audit.where((F.col("job") == "ingest") & (F.col("status") == "success"))
    latest = pick_per_key(ok.select("dt", "written_at_utc", "run_id", "raw", "valid", "dedup"),
                          ["dt"], ["written_at_utc", "run_id"], latest=True)
    return latest.select("dt", "raw", "valid", "dedup")


def reconcile_layout(spark: SparkSession, layout: Layout) -> DataFrame:
    """``reconcile`` over the audit table and metric tables of a data root."""
    return reconcile(
        latest_ingest_counts(read_audit(spark, layout.audit)),
        read_daily_metrics(spark, layout),
        read_events_by_type(spark, layout),
    )
