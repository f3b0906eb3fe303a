"""Reports against the DuckDB SQL kept beside them that states their results."""

from __future__ import annotations

import duckdb
import pytest

from dayledger.plans import reports

TABLES = ("events", "raw_event_lines", "audit_documents", "layer_files")

PAIRS = {
    "events_daily": (reports.EVENTS_TABLE_DAILY_METRICS_SQL, reports.events_table_daily_metrics),
    "events_by_type": (reports.EVENTS_TABLE_EVENTS_BY_TYPE_SQL, reports.events_table_events_by_type),
    "audit_import": (reports.AUDIT_IMPORT_SQL, reports.audit_versions_report),
    "audit_latest": (reports.AUDIT_LATEST_SQL, reports.audit_latest_report),
    "audit_run_history": (reports.AUDIT_RUN_HISTORY_SQL, reports.audit_run_history_report),
    "failed_dates": (reports.FAILED_DATES_SQL, reports.failed_dates_report),
    "job_durations": (reports.JOB_DURATION_SQL, reports.job_duration_report),
    "audit_rejects": (reports.AUDIT_REJECTS_SQL, reports.audit_rejects_report),
}


def _value(v):
    if getattr(v, "tzinfo", None):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return float(f"{v:.12g}")
    return v


def _norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_result_sql(spark, data_dir, sf, name):
    sql, report = PAIRS[name]
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    assert _norm(report(spark, folder).collect()) == _norm(con.execute(sql).fetchall())
