"""Folder completeness and refresh decisions against the SQL stating their results."""

from __future__ import annotations

import duckdb

from dayledger.operators import completeness
from dayledger.plans import reports


def _duck(data_dir, sf):
    con = duckdb.connect()
    for t in ("layer_files", "raw_event_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{sf}/{t}.parquet')")
    return con


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and v.tzinfo else v
                         for v in r))
    return sorted(out, key=repr)


def test_partition_completeness_matches_sql(spark, data_dir):
    for sf in ("sf0.001", "odd"):
        mine = reports.partition_completeness_report(spark, f"{data_dir}/{sf}").collect()
        con = _duck(data_dir, sf)
        con.execute("SET TimeZone = 'UTC'")
        expected = con.execute(reports.PARTITION_COMPLETENESS_SQL).fetchall()
        assert _norm(mine) == _norm(expected)
        assert any(r.complete for r in mine) and any(not r.complete for r in mine)


def test_refresh_plan_matches_sql(spark, data_dir):
    mine = reports.refresh_plan_report(spark, f"{data_dir}/sf0.001", "2025-10-20", "2025-11-30").collect()
    expected = _duck(data_dir, "sf0.001").execute(reports.REFRESH_PLAN_SQL).fetchall()
    assert _norm(mine) == _norm(expected)
    assert len(mine) == 42 * 2 * 2
    actions = {(r.dt, r.job, r.forced): r.action for r in mine}
    assert actions[("2025-10-20", "ingest", False)] == completeness.FAIL
    assert actions[("2025-10-20", "aggregate", True)] == completeness.NOT_REACHED
    assert all(a == completeness.RUN for (d, j, f), a in actions.items() if f and d >= "2025-11-01")


def test_flat_layout_is_recognised(spark):
    # A made-up file listing: a complete metric folder and a failed write.
    rows = [
        ("/data/metrics/daily_metrics/dt=2025-01-01/_SUCCESS", 0, None),
        ("/data/metrics/daily_metrics/dt=2025-01-01/part-0.parquet", 10, None),
        ("/data/metrics/daily_metrics/dt=2025-01-01/.part-0.parquet.crc", 1, None),
        ("/data/curated/dt=2025-01-01/_temporary/0/part-1.parquet", 7, None),
        ("/data/curated/dt=2025-01-01/_temporary/0/part-1.parquet", 7, None),
    ]
    listing = spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp")
    got = {(r.dt, r.table): r for r in completeness.folder_states(listing).collect()}
    daily = got[("2025-01-01", "daily_metrics")]
    assert (daily.complete, daily.data_files, daily.data_bytes) == (True, 1, 10)
    cur = got[("2025-01-01", "curated")]
    assert (cur.complete, cur.data_files, cur.data_bytes) == (False, 0, 0)
