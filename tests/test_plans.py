"""Plan shape: pruned scans, pushed filters, one shuffle in dedup, no Python UDFs."""

from __future__ import annotations

import datetime as dt
import os
import re

from dayledger.operators import quality
from dayledger.operators.dedup import dedup_events
from dayledger.operators.validation import valid_events
from dayledger.plans import jobs, reports
from dayledger.plans.layout import Layout


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_has_one_shuffle_with_partial_aggregation(spark, data_dir):
    df = dedup_events(valid_events(reports.raw_records(spark, f"{data_dir}/sf0.001")))
    plan = _plan(df)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_min" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_reports_read_only_needed_columns_and_push_date_filters(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    daily = _plan(reports.daily_metrics_report(spark, tables))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", daily):
        assert "file_name" not in schema and "landed_at" not in schema
    top = _plan(reports.top_event_types_report(spark, tables, "2025-11-28"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(dt,2025-11-28\)", top)
    for df in (reports.ingest_stats_report(spark, tables), reports.conflicting_duplicates_report(spark, tables)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_partition_scan_lists_only_requested_dates(spark, data_dir, tmp_root):
    lines = reports.landing_log(spark, f"{data_dir}/sf0.001")
    layout = Layout(os.path.join(tmp_root, "data"))
    lines.select("dt", "line").write.partitionBy("dt").text(layout.raw)
    jobs.ingest(spark, layout, ["2025-11-02", "2025-11-03", "2025-11-28"])
    df = jobs.read_curated(spark, layout, ["2025-11-03", "2025-11-28", "2025-11-29"])
    files = df.inputFiles()
    assert files and all(("dt=2025-11-03" in f) or ("dt=2025-11-28" in f) for f in files)
    assert df.schema["dt"].dataType.simpleString() == "string"
    assert {r.dt for r in df.select("dt").distinct().collect()} == {"2025-11-03", "2025-11-28"}


def test_late_files_against_python(spark, data_dir):
    lines = reports.landing_log(spark, f"{data_dir}/sf0.001")
    got = {(r.dt, r.file_name): r for r in quality.late_files(lines).collect()}
    per_file = {}
    for r in lines.select("dt", "file_name", "landed_at").collect():
        per_file.setdefault((r.dt, r.file_name), []).append(r.landed_at)
    want = {}
    for (d, name), stamps in per_file.items():
        m = re.match(r"^events-(\d{8}-\d{4})-", name)
        if not m:
            continue
        hour = dt.datetime.strptime(m.group(1), "%Y%m%d-%H%M")
        delay = (max(stamps) - hour).total_seconds() / 3600
        if delay >= 24:
            want[(d, name)] = (delay, len(stamps))
    assert set(got) == set(want) and want
    for k, (delay, n) in want.items():
        assert abs(got[k].delay_hours - delay) < 1e-6 and got[k].lines == n


def test_heavy_users_against_python(spark, data_dir):
    from collections import Counter

    from dayledger.operators import metrics

    curated = dedup_events(valid_events(reports.raw_records(spark, f"{data_dir}/sf0.001")))
    rows = curated.select("dt", "user_id").collect()
    totals = Counter(r.dt for r in rows)
    per_user = Counter((r.dt, r.user_id) for r in rows)
    want = {k: n for k, n in per_user.items() if n / totals[k[0]] >= 0.05}
    got = {(r.event_date, r.user_id): r.events for r in metrics.heavy_users(curated).collect()}
    assert got == want and want


def test_ranking_and_preview_order(spark):
    from dayledger.operators import metrics

    # Made-up metric rows with a tie in volume.
    by_type = spark.createDataFrame(
        [("2025-11-28", "view", 5), ("2025-11-28", "click", 9), ("2025-11-28", "purchase", 5), ("2025-11-27", "view", 99)],
        "event_date string, event_type string, events bigint",
    )
    ranked = [tuple(r) for r in metrics.rank_event_types(by_type, "2025-11-28").orderBy("rank").collect()]
    assert [r[2] for r in ranked] == [1, 2, 3]
    assert ranked[0] == ("click", 9, 1)
    assert [r[1] for r in ranked] == sorted((r[1] for r in ranked), reverse=True)
    daily = spark.createDataFrame(
        [(f"2025-11-{d:02d}", d, d) for d in range(30, 0, -1)], "event_date string, total_events bigint, dau bigint"
    )
    preview = [r.event_date for r in metrics.metrics_preview(daily).collect()]
    assert preview == [f"2025-11-{d:02d}" for d in range(1, 21)]


def test_library_defines_no_python_udfs():
    import pathlib

    import dayledger

    root = pathlib.Path(dayledger.__file__).parent
    sources = {p: p.read_text() for p in root.rglob("*.py")}
    assert sources
    for path, text in sources.items():
        assert not re.search(r"\b(pandas_udf|udf|udtf)\s*\(", text), path
        assert "applyInPandas" not in text and "mapInPandas" not in text, path
        assert ".rdd" not in text, path
