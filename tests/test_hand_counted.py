"""Filters and reports against rows counted by hand. All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from dayledger.operators import audit_history, metrics, quality, validation
from dayledger.plans import jobs, reports
from dayledger.plans.audit_log import read_audit
from dayledger.plans.consistency import reconcile_layout
from dayledger.plans.layout import Layout
from dayledger.plans.user_sketches import active_user_estimates, build_user_sketches

DAY, NEXT = "2025-11-03", "2025-11-04"
RECORD = "event_id bigint, user_id bigint, event_type string, event_ts double, event_date string, dt string"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(
        [
            (1, 7, "click", 1.0, DAY, DAY),
            (2, None, "view", 1.0, DAY, DAY),
            (3, 7, "view", None, DAY, DAY),
            (4, 7, "view", float("nan"), DAY, DAY),
            (5, 7, "scroll", 1.0, DAY, DAY),
            (6, 7, "Click", 1.0, DAY, DAY),
            (7, 7, None, 1.0, DAY, DAY),
            (8, 7, "purchase", 1.0, DAY, NEXT),
            (8, 8, "purchase", 1.0, DAY, NEXT),
            (9, 7, "purchase", 1.0, None, NEXT),
            (None, 7, "click", 1.0, DAY, DAY),
        ],
        RECORD,
    )


def ids(frame):
    return [r.event_id for r in frame.orderBy("event_id").collect()]


def test_each_filter_keeps_its_rows(records):
    assert ids(validation.required_fields_filter(records)) == [1, 4, 5, 6, 7, 8, 8, 9]
    assert ids(validation.partition_date_filter(records)) == [None, 1, 2, 3, 4, 5, 6, 7]
    assert ids(validation.event_type_allowlist(records)) == [None, 1, 2, 3, 4, 8, 8, 9]


def test_late_events(records):
    assert rows(quality.late_events(records)) == [(NEXT, DAY, 2, 1), (NEXT, None, 1, 1)]


def test_repeated_ids(spark):
    valid = spark.createDataFrame(
        [
            (1, 7, "click", 1.0, DAY, DAY), (1, 7, "click", 1.0, DAY, DAY),
            (2, 7, "click", 1.0, DAY, DAY), (2, 7, "view", 1.0, DAY, DAY), (2, 8, "view", 1.0, DAY, DAY), (2, 8, "view", 1.0, DAY, DAY),
            (3, 7, "view", float("nan"), DAY, DAY), (3, 7, "view", float("nan"), DAY, DAY),
            (1, 7, "click", 1.0, NEXT, NEXT),
        ],
        RECORD,
    )
    assert rows(quality.conflicting_duplicates(valid)) == [(DAY, 2, 4, 3, 2)]
    curated = valid.dropDuplicates(["dt", "event_id"])
    assert rows(quality.cross_date_duplicates(curated)) == [(1, 2, DAY, NEXT)]


def test_users_over_a_range(spark):
    curated = spark.createDataFrame([(DAY, 1), (DAY, 1), (DAY, 1), (DAY, 2), (NEXT, 1)], "dt string, user_id bigint")
    assert rows(metrics.range_active_users(curated)) == [(5, 2, 2)]
    assert rows(metrics.range_active_users(curated.where("false"))) == [(0, 0, 0)]
    assert rows(metrics.heavy_users(curated, 0.5)) == [(DAY, 1, 3, 0.75), (NEXT, 1, 1, 1.0)]


@pytest.mark.parametrize("report", ["range_active_users_report", "heavy_users_report", "conflicting_duplicates_report", "event_type_share_report"])
def test_raw_lines_are_read_once(spark, data_dir, report):
    frame = getattr(reports, report)(spark, f"{data_dir}/sf0.001")
    frame.collect()
    final = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def audit_capture(n: int, body: str) -> tuple:
    return n, f"data/audit/dt={DAY}/ingest.json", dt.datetime(2025, 11, 4, n), body


def test_audit_documents_with_unusual_values(spark):
    bodies = [
        '{"dt": "d", "raw": 5.0, "written_at_utc": "2025-11-03T10:00:00+02:00"}',
        '{"dt": "d", "raw": "5", "written_at_utc": "soon", "error": "a \\"b\\" \\u00e9"}',
        '{"dt": "d", "raw": "many", "elapsed_seconds": 0.1}',
        '{"dt": "d"} {"dt": "e"}', '{"dt": "d"}, {"dt": "e"}', '{"dt": "d"}]', '{"dt": "d"}}', '{"dt": "d"} x', '{"dt": "d"', "[]", "null", "", "7",
    ]
    captures = spark.createDataFrame([audit_capture(n, b) for n, b in enumerate(bodies)], "doc_id bigint, path string, captured_at timestamp, body string")
    versions = {r.captured_at.hour: r for r in audit_history.audit_versions(captures).collect()}
    assert [(versions[n].raw, versions[n].error, versions[n].elapsed_seconds) for n in sorted(versions)] == [(5, None, None), (5, 'a "b" é', None), (None, None, 0.1)]
    assert versions[0].written_at_utc == dt.datetime(2025, 11, 3, 8) and versions[1].written_at_utc is None
    assert sorted(r.doc_id for r in audit_history.rejected_captures(captures).collect()) == [*range(3, len(bodies))]


def land(layout: Layout, day: str, users: range) -> None:
    folder = Path(layout.raw) / f"dt={day}"
    folder.mkdir(parents=True, exist_ok=True)
    line = '{{"event_id": {0}, "user_id": {0}, "event_type": "click", "event_ts": 1.0, "event_date": "{1}"}}'
    (folder / "events.jsonl").write_text("\n".join(line.format(u, day) for u in users))


def test_rows_lost_in_the_curated_write_are_noticed(spark, tmp_root, monkeypatch):
    layout, real = Layout(tmp_root), jobs.replace_dates
    land(layout, DAY, range(6))

    def lossy(frame, root, *args, **kwargs):
        real(frame.where("event_id > 1") if root == layout.curated else frame, root, *args, **kwargs)

    monkeypatch.setattr(jobs, "replace_dates", lossy)
    jobs.refresh(spark, layout, [DAY])
    assert rows(reconcile_layout(spark, layout)) == [(DAY, 6, 4, 4, 4, False)]


def test_a_backfill_goes_on_past_an_odd_folder(spark, tmp_root):
    layout = Layout(tmp_root)
    land(layout, DAY, range(3))
    land(layout, "__HIVE_DEFAULT_PARTITION__", range(3))
    with pytest.raises(jobs.JobFailed):
        jobs.backfill(spark, layout)
    assert rows(jobs.read_daily_metrics(spark, layout)) == [(DAY, 3, 3)]
    failed = read_audit(spark, layout.audit).where("status = 'failed'").select("dt", "job")
    assert rows(failed) == [("__HIVE_DEFAULT_PARTITION__", "pipeline")]


def test_users_of_date_ranges_from_stored_sketches(spark, tmp_root):
    layout = Layout(tmp_root)
    days = {"2025-11-01": range(100), "2025-11-02": range(50, 150), "2025-11-08": range(0), "2025-11-09": range(140, 160)}
    for day, users in days.items():
        land(layout, day, users)
    jobs.ingest(spark, layout, days)
    build_user_sketches(spark, layout, days)
    assert rows(active_user_estimates(spark, layout)) == [
        ("2025-11-01", 100, 100, 100), ("2025-11-02", 100, 150, 150), ("2025-11-08", 0, 100, 150), ("2025-11-09", 20, 20, 160),
    ]
    land(layout, "2025-11-02", range(10))
    jobs.ingest(spark, layout, ["2025-11-02"], force=True)
    build_user_sketches(spark, layout, ["2025-11-02"])
    assert rows(active_user_estimates(spark, layout))[1:3] == [("2025-11-02", 10, 100, 100), ("2025-11-08", 0, 10, 100)]
