"""A refresh that stops at any step leaves a state from which the next one finishes."""

from __future__ import annotations

import json

import pytest

from dayledger.operators import metrics
from dayledger.plans import jobs
from dayledger.plans.audit_log import read_audit
from dayledger.plans.layout import Layout

DAY = "2025-11-03"


def land(layout: Layout, n: int) -> None:
    """Made-up events of one day, replacing those landed before."""
    from pathlib import Path

    folder = Path(layout.raw) / f"dt={DAY}"
    folder.mkdir(parents=True, exist_ok=True)
    rows = [{"event_id": i, "user_id": i % 3, "event_type": "click", "event_ts": 1.0, "event_date": DAY} for i in range(n)]
    (folder / "events.jsonl").write_text("\n".join(map(json.dumps, rows)))


@pytest.mark.parametrize("step", ["replace_dates", "append_audit", "mark_dates_complete"])
@pytest.mark.parametrize("after", [False, True])
def test_metrics_follow_the_curated_rows_after_a_stop(spark, tmp_root, monkeypatch, step, after):
    layout = Layout(tmp_root)
    land(layout, 5)
    jobs.refresh(spark, layout, [DAY])
    land(layout, 2)
    real = getattr(jobs, step)

    def stop(*args, **kwargs):
        if after:
            real(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(jobs, step, stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.refresh(spark, layout, [DAY], force=True)
    jobs.refresh(spark, layout, [DAY])
    want = 5 if step == "replace_dates" and not after else 2
    assert [r.total_events for r in jobs.read_daily_metrics(spark, layout).collect()] == [want]
    done = read_audit(spark, layout.audit).where("status = 'success'")
    assert done.where(f"job = 'ingest' AND dedup = {want}").count() >= 1
    assert done.where(f"job = 'aggregate' AND total_events = {want}").count() >= 1


def test_a_raw_folder_without_files_keeps_the_curated_rows(spark, tmp_root):
    from pathlib import Path

    layout = Layout(tmp_root)
    land(layout, 4)
    jobs.refresh(spark, layout, [DAY])
    (Path(layout.raw) / f"dt={DAY}" / "events.jsonl").unlink()
    with pytest.raises(FileNotFoundError):
        jobs.ingest(spark, layout, [DAY], force=True)
    assert [r.total_events for r in jobs.read_daily_metrics(spark, layout).collect()] == [4]


def test_type_shares(spark):
    rows = [("a", "click", 3), ("a", "view", 1), ("b", "view", 2)]
    share = metrics.event_type_share(spark.createDataFrame(rows, "event_date string, event_type string, events bigint"))
    assert sorted((r.event_date, r.event_type, r.share) for r in share.collect()) == [("a", "click", 0.75), ("a", "view", 0.25), ("b", "view", 1.0)]
