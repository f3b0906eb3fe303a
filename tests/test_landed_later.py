"""Raw files and events that arrive after their date was built; all events are made up."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from dayledger.plans import changed_dates, jobs, late_recovery
from dayledger.plans.audit_log import read_audit
from dayledger.plans.changed_dates import refresh_changed
from dayledger.plans.late_recovery import recover_late_events
from dayledger.plans.layout import Layout

DAYS = ["2025-11-03", "2025-11-04", "2025-11-05"]


def event(event_id: int, day: str, user: int = 1, **other) -> dict:
    return {"event_id": event_id, "user_id": user, "event_type": "click", "event_ts": 1.0, "event_date": day} | other


def land(layout: Layout, folder: str, name: str, *events: dict) -> None:
    path = Path(layout.raw) / f"dt={folder}"
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text("\n".join(map(json.dumps, events)))


def totals(spark, layout: Layout) -> dict[str, tuple]:
    return {r.event_date: (r.total_events, r.dau) for r in jobs.read_daily_metrics(spark, layout).collect()}


def stamps(spark, layout: Layout) -> dict:
    return {(r.dt, r.event_id): r.ingested_at for r in jobs.read_curated(spark, layout).collect()}


def test_only_dates_with_new_files_run(spark, tmp_root):
    layout = Layout(tmp_root)
    for day in DAYS[:2]:
        land(layout, day, "a.jsonl", event(1, day), event(2, day))
    assert {r.dt for r in refresh_changed(spark, layout)} == {*DAYS[:2]}
    before = stamps(spark, layout)
    land(layout, DAYS[1], "b.jsonl", event(3, DAYS[1], user=2))
    land(layout, DAYS[2], "a.jsonl", event(9, DAYS[2]))
    assert {r.dt for r in refresh_changed(spark, layout)} == {*DAYS[1:]}
    assert totals(spark, layout) == {DAYS[0]: (2, 1), DAYS[1]: (3, 2), DAYS[2]: (1, 1)}
    after = stamps(spark, layout)
    assert all((after[k] == before[k]) == (k[0] == DAYS[0]) for k in before)
    assert refresh_changed(spark, layout) == [] and stamps(spark, layout) == after


@pytest.mark.parametrize("step", ["refresh", "replace_dates"])
def test_a_stop_before_the_ledger_is_written_repeats_the_date(spark, tmp_root, monkeypatch, step):
    layout = Layout(tmp_root)
    land(layout, DAYS[0], "a.jsonl", event(1, DAYS[0]))
    refresh_changed(spark, layout)
    land(layout, DAYS[0], "b.jsonl", event(2, DAYS[0]))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(changed_dates, step, stop)
        with pytest.raises(KeyboardInterrupt):
            refresh_changed(spark, layout)
    assert {r.dt for r in refresh_changed(spark, layout)} == {DAYS[0]}
    assert totals(spark, layout) == {DAYS[0]: (2, 1)} and refresh_changed(spark, layout) == []


def land_late(layout: Layout) -> None:
    land(layout, DAYS[0], "a.jsonl", event(1, DAYS[0]), event(2, DAYS[0]))
    late = [event(2, DAYS[0], user=7), event(3, DAYS[0], user=7), event(3, DAYS[0], user=7), event(4, "2025-10-31")]
    wrong = [event(5, "2025-11-3"), event(6, "2025-02-30"), event(7, DAYS[0], event_type="View"), event(8, DAYS[0], user=None), event(9, None)]
    land(layout, DAYS[1], "a.jsonl", event(1, DAYS[1]), *late, *wrong)
    land(layout, DAYS[2], "a.jsonl", event(1, DAYS[2]), event(3, DAYS[0], user=7))


WANT = {DAYS[0]: (3, 2), DAYS[1]: (1, 1), DAYS[2]: (1, 1), "2025-10-31": (1, 1)}


def test_late_events_join_their_date(spark, tmp_root):
    layout = Layout(tmp_root)
    land_late(layout)
    jobs.backfill(spark, layout)
    before = stamps(spark, layout)
    assert recover_late_events(spark, layout) == {DAYS[0]: 1, "2025-10-31": 1}
    after = stamps(spark, layout)
    assert totals(spark, layout) == WANT and {k: after[k] for k in before} == before
    audit = read_audit(spark, layout.audit).where("job = 'recover'")
    assert {(r.dt, r.recovered) for r in audit.collect()} == {(DAYS[0], 1), ("2025-10-31", 1)}
    assert recover_late_events(spark, layout) == {} and stamps(spark, layout) == after
    assert {r.status for r in jobs.aggregate(spark, layout, WANT)} == {"skipped"}


@pytest.mark.parametrize("step", ["curated_events", "append_audit", "mark_dates_complete", "aggregate"])
def test_recovery_continues_after_a_stop(spark, tmp_root, monkeypatch, step):
    layout = Layout(tmp_root)
    land_late(layout)
    jobs.backfill(spark, layout)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(late_recovery, step, stop)
        with pytest.raises(KeyboardInterrupt):
            recover_late_events(spark, layout)
    recover_late_events(spark, layout)
    assert totals(spark, layout) == WANT and len(stamps(spark, layout)) == 6


def test_dates_still_to_be_curated_are_left_to_their_refresh(spark, tmp_root):
    layout = Layout(tmp_root)
    land_late(layout)
    jobs.refresh(spark, layout, DAYS[1:])
    assert recover_late_events(spark, layout) == {"2025-10-31": 1}
    jobs.refresh(spark, layout, DAYS[:1])
    assert recover_late_events(spark, layout) == {DAYS[0]: 1} and totals(spark, layout) == WANT
