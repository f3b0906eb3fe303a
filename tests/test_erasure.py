"""Erasing a user from raw lines and tables; all lines are made up."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dayledger.functions.erase_lines import may_name_user, without_user
from dayledger.plans import erasure, jobs
from dayledger.plans.erasure import erase_user
from dayledger.plans.layout import Layout

U = 1000007
SAME, GONE = object(), None

LINES = {
    '{"event_id": 1, "user_id": 1000007}': GONE,
    '{"event_id": 1, "user_id": "1000007"}': GONE,
    '{"event_id": 1, "user_id": 1000007.0, "context": {"a": "}{"}}': GONE,
    '{"event_id": 1, "user_id": 1.000007e6}': GONE,
    '{"event_id": 1, "User_Id": " 1000007 "}': GONE,
    '{"event_id": 1, "user_id": 10000071}': SAME,
    '{"event_id": 1000007, "user_id": 7, "note": "user_id: 1000007 }{ "}': SAME,
    '{"event_id": 1, "user_id": null, "ref": {"user_id": 1000007}}': SAME,
    '{"event_id": 1, "user_id": 1000007': GONE,
    '{"event_id": 1, "user_id": "1000007", "event_ty': GONE,
    '{"event_id": 1, "user_id": 10000071, "event_ty': SAME,
    '{"event_id": 1000007, "user_id"': SAME,
    '{"user_id": 1000007}{"user_id": 5}': GONE,
    '{"user_id": 5, "t": "}{"} {"user_id": 1000007}': '{"user_id": 5, "t": "}{"}',
    '[{"user_id": 1000007}, {"user_id": 5, "event_ts": 1762135.25, "t": "a\\"b"}, {"user_id": 5}]': '[{"user_id":5,"event_ts":1762135.25,"t":"a\\"b"},{"user_id":5}]',
    '[{"user_id": 5}, {"user_id": 10000071}]': SAME,
    '[{"user_id": "1000007"}]': GONE,
    "": SAME,
    "1000007": SAME,
    "<html> 1000007": SAME,
    '{"user_id": 5, "t": "' + '\\"1000007' * 20_000 + '"}': SAME,
}


def test_lines(spark):
    line = F.col("line")
    kept = F.when(may_name_user(line, U), without_user(line, U)).otherwise(line)
    rows = spark.createDataFrame([*enumerate(LINES)], "i int, line string").select("i", kept.alias("kept")).collect()
    for (line, want), row in zip(LINES.items(), sorted(rows), strict=True):
        assert row.kept == (line if want is SAME else want), line[:80]


def land(layout: Layout, day: str, users: list[int]) -> None:
    folder = Path(layout.raw) / f"dt={day}"
    folder.mkdir(parents=True, exist_ok=True)
    rows = [{"event_id": i, "user_id": u, "event_type": "view", "event_ts": 1.0, "event_date": day} for i, u in enumerate(users)]
    shared = {"event_id": 0, "user_id": users[-1], "event_type": "view", "event_ts": 2.0, "event_date": day}
    (folder / "a.jsonl").write_text("\n".join(map(json.dumps, [*rows, shared])))


@pytest.mark.parametrize("step", [None, "_replace_raw", "refresh"])
def test_a_user_leaves_all_tables(spark, tmp_root, monkeypatch, step):
    layout = Layout(tmp_root)
    days = ["2025-11-03", "2025-11-04", "2025-11-05"]
    for day, users in zip(days, ([U, 2, U, 3], [2, 3, 10000071], [U, U]), strict=True):
        land(layout, day, users)
    jobs.backfill(spark, layout)
    other = jobs.read_curated(spark, layout, days[1:2]).collect()
    if step:

        def stop(*args, **kwargs):
            if step == "_replace_raw":  # the folder went, and its new files never came
                (Path(layout.raw) / f"dt={days[0]}" / "a.jsonl").unlink()
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            patch.setattr(erasure, step, stop)
            with pytest.raises(KeyboardInterrupt):
                erase_user(spark, layout, U)
    assert {r.dt for r in erase_user(spark, layout, U)} == {days[0], days[2]}
    metrics = {r.event_date: (r.total_events, r.dau) for r in jobs.read_daily_metrics(spark, layout).collect()}
    # Event 0 of the first day has a copy under another user.
    assert metrics == {days[0]: (3, 2), days[1]: (3, 3), days[2]: (0, 0)}
    assert jobs.read_curated(spark, layout, days[1:2]).collect() == other
    assert str(U) not in "".join(p.read_text().replace("10000071", "") for p in Path(layout.raw).rglob("part*"))
    assert erase_user(spark, layout, U) == []
