"""Date ranges, shared users and delays from stored daily summaries against plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from dayledger.plans.audit_log import read_audit, refresh_records
from dayledger.plans.erasure import erase_user
from dayledger.plans.jobs import JobFailed, ingest, refresh
from dayledger.plans.layout import Layout
from dayledger.plans.returning_users import build_set_sketches, shared_users
from dayledger.plans.user_sets import build_user_sets, users_between, users_of_all_ranges
from dayledger.sources.raw import write_raw_jsonl

RAW = "dt string, event_id bigint, user_id bigint, event_type string, event_ts double, event_date string"
ODD_USERS = [0, -1, -64, -65, 63, 64, 2**63 - 1, -(2**63)]


def made_up_users() -> dict[str, set[int]]:
    """Users of dates with gaps between them; one date has none."""
    draw = random.Random(3)
    days = [str(date(2025, 10, 25) + timedelta(n)) for n in (0, 1, 2, 5, 6, 9, 14, 15, 30)]
    users = {d: {draw.randint(-150, 250) for _ in range(120)} | {*draw.sample(ODD_USERS, 4)} for d in days}
    return users | {days[3]: set()}


def land(spark, layout: Layout, users: dict[str, set[int]]) -> None:
    rows = [(d, i, u, "view", 1.0, d) for d, of_day in users.items() for i, u in enumerate([*of_day, *of_day])]
    rows += [(d, 1, None, "view", 1.0, d) for d in users]
    write_raw_jsonl(spark.createDataFrame(rows, RAW), layout.raw)


def test_users_of_ranges_and_of_both_weeks(spark, tmp_root):
    layout, users = Layout(tmp_root), made_up_users()

    def check() -> None:
        ranges = {(a, b): len(set().union(*(u for d, u in users.items() if a <= d <= b))) for a in users for b in users if a <= b}
        assert {(r.from_dt, r.to_dt): r.users for r in users_of_all_ranges(spark, layout).collect()} == ranges
        for (first, last), n in [*ranges.items()][::17]:
            assert users_between(spark, layout, first, last) == n
        want = []
        for d in sorted(users):
            age = {other: (date.fromisoformat(d) - date.fromisoformat(other)).days for other in users}
            now = set().union(*(users[o] for o in users if 0 <= age[o] < 7))
            before = set().union(*(users[o] for o in users if 7 <= age[o] < 14))
            want.append((d, len(now), len(before), len(now & before)))
        assert sorted(tuple(r) for r in shared_users(spark, layout).collect()) == want

    land(spark, layout, users)
    ingest(spark, layout, users)
    build_user_sets(spark, layout, users)
    build_set_sketches(spark, layout, users)
    check()
    # One date is curated again with other users, and then a user is erased.
    changed = sorted(users)[1]
    users[changed] = {5, 6, 7000}
    land(spark, layout, {changed: users[changed]})
    ingest(spark, layout, [changed], force=True)
    build_user_sets(spark, layout, [changed])
    build_set_sketches(spark, layout, [changed])
    check()
    erase_user(spark, layout, 7000)
    users[changed] = {5, 6}
    check()


def test_refreshes_are_recorded_with_both_jobs(spark, tmp_root):
    layout = Layout(tmp_root)
    day, missing = "2025-11-01", "2024-02-29"
    land(spark, layout, {day: {1, 2, 3}})
    for force in (False, False, True):
        try:
            refresh(spark, layout, [day, missing], force=force)
        except JobFailed as failed:
            assert missing in str(failed)
    audit = read_audit(spark, layout.audit)
    records = refresh_records(audit)
    counts = (7, 6, 6, 0.0)
    assert sorted(tuple(r)[:-1] for r in records.drop("error").where("status = 'success'").collect()) == [
        (day, 1, "success", True, "success", *counts, "success"),
        (day, 2, "success", False, "skipped", None, None, None, None, "skipped"),
        (day, 3, "success", True, "success", *counts, "success"),
    ]
    failed = records.where("status = 'failed'").collect()
    assert [r.run for r in failed] == [1, 2, 3]
    assert all("not found" in r.error and r[3:10] == (None,) * 7 for r in failed)
    of_day = audit.where(audit.dt == day).groupBy("run_id").count().collect()
    assert [r["count"] for r in of_day] == [3, 3, 3]
