"""Completeness of daily totals over time, against plain Python."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, time, timedelta

from dayledger.operators.quality import metrics_maturity


def test_totals_by_days_after(spark):
    draw = random.Random(8)
    first = date(2025, 11, 1)
    midnight = datetime(2025, 11, 1, tzinfo=UTC)
    rows = []
    for i in range(400):
        day = draw.randint(0, 3)
        at = midnight + timedelta(days=day + draw.choice([-1, 0, 0, 1, 2, 7, 8]), hours=draw.choice([0, 5, 23.9999]))
        rows.append((str(first + timedelta(day)), i % 250, at))
    rows += [("no-date", 1, midnight), *rows[:50]]
    days = [*(str(first + timedelta(n)) for n in range(5)), "no-date"]
    want = {}
    for day in days:
        seen: dict = {}
        for dt, event, at in rows:
            if dt == day:
                seen[event] = min(at, seen.get(event, at))
        for n in range(8):
            end = datetime.combine(date.fromisoformat(day), time(), UTC) + timedelta(n + 1) if day != "no-date" else None
            landed = sum(at < end for at in seen.values()) if end else 0
            want[day, n] = (landed, landed / len(seen) if seen else None)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            valid = spark.createDataFrame(rows, "dt string, event_id bigint, landed_at timestamp")
            result = metrics_maturity(valid, spark.createDataFrame([(d,) for d in days], "dt string")).collect()
            assert {(r.dt, r.days_after): (r.total_events, r.share) for r in result} == want and len(result) == len(want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
