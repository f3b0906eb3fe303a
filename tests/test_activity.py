"""Sessions and returns of made-up users against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from dayledger.operators.activity import purchase_funnel, user_retention, user_sessions
from dayledger.operators.dedup import dedup_events

EVENTS = "dt string, event_id bigint, user_id bigint, event_type string, event_ts double"


def made_up_events() -> list[tuple]:
    """User 1 has most rows, in sessions over many slices; others are odd or rare."""
    draw = random.Random(4)
    rows, at = [], 1_762_000_000.0
    for i in range(1500):
        at += draw.choice([1, 60, 899, 900, 901, 1799.5, 1800, 1800.25, 4000]) if draw.random() < 0.3 else draw.random() * 200
        rows.append((i, 1, at))
    rows += [(i, draw.randint(-3, 6), 1_762_000_000 + draw.random() * 500_000) for i in range(2000, 2300)]
    rows += [(3000, 0, float("nan")), (3001, 0, float("inf")), (3002, 0, 0.0), (3003, 0, -1.5), (3004, 0, 1e300), (3005, 0, -1e300)]
    # Copies: the same row again, with another time nearby, far away, and under another user.
    rows += [rows[7], (8, 1, rows[8][2] + 1), (9, 1, rows[900][2]), (10, 5, rows[10][2])]
    kinds = ["click", "view", "purchase"]
    return [(f"2025-11-{1 + i % 5:02d}", i, user, kinds[i % 3], ts) for i, user, ts in rows]


def test_sessions_against_plain_python(spark):
    rows = made_up_events()
    users = defaultdict(list)
    for _, event, user, kind, ts in rows:
        if abs(ts) < float("inf"):
            users[user].append((ts, event, kind))
    want = []
    for user, events in users.items():
        events.sort()
        sessions = [[events[0]]]
        for before, event in zip(events, events[1:], strict=False):
            if event[0] - before[0] > 1800:
                sessions.append([])
            sessions[-1].append(event)
        for s in sessions:
            want.append((user, s[0][0], s[-1][0], len({e for _, e, _ in s}), len({e for _, e, k in s if k == "purchase"})))
    assert max(w[2] - w[1] for w in want) > 10_000
    for frame in (spark.createDataFrame(rows, EVENTS), spark.createDataFrame(rows[::-1] + rows, EVENTS).repartition(7)):
        assert sorted(tuple(r) for r in user_sessions(frame).collect()) == sorted(want)


def test_sessions_read_the_events_once(spark):
    sessions = user_sessions(spark.createDataFrame(made_up_events(), EVENTS))
    sessions.collect()
    assert "ReusedExchange" in sessions._jdf.queryExecution().executedPlan().toString()


def test_steps_to_a_purchase_deduplicate_once(spark):
    events = spark.createDataFrame(made_up_events(), EVENTS)
    steps = purchase_funnel(dedup_events(events), events)
    steps.collect()
    assert "ReusedExchange" in steps._jdf.queryExecution().executedPlan().toString()


def test_returns_against_plain_python(spark):
    draw = random.Random(9)
    first = date(2025, 10, 28)
    days = {user: {first + timedelta(draw.randint(0, 40)) for _ in range(draw.randint(1, 9))} for user in range(-20, 80)}
    rows = [(str(day), 1, user, "view", 0.0) for user, active in days.items() for day in active for _ in range(1 + user % 3)]
    cohorts: dict = defaultdict(lambda: defaultdict(int))
    for active in days.values():
        for day in active:
            cohorts[min(active)][(day - min(active)).days] += 1
    want = {(str(c), n, back[0], k, k / back[0]) for c, back in cohorts.items() for n, k in back.items()}
    frame = spark.createDataFrame([*rows, ("no-date", 1, 5, "view", 0.0)], EVENTS)
    result = user_retention(frame)
    assert {tuple(r) for r in result.collect()} == want and result.count() == len(want)
    assert result.where("days_after = 0").agg(F.sum("cohort_users")).first()[0] == len(days)


def test_steps_to_a_purchase_against_plain_python(spark):
    draw = random.Random(3)
    kinds = ["click", "view", "purchase"]
    # Few different times, so that many are equal; user 0 has most rows.
    rows = [(f"2025-11-0{draw.randint(1, 3)}", i, draw.choice([0, *range(-30, 60)]), draw.choice(kinds), float(draw.randint(0, 9))) for i in range(900)]
    rows += [("2025-11-01", 1000 + i, 0, "click", draw.choice([-1.0, 20.0])) for i in range(300)]
    rows += [("2025-11-04", i, 1, kind, ts) for i, (kind, ts) in enumerate([("click", 0.0), ("view", 1.0), ("click", 2.0), ("purchase", 3.0), ("click", 4.0)])]
    rows += [("2025-11-05", i, 1, kind, ts) for i, (kind, ts) in enumerate([("click", 0.0), ("view", 1.0), ("purchase", 3.0), ("click", 4.0)])]
    rows += [("2025-11-06", 1, 1, "view", float("nan")), ("2025-11-06", 2, 1, "click", float("inf"))]
    want = {}
    for day in (f"2025-11-0{n}" for n in range(1, 8)):
        users = defaultdict(lambda: defaultdict(list))
        for dt, _, user, kind, ts in rows:
            if dt == day and abs(ts) < float("inf"):
                users[user][kind].append(ts)
        viewed = [u for u in users.values() if u["view"]]
        then = [[c for c in u["click"] if any(v < c for v in u["view"])] for u in viewed]
        bought = [any(c < p for c in clicks for p in u["purchase"]) for u, clicks in zip(viewed, then, strict=True)]
        want[day] = (len(viewed), sum(map(bool, then)), sum(bought))
    assert want["2025-11-04"] == (1, 1, 1) and want["2025-11-05"] == (1, 1, 0) and want["2025-11-06"] == (0, 0, 0)
    dates = spark.createDataFrame([(day,) for day in want], "dt string")
    result = purchase_funnel(spark.createDataFrame(rows, EVENTS), dates).collect()
    assert {r.event_date: (r.viewed, r.clicked, r.purchased) for r in result} == want and len(result) == len(want)


def test_no_events(spark):
    none = spark.createDataFrame([], EVENTS)
    assert purchase_funnel(none, none).collect() == []
    assert user_sessions(none).collect() == [] and user_retention(none).collect() == []
