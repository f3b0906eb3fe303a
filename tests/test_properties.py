"""Operators against a plain-Python brute force on random small raw inputs.

Inputs mix nulls, NaN timestamps, repeated keys with differing payloads,
wrong dates and wrong letter case, and come in a random row order.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dayledger.operators import metrics, quality
from dayledger.operators.dedup import dedup_events
from dayledger.operators.validation import valid_events
from dayledger.schemas import RAW_COLUMNS

DATES = ["2024-01-01", "2024-01-02"]
ALLOWED = {"click", "view", "purchase"}
SCHEMA = "dt string, event_id bigint, user_id bigint, event_type string, event_ts double, event_date string"

row = st.builds(
    lambda dt, eid, uid, typ, ts, date: (dt, eid, uid, typ, ts, dt if date == "same" else date),
    st.sampled_from(DATES),
    st.sampled_from([None, 1, 2, 3, -4]),
    st.sampled_from([None, 0, 7, 8]),
    st.sampled_from([None, "click", "view", "purchase", "Click", "view ", ""]),
    st.sampled_from([None, 1.0, 2.5, math.nan, 0.0]),
    st.sampled_from(["same", "same", "same", None, "2024-1-1", "2024-01-02"]),
)


def _valid(r):
    dt, eid, uid, typ, ts, date = r
    return eid is not None and uid is not None and ts is not None and date == dt and typ in ALLOWED


def _order(r):
    ts = r[4]
    return ((1, 0.0) if math.isnan(ts) else (0, ts), r[2], r[3])


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _brute(rows):
    valid = [r for r in rows if _valid(r)]
    groups = defaultdict(list)
    for r in valid:
        groups[(r[0], r[1])].append(r)
    survivors = {k: min(g, key=_order) for k, g in groups.items()}
    return valid, groups, survivors


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=30))
def test_operators_match_brute_force(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA).repartition(3)
    valid, groups, survivors = _brute(rows)

    got_valid = sorted(tuple(_key(v) for v in r) for r in valid_events(raw).select(*RAW_COLUMNS).collect())
    assert got_valid == sorted(tuple(_key(v) for v in r) for r in valid)

    curated = dedup_events(valid_events(raw))
    got = {(r.dt, r.event_id): tuple(_key(v) for v in r) for r in curated.select(*RAW_COLUMNS).collect()}
    assert got == {k: tuple(_key(v) for v in s) for k, s in survivors.items()}

    stats = {r.dt: tuple(r)[1:] for r in quality.ingest_stats(raw).collect()}
    for dt in {r[0] for r in rows}:
        n_raw = sum(1 for r in rows if r[0] == dt)
        n_valid = sum(1 for r in valid if r[0] == dt)
        n_dedup = sum(1 for k in groups if k[0] == dt)
        rate = (n_valid - n_dedup) / n_valid if n_valid else 0.0
        assert stats[dt] == (n_raw, n_valid, n_dedup, n_valid - n_dedup, rate)

    dates = spark.createDataFrame([(d,) for d in {r[0] for r in rows}], "dt string")
    daily = {r.event_date: (r.total_events, r.dau) for r in metrics.daily_metrics(curated, dates).collect()}
    for dt in {r[0] for r in rows}:
        surv = [s for k, s in survivors.items() if k[0] == dt]
        assert daily[dt] == (len(surv), len({s[2] for s in surv}))

    by_type = {(r.event_date, r.event_type): r.events for r in metrics.events_by_type(curated).collect()}
    want = defaultdict(int)
    for s in survivors.values():
        want[(s[0], s[3])] += 1
    assert by_type == dict(want)

    conflicts = {(r.dt, r.event_id): (r.copies, r.payloads, r.users)
                 for r in quality.conflicting_duplicates(valid_events(raw)).collect()}
    want_conflicts = {}
    for k, g in groups.items():
        payloads = {(r[2], r[3], _key(r[4])) for r in g}
        if len(payloads) > 1:
            want_conflicts[k] = (len(g), len(payloads), len({r[2] for r in g}))
    assert conflicts == want_conflicts

    rejects = {r.dt: r for r in quality.reject_counts_by_rule(raw).collect()}
    for dt, r in rejects.items():
        assert r.missing_required + r.wrong_date + r.bad_type + r.valid == r.raw
        assert r.valid == sum(1 for x in valid if x[0] == dt)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30), st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_row_order_or_partitions(spark, rows, parts):
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(parts)
    for f in (lambda df: dedup_events(valid_events(df)), quality.ingest_stats):
        left = sorted(tuple(_key(v) for v in r) for r in f(a).collect())
        right = sorted(tuple(_key(v) for v in r) for r in f(b).collect())
        assert left == right
