"""Day and backfill jobs: skips, forced rebuilds, empty days, failures, audit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dayledger.operators import metrics, quality
from dayledger.operators.dedup import dedup_events
from dayledger.operators.validation import valid_events
from dayledger.plans import jobs
from dayledger.plans.audit_log import read_audit
from dayledger.plans.consistency import reconcile_layout
from dayledger.plans.layout import Layout
from dayledger.plans.reports import landing_log
from dayledger.schemas import RAW_COLUMNS
from dayledger.sources.raw import parse_raw_lines
from dayledger.sources.storage import partition_path

DAYS = ["2025-11-03", "2025-11-04", "2025-11-05"]


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return landing_log(spark, f"{data_dir}/sf0.001").where(F.col("dt").isin(DAYS)).cache()


def _land(lines, root):
    lines.select("dt", "line").write.mode("overwrite").partitionBy("dt").text(root)


@pytest.fixture
def layout(tmp_root, lines):
    lay = Layout(os.path.join(tmp_root, "data"))
    _land(lines, lay.raw)
    return lay


def _expected(lines):
    records = parse_raw_lines(lines).select(*RAW_COLUMNS)
    curated = dedup_events(valid_events(records))
    return records, curated


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_backfill_matches_operators_and_is_consistent(spark, layout, lines):
    jobs.backfill(spark, layout)
    records, curated = _expected(lines)
    cols = ["dt", "event_id", "user_id", "event_type", "event_ts", "event_date"]
    assert _rows(jobs.read_curated(spark, layout), *cols) == _rows(curated, *cols)
    assert _rows(jobs.read_daily_metrics(spark, layout), "event_date", "total_events", "dau") == _rows(
        metrics.daily_metrics(curated), "event_date", "total_events", "dau"
    )
    assert jobs.read_curated(spark, layout).select("ingested_at").distinct().count() == 1
    assert all(r.ok for r in reconcile_layout(spark, layout).collect())
    audit = read_audit(spark, layout.audit)
    stats = {r.dt: r for r in quality.ingest_stats(records).collect()}
    for r in audit.where("job = 'ingest'").collect():
        s = stats[r.dt]
        assert (r.status, r.raw, r.valid, r.dedup, r.dup_rate) == ("success", s.raw, s.valid, s.dedup, s.dup_rate)
    assert audit.where("job = 'pipeline' AND status = 'success'").count() == len(DAYS)


def test_rerun_skips_and_keeps_history(spark, layout):
    jobs.backfill(spark, layout)
    first = _rows(jobs.read_curated(spark, layout), "dt", "event_id", "ingested_at")
    results = jobs.backfill(spark, layout)
    assert {(r.job, r.status, r.reason) for r in results} == {
        ("ingest", "skipped", "curated_exists"),
        ("aggregate", "skipped", "metrics_exist"),
    }
    assert _rows(jobs.read_curated(spark, layout), "dt", "event_id", "ingested_at") == first
    audit = read_audit(spark, layout.audit)
    assert audit.where("job = 'ingest' AND status = 'success'").count() == len(DAYS)
    assert audit.where("job = 'ingest' AND status = 'skipped'").count() == len(DAYS)


def test_forced_day_rebuilds_only_that_day(spark, layout):
    jobs.backfill(spark, layout)
    before = {r.dt: r.ingested_at for r in jobs.read_curated(spark, layout).select("dt", "ingested_at").distinct().collect()}
    jobs.refresh(spark, layout, [DAYS[1]], force=True)
    after = {r.dt: r.ingested_at for r in jobs.read_curated(spark, layout).select("dt", "ingested_at").distinct().collect()}
    assert after[DAYS[0]] == before[DAYS[0]] and after[DAYS[2]] == before[DAYS[2]]
    assert after[DAYS[1]] > before[DAYS[1]]
    assert jobs.read_curated(spark, layout).groupBy("dt", "event_id").count().where("count > 1").count() == 0


def test_empty_day_clears_old_rows(spark, layout, lines):
    jobs.backfill(spark, layout)
    day = DAYS[2]
    # Made-up replacement raw data: records that all fail validation.
    junk = spark.createDataFrame([(day, '{"event_id": 1, "event_type": "Click"}'), (day, "not json")], "dt string, line string")
    junk.select("line").write.mode("overwrite").text(partition_path(layout.raw, day))
    jobs.refresh(spark, layout, [day], force=True)
    daily = {r.event_date: r for r in jobs.read_daily_metrics(spark, layout).collect()}
    assert tuple(daily[day]) == (day, 0, 0)
    assert jobs.read_curated(spark, layout, [day]).count() == 0
    assert jobs.read_events_by_type(spark, layout, [day]).count() == 0
    assert jobs.read_curated(spark, layout, [DAYS[0]]).count() > 0
    last = read_audit(spark, layout.audit).where(f"job = 'ingest' AND dt = '{day}'").orderBy(F.desc("written_at_utc")).first()
    assert (last.status, last.raw, last.valid, last.dedup, last.dup_rate) == ("success", 2, 0, 0, 0.0)


def test_missing_raw_fails_with_audit(spark, layout):
    with pytest.raises(FileNotFoundError):
        jobs.ingest(spark, layout, ["2025-11-20"])
    row = read_audit(spark, layout.audit).where("dt = '2025-11-20'").collect()[0]
    assert row.status == "failed" and "FileNotFoundError" in row.error
    with pytest.raises(FileNotFoundError):
        jobs.aggregate(spark, layout, ["2025-11-20"])


def test_restart_after_interrupted_write(spark, layout, lines):
    jobs.refresh(spark, layout, [DAYS[0]])
    # A run stopped after its partition commit and before its marker: the
    # folder holds rows (here a made-up leftover row) but no _SUCCESS.
    cut = DAYS[1]
    spark.createDataFrame(
        [(cut, 999, 1, "view", 1.0, cut, None)],
        "dt string, event_id bigint, user_id bigint, event_type string, event_ts double, event_date string, "
        "ingested_at timestamp",
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(layout.curated)
    assert not os.path.exists(os.path.join(partition_path(layout.curated, cut), "_SUCCESS"))
    jobs.backfill(spark, layout)
    _, curated = _expected(lines)
    assert _rows(jobs.read_curated(spark, layout), "dt", "event_id") == _rows(curated, "dt", "event_id")
    kinds = {(r.dt, r.job, r.status) for r in read_audit(spark, layout.audit).collect()}
    assert (DAYS[0], "ingest", "skipped") in kinds and (cut, "ingest", "success") in kinds


def test_aggregate_day_alone_and_forced_ingest(spark, layout):
    jobs.ingest(spark, layout, [DAYS[0]])
    jobs.aggregate(spark, layout, [DAYS[0]])
    assert jobs.aggregate(spark, layout, [DAYS[0]])[0].status == "skipped"
    assert jobs.aggregate(spark, layout, [DAYS[0]], force=True)[0].status == "success"
    by_type = jobs.read_events_by_type(spark, layout, [DAYS[0]]).collect()
    daily = jobs.read_daily_metrics(spark, layout, [DAYS[0]]).collect()[0]
    assert sum(r.events for r in by_type) == daily.total_events


def test_generated_raw_day_flows_through_refresh(spark, tmp_root):
    layout = Layout(os.path.join(tmp_root, "generated"))
    jobs.generate(spark, layout, "2024-01-01", 50_000)
    jobs.refresh(spark, layout, ["2024-01-01"])
    daily = jobs.read_daily_metrics(spark, layout).collect()[0]
    assert daily.total_events == 49_383
    stats = read_audit(spark, layout.audit).where("job = 'ingest'").collect()[0]
    assert (stats.raw, stats.valid, stats.dedup) == (50_000, 50_000, 49_383)
    gen = read_audit(spark, layout.audit).where("job = 'generate'").collect()[0]
    assert (gen.status, gen.events_requested) == ("success", 50_000)


def test_refresh_does_what_its_plan_says(spark, layout):
    jobs.refresh(spark, layout, [DAYS[0]])
    jobs.ingest(spark, layout, [DAYS[1]])
    wanted = DAYS + ["2025-11-20"]
    plan = {(r.dt, r.job): r.action for r in jobs.plan_refresh(spark, layout, wanted).where("NOT forced").collect()}
    assert plan[(DAYS[0], "ingest")] == "skip" and plan[(DAYS[0], "aggregate")] == "skip"
    assert plan[(DAYS[1], "ingest")] == "skip" and plan[(DAYS[1], "aggregate")] == "run"
    assert plan[(DAYS[2], "ingest")] == "run" and plan[("2025-11-20", "aggregate")] == "not_reached"
    before = read_audit(spark, layout.audit).count()
    with pytest.raises(jobs.JobFailed):
        jobs.refresh(spark, layout, wanted)
    rows = read_audit(spark, layout.audit).orderBy("written_at_utc").collect()[before:]
    done = {(r.dt, r.job): r.status for r in rows if r.job in ("ingest", "aggregate")}
    status = {"run": "success", "skip": "skipped", "fail": "failed"}
    for (d, job), action in plan.items():
        if action == "not_reached":
            assert (d, job) not in done
        else:
            assert done[(d, job)] == status[action]


def test_listing_of_own_layout_gives_the_same_plan(spark, layout):
    import datetime as dt_

    from dayledger.operators import completeness

    jobs.refresh(spark, layout, [DAYS[0]])
    jobs.ingest(spark, layout, [DAYS[1]])
    files = []
    for folder in (layout.curated, layout.daily_metrics, layout.events_by_type):
        for base, _, names in os.walk(folder):
            for n in names:
                p = os.path.join(base, n)
                files.append((p, os.path.getsize(p), dt_.datetime.fromtimestamp(os.path.getmtime(p))))
    listing = spark.createDataFrame(files, "path string, size_bytes bigint, modified_at timestamp")
    states = completeness.folder_states(listing)
    done = {(r.dt, r.table) for r in states.where("complete").collect()}
    assert {(DAYS[0], "curated"), (DAYS[0], "daily_metrics"), (DAYS[0], "events_by_type"), (DAYS[1], "curated")} <= done
    dates = spark.createDataFrame([(d,) for d in DAYS], "dt string")
    raw = spark.createDataFrame([(d,) for d in DAYS], "dt string")
    from_listing = sorted(tuple(r) for r in completeness.refresh_actions(dates, raw, states).collect())
    assert from_listing == sorted(tuple(r) for r in jobs.plan_refresh(spark, layout, DAYS).collect())


def test_several_dates_becoming_empty_at_once(spark, layout):
    jobs.backfill(spark, layout)
    # Made-up replacement raw data for two dates: nothing in it is valid.
    for day in DAYS[1:]:
        spark.createDataFrame([("not json",)], "line string").write.mode("overwrite").text(partition_path(layout.raw, day))
    jobs.refresh(spark, layout, DAYS, force=True)
    daily = {r.event_date: tuple(r) for r in jobs.read_daily_metrics(spark, layout).collect()}
    assert daily[DAYS[1]] == (DAYS[1], 0, 0) and daily[DAYS[2]] == (DAYS[2], 0, 0)
    assert daily[DAYS[0]][1] > 0
    assert jobs.read_curated(spark, layout, DAYS[1:]).count() == 0
    assert jobs.read_events_by_type(spark, layout, DAYS[1:]).count() == 0
