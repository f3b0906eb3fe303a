"""Table-level jobs: curate dates, build their metrics, refresh, backfill.

Every job takes a set of dates, so the same plan curates one day or a whole
backfill in a single scan and a single shuffle. Finished dates are skipped
unless forced: a date is complete when its folder holds the ``_SUCCESS``
marker, which is written only after its data is in place. Each run appends
one audit row per date with its status, counts, elapsed time and error.

The caller owns the Spark session; the jobs never set a master, change
session settings or stop the session.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.operators.curation import curated_events
from dayledger.operators.dedup import dedup_events
from dayledger.operators.metrics import daily_metrics_by_dt, events_by_type_by_dt
from dayledger.operators.validation import is_valid
from dayledger.plans.audit_log import append_audit, audit_row, utc_now
from dayledger.plans.layout import Layout
from dayledger.schemas import (
    CURATED_SCHEMA,
    DAILY_METRICS_SCHEMA,
    EVENTS_BY_TYPE_SCHEMA,
)
from dayledger.sources.raw import read_raw_jsonl
from dayledger.sources.storage import completed_dates, has_data_files
from dayledger.sources.tables import mark_dates_complete, read_dated_table, replace_dates

SUCCESS = "success"
SKIPPED = "skipped"
FAILED = "failed"


@dataclass
class DateResult:
    """Outcome of one job for one date."""

    dt: str
    job: str
    status: str
    counts: dict[str, Any] = field(default_factory=dict)
    reason: str | None = None
    error: str | None = None


class JobFailed(Exception):
    """Raised after the audit rows of a failed run are written."""

    def __init__(self, message: str, results: list[DateResult]):
        super().__init__(message)
        self.results = results


def _validate_dates(dates: Iterable[str]) -> list[str]:
    import datetime as _dt

    out = sorted(set(dates))
    for d in out:
        _dt.date.fromisoformat(d)
    return out


def is_date(text: str) -> bool:
    try:
        return bool(_validate_dates([text]))
    except ValueError:
        return False


def _date_frame(spark: SparkSession, dates: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "dt string")


# ---------------------------------------------------------------- ingest


def ingest(
    spark: SparkSession,
    layout: Layout,
    dates: Iterable[str],
    force: bool = False,
    raise_on_failure: bool = True,
    run_id: str | None = None,
) -> list[DateResult]:
    """Curate raw dates into the curated table.

    Per date: fails with ``FileNotFoundError`` when the raw folder is missing;
    else skips when the date is complete and ``force`` is false; else reads
    the raw JSON Lines with the fixed schema, validates, deduplicates by
    ``event_id``, stamps one ``ingested_at`` for the run and replaces the
    date. All dates to run share one scan and one shuffle.

    The audit rows are appended before the dates are marked complete, so a
    stop at any point leaves either a date to run again or its full record.
    """
    dates = _validate_dates(dates)
    run_id = run_id or uuid.uuid4().hex
    t0 = time.time()
    started = utc_now()
    complete = completed_dates(spark, layout.curated)
    results: list[DateResult] = []
    audit: list[dict[str, Any]] = []
    to_run: list[str] = []
    for d in dates:
        raw_path = layout.partition(layout.raw, d)
        if not has_data_files(spark, raw_path):
            err = repr(FileNotFoundError(f"Raw folder not found or without files: {raw_path}"))
            results.append(DateResult(d, "ingest", FAILED, error=err))
            audit.append(
                audit_row(run_id=run_id, dt=d, job="ingest", status=FAILED, error=err, forced=force,
                          elapsed_seconds=0.0, input_path=raw_path)
            )
        elif not force and d in complete:
            results.append(DateResult(d, "ingest", SKIPPED, reason="curated_exists"))
            audit.append(
                audit_row(run_id=run_id, dt=d, job="ingest", status=SKIPPED, reason="curated_exists",
                          forced=force, input_path=raw_path,
                          output_paths=[layout.partition(layout.curated, d)])
            )
        else:
            to_run.append(d)

    if to_run:
        try:
            counts = _curate_dates(spark, layout, to_run, started)
        except Exception as exc:
            elapsed = time.time() - t0
            for d in to_run:
                results.append(DateResult(d, "ingest", FAILED, error=repr(exc)))
                audit.append(
                    audit_row(run_id=run_id, dt=d, job="ingest", status=FAILED, error=repr(exc),
                              forced=force, elapsed_seconds=elapsed,
                              input_path=layout.partition(layout.raw, d))
                )
            append_audit(spark, layout.audit, audit)
            raise
        elapsed = time.time() - t0
        for d in to_run:
            c = counts[d]
            results.append(DateResult(d, "ingest", SUCCESS, counts=c))
            audit.append(
                audit_row(run_id=run_id, dt=d, job="ingest", status=SUCCESS, forced=force,
                          elapsed_seconds=elapsed, input_path=layout.partition(layout.raw, d),
                          output_paths=[layout.partition(layout.curated, d)], **c)
            )
    append_audit(spark, layout.audit, audit)
    mark_dates_complete(spark, layout.curated, to_run)
    failed = [r for r in results if r.status == FAILED]
    if failed and raise_on_failure:
        raise FileNotFoundError(f"Raw folders not found for {[r.dt for r in failed]}")
    return results


def _curate_dates(spark: SparkSession, layout: Layout, dates: list[str], started) -> dict[str, dict]:
    """Write the curated rows of ``dates``; return each date's quality counts.

    The raw JSON is parsed once: the parsed, projected records are kept
    (memory first, then local disk) for the two passes that use them, the
    per-date counts and the curated write. Lost blocks are recomputed from
    the raw files.
    """
    parsed = read_raw_jsonl(spark, layout.raw, dates).withColumn("_ok", is_valid())
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Counted from the raw records, so that rows lost in the curated write show up.
        per_id = parsed.groupBy("dt", F.when(F.col("_ok"), F.col("event_id")).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        per_date = per_id.groupBy("dt").agg(
            F.sum("n").alias("raw"),
            F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.col("n"))), F.lit(0)).alias("valid"),
            F.count("id").alias("dedup"),
        )
        stats = {r["dt"]: (r["raw"], r["valid"], r["dedup"]) for r in per_date.collect()}
        curated = curated_events(dedup_events(parsed.where("_ok").drop("_ok")), ingested_at=started)
        # After the dedup shuffle every task holds keys of every date, which
        # would write one small file per task and date. Rebalancing on dt lets
        # adaptive execution size each date's files and split a heavy date.
        curated = curated.hint("rebalance", "dt")
        empty = [d for d in dates if stats.get(d, (0, 0, 0))[1] == 0]
        replace_dates(curated, layout.curated, CURATED_SCHEMA, empty_dates=empty)
    finally:
        parsed.unpersist()
    out = {}
    for d in dates:
        raw, valid, n = stats.get(d, (0, 0, 0))
        removed = valid - n
        out[d] = {
            "raw": raw,
            "valid": valid,
            "dedup": n,
            "dup_removed": removed,
            "dup_rate": (removed / valid) if valid else 0.0,
        }
    return out


# ---------------------------------------------------------------- aggregate


def _metrics_complete(spark: SparkSession, layout: Layout, curated: dict[str, int]) -> set[str]:
    """Dates whose metrics are complete and no older than their curated rows."""
    daily = completed_dates(spark, layout.daily_metrics)
    by_type = completed_dates(spark, layout.events_by_type)
    return {d for d in daily.keys() & by_type.keys() if min(daily[d], by_type[d]) >= curated.get(d, 0)}


def outdated_metrics(spark: SparkSession, layout: Layout) -> set[str]:
    """Curated dates whose metrics are missing or older than their curated rows."""
    curated = completed_dates(spark, layout.curated)
    return curated.keys() - _metrics_complete(spark, layout, curated)


def aggregate(
    spark: SparkSession,
    layout: Layout,
    dates: Iterable[str],
    force: bool = False,
    raise_on_failure: bool = True,
    run_id: str | None = None,
) -> list[DateResult]:
    """Build daily metrics and events-by-type rows of curated dates.

    Per date: fails with ``FileNotFoundError`` when the curated date is not
    complete; else skips when both metric folders are complete and ``force``
    is false; else replaces the date in both tables and marks it complete
    only after both writes. An empty curated date gives ``(dt, 0, 0)`` and
    no per-type rows.
    """
    dates = _validate_dates(dates)
    run_id = run_id or uuid.uuid4().hex
    t0 = time.time()
    curated_done = completed_dates(spark, layout.curated)
    metrics_done = _metrics_complete(spark, layout, curated_done)
    outputs = {d: [layout.partition(layout.daily_metrics, d), layout.partition(layout.events_by_type, d)]
               for d in dates}
    results: list[DateResult] = []
    audit: list[dict[str, Any]] = []
    to_run: list[str] = []
    for d in dates:
        src = layout.partition(layout.curated, d)
        if d not in curated_done:
            err = repr(FileNotFoundError(f"Curated folder not complete: {src}"))
            results.append(DateResult(d, "aggregate", FAILED, error=err))
            audit.append(audit_row(run_id=run_id, dt=d, job="aggregate", status=FAILED, error=err,
                                   forced=force, elapsed_seconds=0.0, input_path=src))
        elif not force and d in metrics_done:
            results.append(DateResult(d, "aggregate", SKIPPED, reason="metrics_exist"))
            audit.append(audit_row(run_id=run_id, dt=d, job="aggregate", status=SKIPPED,
                                   reason="metrics_exist", forced=force, input_path=src,
                                   output_paths=outputs[d]))
        else:
            to_run.append(d)

    if to_run:
        try:
            daily = _build_metrics(spark, layout, to_run)
        except Exception as exc:
            elapsed = time.time() - t0
            for d in to_run:
                results.append(DateResult(d, "aggregate", FAILED, error=repr(exc)))
                audit.append(audit_row(run_id=run_id, dt=d, job="aggregate", status=FAILED,
                                       error=repr(exc), forced=force, elapsed_seconds=elapsed,
                                       input_path=layout.partition(layout.curated, d)))
            append_audit(spark, layout.audit, audit)
            raise
        elapsed = time.time() - t0
        for d in to_run:
            c = daily[d]
            results.append(DateResult(d, "aggregate", SUCCESS, counts=c))
            audit.append(audit_row(run_id=run_id, dt=d, job="aggregate", status=SUCCESS, forced=force,
                                   elapsed_seconds=elapsed, input_path=layout.partition(layout.curated, d),
                                   output_paths=outputs[d], **c))
    append_audit(spark, layout.audit, audit)
    mark_dates_complete(spark, layout.daily_metrics, to_run)
    mark_dates_complete(spark, layout.events_by_type, to_run)
    failed = [r for r in results if r.status == FAILED]
    if failed and raise_on_failure:
        raise FileNotFoundError(f"Curated dates not complete for {[r.dt for r in failed]}")
    return results


def _build_metrics(spark: SparkSession, layout: Layout, dates: list[str]) -> dict[str, dict]:
    curated = read_dated_table(spark, layout.curated, CURATED_SCHEMA, dates).select("dt", "user_id", "event_type")
    # One row per requested date: small by construction, kept on the driver
    # for the audit rows and written back as the daily table.
    daily_rows = daily_metrics_by_dt(curated, _date_frame(spark, dates)).collect()
    daily = spark.createDataFrame(daily_rows, DAILY_METRICS_SCHEMA)
    replace_dates(daily, layout.daily_metrics, DAILY_METRICS_SCHEMA)
    empty = [r["dt"] for r in daily_rows if r["total_events"] == 0]
    replace_dates(events_by_type_by_dt(curated), layout.events_by_type, EVENTS_BY_TYPE_SCHEMA, empty_dates=empty)
    return {r["dt"]: {"total_events": int(r["total_events"]), "dau": int(r["dau"])} for r in daily_rows}


# ---------------------------------------------------------------- refresh


def refresh(
    spark: SparkSession,
    layout: Layout,
    dates: Iterable[str],
    force: bool = False,
) -> list[DateResult]:
    """Bring dates from raw lines to metrics: curate, then build both metric tables.

    Metrics are forced for every date whose curation ran, so they never lag
    a new curation. A date whose ingest failed is not aggregated. Raw data is
    only read. Each job appends its own audit rows as it ends, and a
    ``pipeline`` row per date then records the outcome and counts of both. All
    rows of one refresh share a run id.
    """
    dates = _validate_dates(dates)
    run_id = uuid.uuid4().hex
    t0 = time.time()
    try:
        ing = ingest(spark, layout, dates, force=force, raise_on_failure=False, run_id=run_id)
        ran = [r.dt for r in ing if r.status == SUCCESS]
        skipped = [r.dt for r in ing if r.status == SKIPPED]
        agg: list[DateResult] = []
        if ran:
            agg += aggregate(spark, layout, ran, force=True, raise_on_failure=False, run_id=run_id)
        if skipped:
            agg += aggregate(spark, layout, skipped, force=force, raise_on_failure=False, run_id=run_id)
    except Exception as exc:
        elapsed = time.time() - t0
        append_audit(spark, layout.audit, [
            audit_row(run_id=run_id, dt=d, job="pipeline", status=FAILED, error=repr(exc),
                      forced=force, elapsed_seconds=elapsed) for d in dates
        ])
        raise
    elapsed = time.time() - t0
    by_date = {r.dt: r for r in ing}
    agg_by_date = {r.dt: r for r in agg}
    rows = []
    failed = []
    for d in dates:
        i, a = by_date[d], agg_by_date.get(d)
        ok = i.status != FAILED and a is not None and a.status != FAILED
        err = i.error if i.status == FAILED else (a.error if a is not None else None)
        if not ok:
            failed.append(d)
        both = {"ingest_status": i.status, "aggregate_status": a.status, **i.counts, **a.counts} if ok else {}
        rows.append(audit_row(run_id=run_id, dt=d, job="pipeline", status=SUCCESS if ok else FAILED,
                              error=None if ok else err, forced=force or i.status == SUCCESS,
                              elapsed_seconds=elapsed, input_path=layout.partition(layout.raw, d), **both))
    append_audit(spark, layout.audit, rows)
    if failed:
        raise JobFailed(f"Refresh failed for {failed}", ing + agg)
    return ing + agg


def raw_dates(spark: SparkSession, layout: Layout) -> list[str]:
    """Dates with a raw folder."""
    from dayledger.sources.storage import dated_folders

    return dated_folders(spark, layout.raw)


def backfill(spark: SparkSession, layout: Layout, force: bool = False) -> list[DateResult]:
    """Refresh every date that has raw data, in one run.

    A raw folder whose name holds no date is recorded as failed, and reported
    once all dates are done.
    """
    found = raw_dates(spark, layout)
    odd = [d for d in found if not is_date(d)]
    error = "Raw folder name holds no date"
    if odd:
        run_id = uuid.uuid4().hex
        append_audit(spark, layout.audit, [
            audit_row(run_id=run_id, dt=d, job="pipeline", status=FAILED, error=error, forced=force,
                      elapsed_seconds=0.0, input_path=layout.partition(layout.raw, d)) for d in odd
        ])
    results = refresh(spark, layout, [d for d in found if d not in odd], force=force)
    if odd:
        raise JobFailed(f"{error}: {odd}", results + [DateResult(d, "pipeline", FAILED, error=error) for d in odd])
    return results


def plan_refresh(spark: SparkSession, layout: Layout, dates: Iterable[str]) -> DataFrame:
    """What ``refresh`` would do per date, job and force, without doing it.

    Rows ``dt, job, forced, action`` with action ``run``, ``skip``, ``fail``
    or ``not_reached``, decided from the raw folders and the completion
    markers by the same rule as the listing-based ``refresh_actions``.
    """
    from dayledger.operators.completeness import (
        CURATED,
        DAILY_METRICS,
        EVENTS_BY_TYPE,
        refresh_actions,
    )
    from dayledger.sources.storage import dated_folders

    dates = _validate_dates(dates)
    curated = completed_dates(spark, layout.curated)
    metrics = _metrics_complete(spark, layout, curated)
    states = [(d, table, True) for table, done in ((CURATED, curated), (DAILY_METRICS, metrics), (EVENTS_BY_TYPE, metrics))
              for d in done]
    state_df = spark.createDataFrame(states, "dt string, table string, complete boolean")
    raw = _date_frame(spark, [d for d in dated_folders(spark, layout.raw) if has_data_files(spark, layout.partition(layout.raw, d))])
    return refresh_actions(_date_frame(spark, dates), raw, state_df)


# ---------------------------------------------------------------- generate


def generate(
    spark: SparkSession,
    layout: Layout,
    dt: str,
    events: int,
    seed: str = "42",
) -> DateResult:
    """Write ``events`` seeded synthetic records as the raw JSON Lines of ``dt``.

    The date's raw folder is replaced; the run appends a ``generate`` audit
    row with the number of events requested. Refreshes never call this:
    generating raw data is always an explicit step.
    """
    from dayledger.sources.raw import write_raw_jsonl
    from dayledger.sources.synthetic import synthetic_events

    (dt,) = _validate_dates([dt])
    t0 = time.time()
    out = layout.partition(layout.raw, dt)
    try:
        write_raw_jsonl(synthetic_events(spark, dt, events, seed=seed), layout.raw)
    except Exception as exc:
        append_audit(spark, layout.audit, [audit_row(
            run_id=uuid.uuid4().hex, dt=dt, job="generate", status=FAILED, error=repr(exc),
            events_requested=events, elapsed_seconds=time.time() - t0, output_paths=[out])])
        raise
    append_audit(spark, layout.audit, [audit_row(
        run_id=uuid.uuid4().hex, dt=dt, job="generate", status=SUCCESS, events_requested=events,
        elapsed_seconds=time.time() - t0, output_paths=[out])])
    return DateResult(dt, "generate", SUCCESS, counts={"events_requested": events})


# ---------------------------------------------------------------- readers


def read_curated(spark: SparkSession, layout: Layout, dates: Sequence[str] | None = None) -> DataFrame:
    from dayledger.schemas import CURATED_COLUMNS

    return read_dated_table(spark, layout.curated, CURATED_SCHEMA, dates).select(*CURATED_COLUMNS)


def read_daily_metrics(spark: SparkSession, layout: Layout, dates: Sequence[str] | None = None) -> DataFrame:
    return read_dated_table(spark, layout.daily_metrics, DAILY_METRICS_SCHEMA, dates).select(
        "event_date", "total_events", "dau"
    )


def read_events_by_type(spark: SparkSession, layout: Layout, dates: Sequence[str] | None = None) -> DataFrame:
    return read_dated_table(spark, layout.events_by_type, EVENTS_BY_TYPE_SCHEMA, dates).select(
        "event_date", "event_type", "events"
    )
