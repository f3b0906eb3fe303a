"""Audit history against a plain-Python reading of the captured documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from dayledger.operators import audit_history
from dayledger.plans import reports
from dayledger.plans.audit_import import import_audit_captures, read_audit_history, read_audit_rejects


@pytest.fixture(scope="module")
def captures(spark, data_dir):
    return reports.audit_captures(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def expected(captures):
    """Versions and rejects computed in Python, one capture at a time."""
    versions: dict[tuple[str, str], dict] = {}
    rejects = set()
    for r in captures.collect():
        try:
            doc = json.loads(r.body)
            if not isinstance(doc, dict):
                raise ValueError
        except ValueError:
            rejects.add((r.doc_id, r.path))
            continue
        key = (r.path, r.body)
        if key not in versions or r.captured_at < versions[key]["captured_at"]:
            versions[key] = {"doc": doc, "captured_at": r.captured_at, "path": r.path}
    return list(versions.values()), rejects


def _ts(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_versions_and_rejects(spark, captures, expected):
    versions, rejects = expected
    rows = audit_history.audit_versions(captures).collect()
    assert len(rows) == len(versions)
    got = {(r.path, r.written_at_utc): r for r in rows}
    assert len(got) == len(rows)
    for v in versions:
        d = v["doc"]
        r = got[(v["path"], _ts(d["written_at_utc"]))]
        assert r.job == v["path"].rsplit("/", 1)[1][: -len(".json")]
        assert (r.dt, r.status, r.reason, r.error) == (d["dt"], d["status"], d.get("reason"), d.get("error"))
        assert (r.raw, r.valid, r.dedup, r.dup_removed) == tuple(d.get(k) for k in ("raw", "valid", "dedup", "dup_removed"))
        assert r.dup_rate == d.get("dup_rate") and r.elapsed_seconds == d.get("elapsed_seconds")
        daily = d.get("daily_metrics") or {}
        assert (r.total_events, r.dau) == (daily.get("total_events"), daily.get("dau"))
        assert r.forced == d.get("downstream_force") and r.events_requested == d.get("events_requested")
        assert r.captured_at == v["captured_at"]
    got_rejects = {(r.doc_id, r.path) for r in audit_history.rejected_captures(captures).collect()}
    assert got_rejects == rejects and rejects


def test_latest_history_and_failures(spark, captures, expected):
    versions, _ = expected
    by_pair: dict[tuple[str, str], list[dict]] = {}
    for v in versions:
        job = v["path"].rsplit("/", 1)[1][: -len(".json")]
        by_pair.setdefault((v["doc"]["dt"], job), []).append(v["doc"])
    flat = audit_history.audit_versions(captures)
    latest = {(r.dt, r.job): r for r in audit_history.latest_state(flat).collect()}
    history = {(r.dt, r.job): r for r in audit_history.run_history(flat).collect()}
    failed = {(r.dt, r.job): r for r in audit_history.failed_dates(flat).collect()}
    assert set(latest) == set(by_pair) == set(history)
    for pair, docs in by_pair.items():
        last = max(docs, key=lambda d: _ts(d["written_at_utc"]))
        assert latest[pair].status == last["status"] and latest[pair].raw == last.get("raw")
        h = history[pair]
        assert h.runs == len(docs) == h.succeeded + h.skipped + h.failed
        assert h.first_run == min(_ts(d["written_at_utc"]) for d in docs)
        if pair[1] in ("ingest", "aggregate") and last["status"] == "failed":
            assert failed[pair].error == last["error"]
        else:
            assert pair not in failed


def test_job_durations_and_nested(spark, captures, expected):
    versions, _ = expected
    stats = {r.job: r for r in audit_history.job_duration_stats(audit_history.audit_versions(captures)).collect()}
    for job in ("ingest", "aggregate", "pipeline"):
        ok = [v["doc"] for v in versions if v["path"].endswith(f"/{job}.json")
              and v["doc"]["status"] == "success" and v["doc"].get("elapsed_seconds") is not None]
        assert stats[job].runs == len(ok)
        assert stats[job].max_seconds == max(d["elapsed_seconds"] for d in ok)
    nested = audit_history.nested_results(audit_history.parse_captures(captures)).collect()
    pipelines = [v["doc"] for v in versions if v["path"].endswith("/pipeline.json") and v["doc"]["status"] == "success"]
    assert len(nested) == sum(("ingest" in d) + ("aggregate" in d) for d in pipelines)


def test_incremental_import_equals_single_import(spark, captures, tmp_root):
    from pyspark.sql import functions as F

    history, rejects = f"{tmp_root}/history", f"{tmp_root}/rejects"
    cutoff = F.to_timestamp(F.lit("2025-11-15T00:00:00Z"))
    import_audit_captures(spark, captures.where(F.col("captured_at") < cutoff), history, rejects)
    import_audit_captures(spark, captures.where(F.col("captured_at") >= cutoff), history, rejects)
    once = read_audit_history(spark, history).collect()
    import_audit_captures(spark, captures.where(F.col("captured_at") >= cutoff), history, rejects)
    merged = read_audit_history(spark, history)
    assert merged.count() == len(once)
    whole = audit_history.audit_versions(captures)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    assert read_audit_rejects(spark, rejects).count() == audit_history.rejected_captures(captures).count()


def test_import_in_any_batch_order(spark, captures, tmp_root):
    from pyspark.sql import functions as F

    history, rejects = f"{tmp_root}/history", f"{tmp_root}/rejects"
    cutoff = F.to_timestamp(F.lit("2025-11-15T00:00:00Z"))
    import_audit_captures(spark, captures.where(F.col("captured_at") >= cutoff), history, rejects)
    import_audit_captures(spark, captures.where(F.col("captured_at") < cutoff), history, rejects)
    import_audit_captures(spark, captures, history, rejects)
    merged = read_audit_history(spark, history)
    whole = audit_history.audit_versions(captures)
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
