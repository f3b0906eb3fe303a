"""Seeded generator values and approximate user counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from dayledger.operators import metrics
from dayledger.plans import reports
from dayledger.sources.synthetic import synthetic_events


def test_generator_is_seeded_and_partition_independent(spark):
    a = synthetic_events(spark, "2024-01-01", 50_000, num_partitions=3)
    b = synthetic_events(spark, "2024-01-01", 50_000, num_partitions=11)
    assert a.exceptAll(b).count() == 0
    summary = a.agg(
        F.count_distinct("event_id").alias("ids"),
        F.sum("user_id").alias("users"),
        F.count_if(F.col("event_type") == "click").alias("click"),
        F.count_if(F.col("event_type") == "view").alias("view"),
        F.count_if(F.col("event_type") == "purchase").alias("purchase"),
        F.min("event_ts").alias("lo"),
        F.max("event_ts").alias("hi"),
    ).collect()[0]
    assert (summary.ids, summary.users) == (49_383, 4_999_737_977)
    assert (summary.click, summary.view, summary.purchase) == (16_664, 16_620, 16_716)
    assert 1704067200.0 <= summary.lo and summary.hi < 1704067200.0 + 86400


def test_generator_larger_run(spark):
    a = synthetic_events(spark, "2024-01-01", 200_000)
    summary = a.agg(F.count_distinct("event_id"), F.sum("user_id")).collect()[0]
    assert tuple(summary) == (190_342, 19_998_601_031)


def test_approximate_users_within_two_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.event_date: r for r in reports.daily_metrics_report(spark, tables).collect()}
    for r in reports.approx_daily_active_users_report(spark, tables).collect():
        e = exact[r.event_date]
        assert r.total_events == e.total_events
        assert abs(r.dau_estimate - e.dau) <= 0.02 * e.dau
        assert (r.dau_estimate == 0) == (e.total_events == 0)
        assert r.dau_estimate <= 1.02 * r.total_events
    rng = reports.range_active_users_report(spark, tables).collect()[0]
    est = reports.approx_range_active_users_report(spark, tables).collect()[0]
    assert est.total_events == rng.total_events
    assert abs(est.users_estimate - rng.active_users) <= 0.02 * rng.active_users


def test_sketch_merge_counts_a_user_once(spark):
    rows = [("2024-01-0%d" % d, u) for d in range(1, 4) for u in range(1000)]
    curated = spark.createDataFrame(rows, "dt string, user_id bigint")
    est = metrics.approx_range_active_users(curated).collect()[0]
    assert est.total_events == 3000
    assert abs(est.users_estimate - 1000) <= 20
