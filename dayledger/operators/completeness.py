"""Folder completeness from file listings, and the refresh decisions built on it.

A listing has one row per file (``path, size_bytes, modified_at``). A date
folder of an output table is complete when it directly holds ``_SUCCESS``;
its data files are the ``.parquet`` files directly inside it, which leaves
out ``.crc`` checksums and the ``_temporary`` leftovers of failed writes.

Both the layout of this library (``metrics/<table>/dt=D``) and the nested
layout (``metrics/dt=D/<table>``) are recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURATED = "curated"
DAILY_METRICS = "daily_metrics"
EVENTS_BY_TYPE = "events_by_type"

RUN = "run"
SKIP = "skip"
FAIL = "fail"
NOT_REACHED = "not_reached"

_CURATED_RE = r"^(.*)/curated/dt=([^/]+)/(.+)$"
_METRICS_NESTED_RE = r"^(.*)/metrics/dt=([^/]+)/(daily_metrics|events_by_type)/(.+)$"
_METRICS_FLAT_RE = r"^(.*)/metrics/(daily_metrics|events_by_type)/dt=([^/]+)/(.+)$"


def _folder_parts(path: Column) -> tuple[Column, Column, Column]:
    """(table, dt, path inside the date folder) of a listed file, or nulls."""
    table = (
        F.when(path.rlike(_CURATED_RE), F.lit(CURATED))
        .when(path.rlike(_METRICS_NESTED_RE), F.regexp_extract(path, _METRICS_NESTED_RE, 3))
        .when(path.rlike(_METRICS_FLAT_RE), F.regexp_extract(path, _METRICS_FLAT_RE, 2))
    )
    dt = (
        F.when(path.rlike(_CURATED_RE), F.regexp_extract(path, _CURATED_RE, 2))
        .when(path.rlike(_METRICS_NESTED_RE), F.regexp_extract(path, _METRICS_NESTED_RE, 2))
        .when(path.rlike(_METRICS_FLAT_RE), F.regexp_extract(path, _METRICS_FLAT_RE, 3))
    )
    rest = (
        F.when(path.rlike(_CURATED_RE), F.regexp_extract(path, _CURATED_RE, 3))
        .when(path.rlike(_METRICS_NESTED_RE), F.regexp_extract(path, _METRICS_NESTED_RE, 4))
        .when(path.rlike(_METRICS_FLAT_RE), F.regexp_extract(path, _METRICS_FLAT_RE, 4))
    )
    return table, dt, rest


def folder_states(listing: DataFrame) -> DataFrame:
    """Per date folder with at least one listed file: completeness and data size.

    Output: ``dt, table, complete, done_at, data_files, data_bytes``. Repeated
    listing rows count once.
    """
    files = listing.dropDuplicates(["path"])
    table, dt, rest = _folder_parts(F.col("path"))
    located = files.select(
        table.alias("table"), dt.alias("dt"), rest.alias("rest"), "size_bytes", "modified_at"
    ).where(F.col("table").isNotNull())
    direct = ~F.col("rest").contains("/")
    is_marker = direct & (F.col("rest") == F.lit("_SUCCESS"))
    is_data = direct & F.col("rest").endswith(".parquet")
    return located.groupBy("dt", "table").agg(
        F.max(is_marker).alias("complete"),
        F.max(F.when(is_marker, F.col("modified_at"))).alias("done_at"),
        F.count_if(is_data).alias("data_files"),
        F.coalesce(F.sum(F.when(is_data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
    )


def date_range(spark: SparkSession, first_date: str, last_date: str) -> DataFrame:
    """One row per calendar date from ``first_date`` to ``last_date`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_date)), F.to_date(F.lit(last_date)))).alias("d")
    )
    return days.select(F.col("d").cast("string").alias("dt"))


def refresh_actions(dates: DataFrame, raw_dates: DataFrame, states: DataFrame) -> DataFrame:
    """What a refresh does per date, job and force: ``run``, ``skip``, ``fail``, ``not_reached``.

    Ingest fails without raw data, skips a complete curated date unless
    forced, and runs otherwise. Aggregate is not reached after a failed
    ingest, runs when forced or when ingest ran, skips when both metric
    folders are complete, and runs otherwise.
    """
    done = states.groupBy("dt").agg(
        F.max(F.when(F.col("table") == CURATED, F.col("complete"))).alias("curated_done"),
        F.max(F.when(F.col("table") == DAILY_METRICS, F.col("complete"))).alias("daily_done"),
        F.max(F.when(F.col("table") == EVENTS_BY_TYPE, F.col("complete"))).alias("types_done"),
    )
    has_raw = raw_dates.select("dt").distinct().withColumn("has_raw", F.lit(True))
    base = (
        dates.select("dt").distinct()
        .join(has_raw, "dt", "left")
        .join(done, "dt", "left")
        .select(
            "dt",
            F.coalesce("has_raw", F.lit(False)).alias("has_raw"),
            F.coalesce("curated_done", F.lit(False)).alias("curated_done"),
            (F.coalesce("daily_done", F.lit(False)) & F.coalesce("types_done", F.lit(False))).alias("metrics_done"),
        )
        .withColumn("forced", F.explode(F.array(F.lit(False), F.lit(True))))
    )
    ingest = (
        F.when(~F.col("has_raw"), F.lit(FAIL))
        .when(~F.col("forced") & F.col("curated_done"), F.lit(SKIP))
        .otherwise(F.lit(RUN))
    )
    aggregate = (
        F.when(F.col("ingest") == FAIL, F.lit(NOT_REACHED))
        .when(F.col("forced") | (F.col("ingest") == RUN), F.lit(RUN))
        .when(F.col("metrics_done"), F.lit(SKIP))
        .otherwise(F.lit(RUN))
    )
    decided = base.withColumn("ingest", ingest).withColumn("aggregate", aggregate)
    return decided.select(
        "dt",
        "forced",
        F.explode(
            F.array(
                F.struct(F.lit("ingest").alias("job"), F.col("ingest").alias("action")),
                F.struct(F.lit("aggregate").alias("job"), F.col("aggregate").alias("action")),
            )
        ).alias("x"),
    ).select("dt", F.col("x.job").alias("job"), "forced", F.col("x.action").alias("action"))
