"""Daily metrics over curated events.

Metric rows are labelled with the date folder ``dt``, never with a value
taken from the data. A date that was requested but has no curated rows still
gets a daily row ``(dt, 0, 0)`` and no per-type rows.

All counts are exact aggregates with map-side partial aggregation, so a very
active user or a heavy date is reduced inside each task before any shuffle.
Date lists are joined without hints: adaptive execution broadcasts them only
after measuring that they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.schemas import DAILY_METRICS_COLUMNS, EVENTS_BY_TYPE_COLUMNS

# Size of the HyperLogLog sketches behind approximate user counts: 2^16
# buckets, a relative standard error of about 0.4%, so a 2% error allowance
# is five standard errors. Sketches have a fixed size (tens of KB) whatever
# the number of users, and sketches of different dates merge.
SKETCH_LG_K = 16


def dates_of(df: DataFrame) -> DataFrame:
    """The distinct non-null ``dt`` labels of a DataFrame, as a one-column table."""
    return df.select("dt").where(F.col("dt").isNotNull()).distinct()


def _with_all_dates(per_date: DataFrame, dates: DataFrame | None, zero_cols: list[str]) -> DataFrame:
    if dates is None:
        return per_date
    joined = dates.select("dt").distinct().join(per_date, "dt", "left")
    return joined.select("dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zero_cols])


def daily_metrics(curated: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per date: curated rows and distinct users, as ``event_date, total_events, dau``.

    ``dates`` lists the dates to report; dates with no curated rows give
    ``(dt, 0, 0)``. Without it, only dates with curated rows appear.
    """
    per_date = curated.groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("dau"),
    )
    out = _with_all_dates(per_date, dates, ["total_events", "dau"])
    return out.select(F.col("dt").alias("event_date"), "total_events", "dau")


def daily_metrics_by_dt(curated: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """``daily_metrics`` with the ``dt`` partition column kept for writing."""
    return daily_metrics(curated, dates).withColumn("dt", F.col("event_date"))


def events_by_type(curated: DataFrame) -> DataFrame:
    """Per date and type present: curated rows, as ``event_date, event_type, events``."""
    return (
        curated.groupBy("dt", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("dt").alias("event_date"), "event_type", "events")
    )


def events_by_type_by_dt(curated: DataFrame) -> DataFrame:
    return events_by_type(curated).withColumn("dt", F.col("event_date"))


def event_type_share(by_type: DataFrame) -> DataFrame:
    """Each type's share of its date's curated events; empty dates give no rows.

    A date has one row per allowed type, so its total is a window over a few rows.
    """
    total = F.sum("events").over(Window.partitionBy("event_date"))
    share = F.col("events").cast("double") / total.cast("double")
    return by_type.select("event_date", "event_type", "events", share.alias("share"))


def rank_event_types(by_type: DataFrame, event_date: str) -> DataFrame:
    """One date's types ordered by volume: ``event_type, events, rank``.

    Ranks are computed per date, so each date's handful of type rows is
    ranked on its own.
    """
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("event_type").asc())
    return (
        by_type.where(F.col("event_date") == F.lit(event_date))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("event_type", "events", "rank")
    )


def metrics_preview(daily: DataFrame, n: int = 20) -> DataFrame:
    """The daily rows of the ``n`` earliest dates, unchanged."""
    return daily.orderBy(F.col("event_date").asc()).limit(n).select(*DAILY_METRICS_COLUMNS)


def range_active_users(curated: DataFrame) -> DataFrame:
    """Over all dates: curated rows, distinct users and dates with curated rows.

    Rows are first reduced to ``(dt, user_id)`` counts. Users and dates are
    then counted from one row each, both from the same shuffled counts.
    """
    pairs = curated.groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("n"))
    # Both sides sum the counts, so that their shuffles are equal and one serves both.
    per_user = pairs.groupBy("user_id").agg(F.sum("n").alias("n"))
    per_date = pairs.groupBy("dt").agg(F.sum("n").alias("n"))
    users = per_user.select(F.lit(0).alias("n"), F.when(F.col("n") > 0, F.col("user_id")).alias("user_id"), F.lit(None).alias("dt"))
    days = per_date.select("n", F.lit(None).alias("user_id"), "dt")
    return users.unionByName(days).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_events"),
        F.count("user_id").alias("active_users"),
        F.count("dt").alias("days"),
    )


def heavy_users(curated: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per date, users with at least ``min_share`` of its curated events.

    Output: ``event_date, user_id, events, share``; at most ``1 / min_share``
    users per date. Counts per user are reduced inside each task before the
    shuffle, so one user holding a large share of a date costs no more than
    any other; the totals joined back are sums of those counts, one row per date.
    """
    per_user = curated.groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("events"))
    totals = per_user.groupBy("dt").agg(F.sum("events").alias("total_events"))
    share = F.col("events").cast("double") / F.col("total_events").cast("double")
    return (
        per_user.join(totals, "dt")
        .withColumn("share", share)
        .where(F.col("share") >= F.lit(min_share))
        .select(F.col("dt").alias("event_date"), "user_id", "events", "share")
    )


def user_sketches(curated: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per date: curated rows and a mergeable HyperLogLog sketch of its users."""
    return curated.groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"),
    )


def approx_daily_active_users(
    curated: DataFrame, dates: DataFrame | None = None, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Per date: exact curated rows and an estimate of distinct users.

    The estimate never exceeds the exact row count, and is 0 exactly for a
    date without curated rows.
    """
    per_date = user_sketches(curated, lg_k).select(
        "dt", "total_events", F.hll_sketch_estimate("users_sketch").alias("dau_estimate")
    )
    out = _with_all_dates(per_date, dates, ["total_events", "dau_estimate"])
    return out.select(
        F.col("dt").alias("event_date"),
        "total_events",
        F.least(F.col("dau_estimate"), F.col("total_events")).cast("bigint").alias("dau_estimate"),
    )


def approx_range_active_users(curated: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact curated rows over all dates and an estimate of distinct users.

    Per-date sketches are merged, so a user active on many dates counts once
    and stored daily sketches could answer any date range without the events.
    """
    merged = user_sketches(curated, lg_k).agg(
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("bigint").alias("total_events"),
        F.hll_union_agg("users_sketch").alias("sketch"),
    )
    return merged.select(
        "total_events",
        F.least(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)), F.col("total_events"))
        .cast("bigint")
        .alias("users_estimate"),
    )


__all__ = [
    "DAILY_METRICS_COLUMNS",
    "EVENTS_BY_TYPE_COLUMNS",
    "approx_daily_active_users",
    "approx_range_active_users",
    "daily_metrics",
    "daily_metrics_by_dt",
    "dates_of",
    "event_type_share",
    "events_by_type",
    "events_by_type_by_dt",
    "heavy_users",
    "metrics_preview",
    "range_active_users",
    "rank_event_types",
    "user_sketches",
]
