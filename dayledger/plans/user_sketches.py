"""One stored sketch of active users per date, from which any date range is estimated."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.operators.metrics import user_sketches
from dayledger.plans.jobs import read_curated
from dayledger.plans.layout import Layout
from dayledger.sources.tables import read_dated_table, replace_dates

USER_SKETCH_SCHEMA = T.StructType([T.StructField("users_sketch", T.BinaryType()), T.StructField("dt", T.StringType())])


def build_user_sketches(spark: SparkSession, layout: Layout, dates: Iterable[str]) -> None:
    """Replaces the sketches of ``dates`` by those of their curated rows; other dates stay.

    A date without curated rows gets a row without a sketch.
    """
    dates = sorted(set(dates))
    wanted = spark.createDataFrame([(d,) for d in dates], "dt string")
    sketches = wanted.join(user_sketches(read_curated(spark, layout, dates)), "dt", "left")
    replace_dates(sketches, layout.user_sketches, USER_SKETCH_SCHEMA)


def active_user_estimates(spark: SparkSession, layout: Layout) -> DataFrame:
    """Per stored date: users of the date, of seven days up to it, and of all dates up to it.

    Output: ``event_date, users_1d, users_7d, users_to_date``. A user active on
    several dates of a range counts once, and only the stored sketches are
    read. They are one row per date, so a single task can go through them in order.
    """
    stored = read_dated_table(spark, layout.user_sketches, USER_SKETCH_SCHEMA)
    by_day = Window.orderBy(F.unix_date(F.col("dt").cast("date")))

    def users(sketch: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    merged = stored.select(
        F.col("dt").alias("event_date"),
        "users_sketch",
        F.hll_union_agg("users_sketch").over(by_day.rangeBetween(-6, 0)).alias("week"),
        F.hll_union_agg("users_sketch").over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("so_far"),
    )
    return merged.select(
        "event_date",
        users(F.col("users_sketch")).alias("users_1d"),
        users(F.col("week")).alias("users_7d"),
        users(F.col("so_far")).alias("users_to_date"),
    )
