"""How many users of one week are active again in the next, from stored daily sketches.

Theta sketches can be intersected, which the smaller sketches of
``user_sketches`` cannot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.operators.trailing import with_days_before
from dayledger.plans.jobs import read_curated
from dayledger.plans.layout import Layout
from dayledger.sources.tables import read_dated_table, replace_dates

#: A sketch keeps up to 2^18 hashes (2 MB): a standard error of 0.2% of the users of both periods.
LG_ENTRIES = 18
SET_SKETCH_SCHEMA = T.StructType([T.StructField("users_sketch", T.BinaryType()), T.StructField("dt", T.StringType())])


def build_set_sketches(spark: SparkSession, layout: Layout, dates: Iterable[str]) -> None:
    """Replaces the sketches of ``dates`` by those of their curated rows; other dates stay.

    A date without curated rows gets a row without a sketch.
    """
    dates = sorted(set(dates))
    wanted = spark.createDataFrame([(d,) for d in dates], "dt string")
    sketches = read_curated(spark, layout, dates).groupBy("dt").agg(F.theta_sketch_agg("user_id", LG_ENTRIES).alias("users_sketch"))
    replace_dates(wanted.join(sketches, "dt", "left"), layout.set_sketches, SET_SKETCH_SCHEMA)


def shared_users(spark: SparkSession, layout: Layout, days: int = 7) -> DataFrame:
    """Per stored date: users of the ``days`` up to it, of as many before those, and of both.

    Output: ``event_date, users_now, users_before, shared``. Dates that aren't
    stored add nobody.
    """
    stored = read_dated_table(spark, layout.set_sketches, SET_SKETCH_SCHEMA)

    def union(period: Column) -> Column:
        return F.theta_union_agg(F.when(period, F.col("users_sketch")), LG_ENTRIES)

    periods = with_days_before(stored, 2 * days).groupBy("dt").agg(
        union(F.col("age") < days).alias("now"), union(F.col("age") >= days).alias("before")
    )
    return periods.select(
        F.col("dt").alias("event_date"),
        F.theta_sketch_estimate("now").alias("users_now"),
        F.theta_sketch_estimate("before").alias("users_before"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("shared"),
    )
