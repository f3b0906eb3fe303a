"""The exact users of each date as stored bit sets, from which date ranges are counted.

A set is stored as words of 64 neighbouring user ids, each a long with one bit
per id. Dense ids take about two bits a user, scattered ones one short row
each, and a date with any number of users stays splittable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.plans.jobs import read_curated
from dayledger.plans.layout import Layout
from dayledger.sources.tables import read_dated_table, replace_dates

USER_SET_SCHEMA = T.StructType(
    [T.StructField("word", T.LongType()), T.StructField("bits", T.LongType()), T.StructField("dt", T.StringType())]
)


def user_sets(curated: DataFrame) -> DataFrame:
    """Per date and word of 64 ids: the bits of the users with curated rows."""
    bit = F.expr("shiftleft(1L, CAST(user_id & 63 AS INT))")
    return curated.groupBy("dt", F.shiftright("user_id", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def build_user_sets(spark: SparkSession, layout: Layout, dates: Iterable[str]) -> None:
    """Replaces the sets of ``dates`` by those of their curated rows; other dates stay.

    A date without curated rows gets one row without a word.
    """
    dates = sorted(set(dates))
    wanted = spark.createDataFrame([(d,) for d in dates], "dt string")
    sets = wanted.join(user_sets(read_curated(spark, layout, dates)), "dt", "left")
    replace_dates(sets.hint("rebalance", "dt"), layout.user_sets, USER_SET_SCHEMA)


def users_between(spark: SparkSession, layout: Layout, first: str, last: str) -> int:
    """How many users were active on the stored dates from ``first`` through ``last``."""
    stored = read_dated_table(spark, layout.user_sets, USER_SET_SCHEMA).where(F.col("dt").between(first, last))
    merged = stored.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return merged.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0))).first()[0]


def users_of_all_ranges(spark: SparkSession, layout: Layout) -> DataFrame:
    """Users of every range between two stored dates, as ``from_dt, to_dt, users``.

    A user counts in a range once for each active date, less once for each
    return, that is, each pair of successive active dates that both lie in it.
    So the sets are gone through once, whatever the number of ranges, and only
    counts per pair of dates are summed up.
    """
    stored = read_dated_table(spark, layout.user_sets, USER_SET_SCHEMA)
    # Words move, not users: the window below finds each user's dates already together.
    words = stored.where("word IS NOT NULL").repartition("word")
    active = words.select("dt", "word", F.explode(F.expr("filter(sequence(0, 63), b -> getbit(bits, b) = 1)")).alias("bit"))
    before = F.lag("dt").over(Window.partitionBy("word", "bit").orderBy("dt"))
    returns = active.select("dt", before.alias("before")).groupBy("dt", "before").agg(F.count(F.lit(1)).alias("n"))
    here, back = F.struct(F.col("dt").alias("from_dt"), F.col("n")), F.struct(F.col("before").alias("from_dt"), (-F.col("n")).alias("n"))
    changes = (
        returns.select(F.col("dt").alias("to_dt"), F.inline(F.array(here, back)))
        .where("from_dt IS NOT NULL")
        .groupBy("from_dt", "to_dt")
        .agg(F.sum("n").alias("n"))
    )
    # From here on there is one row per range.
    dates = stored.select("dt").distinct().withColumn("so_far", F.collect_list("dt").over(Window.orderBy("dt")))
    ranges = dates.select(F.col("dt").alias("to_dt"), F.explode("so_far").alias("from_dt"))
    added = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("to_dt").orderBy(F.desc("from_dt")))
    by_last = ranges.join(changes, ["from_dt", "to_dt"], "left").select("from_dt", "to_dt", added.alias("added"))
    return by_last.select("from_dt", "to_dt", F.sum("added").over(Window.partitionBy("from_dt").orderBy("to_dt")).alias("users"))
