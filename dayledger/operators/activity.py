"""How users behave over time: sessions, returns, and steps towards a purchase.

None of them depends on the order of rows. Sessions and returns read valid rows
and steps curated ones, so that repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seconds without an event after which the next one starts a new session.
SESSION_GAP = 1800.0
# Parts into which one user's clicks are dealt where they have to be searched.
CLICK_PARTS = 16


def user_sessions(valid: DataFrame, gap: float = SESSION_GAP) -> DataFrame:
    """Sessions of each user: ``user_id, started, ended, events, purchases``.

    A user's events are put in order of ``event_ts``, over all dates; one that
    comes more than ``gap`` seconds after the one before starts a new session.
    ``events`` and ``purchases`` count distinct event ids. Rows without a
    finite time belong to no session.

    Time is cut into slices of half a gap. All events of a user in one slice
    belong together, so a slice is a single row when sessions are joined
    across slices, however many events it holds. No user's events are ever
    sorted as a whole, and the most active one takes as many rows as the clock
    has slices.
    """
    finite = valid.where(F.abs("event_ts") < float("inf"))
    # Both uses below need all of these columns, so one shuffle serves both.
    marks = finite.groupBy(
        "user_id", F.floor(F.col("event_ts") / (gap / 2)).alias("slice"), "event_id", (F.col("event_type") == "purchase").alias("purchase")
    ).agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    marks = marks.where("user_id IS NOT NULL AND slice IS NOT NULL")  # the join would ask it of one use only
    slices = marks.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("slice")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    numbered = slices.withColumn("starts", starts.cast("int")).select(
        F.col("user_id").alias("of_user"), F.col("slice").alias("of_slice"), F.sum("starts").over(by_time).alias("session")
    )
    events = (
        marks.join(numbered, (F.col("user_id") == F.col("of_user")) & (F.col("slice") == F.col("of_slice")))
        .groupBy("user_id", "session", "event_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("purchase").cast("int").alias("purchase"))
    )
    return (
        events.groupBy("user_id", "session")
        .agg(
            F.min("first").alias("started"),
            F.max("last").alias("ended"),
            F.count(F.lit(1)).alias("events"),
            F.sum("purchase").alias("purchases"),
        )
        .drop("session")
    )


def user_retention(valid: DataFrame) -> DataFrame:
    """Per date of first activity and days after it: how many of those users were active again.

    Output: ``cohort_date, days_after, cohort_users, returned, rate``, from day
    0 on; days on which nobody came back have no row. A user's dates meet in
    one row, at most one entry for each date, so very active users weigh no
    more than others. Date folders whose name is no calendar date don't count.
    """
    days = valid.select("user_id", F.col("dt").try_cast("date").alias("day")).where("day IS NOT NULL")
    users = days.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    returns = (
        users.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
        .groupBy("cohort", F.date_diff("day", "cohort").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("returned"))
    )
    # One row per cohort and day: everyone is active on day 0.
    cohort_users = F.max("returned").over(Window.partitionBy("cohort"))
    return returns.select(
        F.col("cohort").cast("string").alias("cohort_date"),
        "days_after",
        cohort_users.alias("cohort_users"),
        "returned",
        (F.col("returned") / cohort_users).alias("rate"),
    )


def purchase_funnel(curated: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date: users who viewed, then clicked, then purchased.

    Output: ``event_date, viewed, clicked, purchased`` for every ``dt`` in
    ``dates``. A step counts only if it is later than the one before; other
    events may lie between them. Rows without a finite time don't count.

    Some click lies between a view and a purchase exactly if one lies between the
    user's first view and last purchase. The first or the last click of the
    day mostly settles that. Only for the other users are all clicks searched,
    in parts, so that no task gets all clicks of a very active user.
    """
    # The join would ask for non-null keys in one use only; asked here, both uses share one deduplication.
    finite = curated.where((F.abs("event_ts") < float("inf")) & F.col("dt").isNotNull() & F.col("user_id").isNotNull())

    def times(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_ts"))

    def between(click: str) -> Column:
        return (F.col(click) > F.col("first_view")) & (F.col(click) < F.col("last_purchase"))

    users = (
        finite.groupBy("dt", "user_id")
        .agg(
            F.min(times("view")).alias("first_view"),
            F.min(times("click")).alias("first_click"),
            F.max(times("click")).alias("last_click"),
            F.max(times("purchase")).alias("last_purchase"),
        )
        .where("first_view IS NOT NULL")
    )
    around = "first_click <= first_view AND first_view < last_purchase AND last_purchase <= last_click"
    searched = users.where(around).select(
        "dt", "user_id", "first_view", "last_purchase", F.explode(F.sequence(F.lit(0), F.lit(CLICK_PARTS - 1))).alias("part")
    )
    clicks = finite.where("event_type = 'click'").select(
        "dt", "user_id", "event_ts", F.pmod(F.xxhash64("event_id"), F.lit(CLICK_PARTS)).cast("int").alias("part")
    )
    found = clicks.join(searched, ["dt", "user_id", "part"]).where(between("event_ts")).select("dt", "user_id").distinct()

    steps = ["viewed", "clicked", "purchased"]
    none = F.lit(0).cast("bigint")
    settled = users.groupBy("dt").agg(
        F.count(F.lit(1)).alias("viewed"),
        F.count_if(F.col("last_click") > F.col("first_view")).alias("clicked"),
        F.count_if(between("first_click") | between("last_click")).alias("purchased"),
    )
    others = found.groupBy("dt").agg(F.count(F.lit(1)).alias("purchased")).withColumns({"viewed": none, "clicked": none})
    zeros = dates.select("dt").distinct().withColumns({step: none for step in steps})
    counts = zeros.unionByName(settled).unionByName(others)
    return counts.groupBy(F.col("dt").alias("event_date")).agg(*[F.sum(step).alias(step) for step in steps])
