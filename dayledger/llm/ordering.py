"""Numbers the rows of each group in order, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.scratch import written


def placed(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within the group, and the group's ``size``.

    Nulls come first and form a group of their own. All rows are range-sorted
    together, so a large group spreads over many tasks; each task's share of a
    group then starts where the shares before it end. Rows equal in every key
    are numbered in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order, "_row"]]
    ranged = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = written(ranged.drop("_row").withColumn("_at", F.monotonically_increasing_id()), name)
    stored = stored.withColumn("_task", F.shiftright("_at", 33))
    shares = stored.groupBy(*group, "_task").agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    before = F.sum("n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    shares = shares.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        F.col("_task").alias("_share"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    match = F.col("_task") == F.col("_share")
    for c in group:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return stored.join(shares, match).select(*rows.columns, (F.col("_at") + F.col("shift")).alias("place"), "size")
