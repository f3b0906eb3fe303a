"""Erase one user from the raw files, the curated rows and all metrics.

Raw folders that hold the user are written again without those records, then
their dates are rebuilt; other dates are not touched. The remaining lines are
first kept in a table of their own. If a run stops while a folder is being
replaced, the next one finds it empty and fills it from there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dayledger.functions.erase_lines import may_name_user, without_user
from dayledger.plans.jobs import DateResult, aggregate, is_date, outdated_metrics, read_curated, refresh
from dayledger.plans.layout import Layout
from dayledger.plans.returning_users import build_set_sketches
from dayledger.plans.user_sets import build_user_sets
from dayledger.plans.user_sketches import build_user_sketches
from dayledger.sources.storage import dated_folders, has_data_files, path_exists
from dayledger.sources.tables import read_dated_table

KEPT_SCHEMA = "line string, dt string"


def _replace_raw(spark: SparkSession, layout: Layout, dates: list[str]) -> None:
    """Fill the raw folders of ``dates`` with the lines kept for them."""
    kept = read_dated_table(spark, layout.kept_lines, spark.createDataFrame([], KEPT_SCHEMA).schema, dates)
    lines = kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    lines.partitionBy("dt").text(layout.raw)


def erase_user(spark: SparkSession, layout: Layout, user_id: int) -> list[DateResult]:
    """Remove the user's records everywhere; return the results of the dates that were rebuilt.

    An event that another user has a valid copy of stays under that user.
    Erasing again finds nothing and changes nothing. Stored user sketches
    and sets of rebuilt dates are made anew. Raw lines are read as UTF-8 text.
    """
    if path_exists(spark, layout.kept_lines):
        kept = spark.read.schema(KEPT_SCHEMA).parquet(layout.kept_lines).select("dt").distinct().collect()
        lost = [r["dt"] for r in kept if not has_data_files(spark, layout.partition(layout.raw, r["dt"]))]
        if lost:
            _replace_raw(spark, layout, lost)

    line = F.col("line")
    raw = spark.read.schema("line string, dt string").option("basePath", layout.raw).text(layout.raw)
    named = raw.where(may_name_user(line, user_id)).where(~without_user(line, user_id).eqNullSafe(line))
    held = [r["dt"] for r in named.select("dt").distinct().collect()]
    if held:
        left = F.when(may_name_user(line, user_id), without_user(line, user_id)).otherwise(line)
        rest = raw.where(F.col("dt").isin(held)).select(left.alias("line"), "dt").where("line IS NOT NULL")
        # A blank line is no record; it keeps a folder of which nothing else is left.
        blank = spark.createDataFrame([("", d) for d in held], KEPT_SCHEMA)
        rest.unionByName(blank).write.mode("overwrite").partitionBy("dt").parquet(layout.kept_lines)
        _replace_raw(spark, layout, held)

    # Curated rows are asked too, in case an earlier run stopped after the raw files.
    curated = read_curated(spark, layout).where(F.col("user_id") == user_id).select("dt").distinct()
    dates = {d for d in held if is_date(d)} | {r["dt"] for r in curated.collect()}
    results = refresh(spark, layout, dates, force=True) if dates else []
    behind = outdated_metrics(spark, layout)
    results += aggregate(spark, layout, behind, force=True) if behind else []
    for table, build in (
        (layout.user_sketches, build_user_sketches), (layout.user_sets, build_user_sets), (layout.set_sketches, build_set_sketches)
    ):
        stored = dates & {*dated_folders(spark, table)}
        if stored:
            build(spark, layout, stored)
    if path_exists(spark, layout.kept_lines):
        spark.createDataFrame([], KEPT_SCHEMA).write.mode("overwrite").partitionBy("dt").parquet(layout.kept_lines)
    return results
