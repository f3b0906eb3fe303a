"""Merge the many small files of curated dates into few large ones, row for row.

The rows of a date are first written to a table of their own, already merged,
and replace the date from there. A run that stops while it replaces a date's
folder leaves it empty; the next run fills it from that table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.plans.changed_dates import raw_files
from dayledger.schemas import CURATED_SCHEMA
from dayledger.sources.storage import completed_dates, has_data_files, partition_path, path_exists
from dayledger.sources.tables import mark_dates_complete, read_dated_table, replace_dates

TARGET_BYTES = 128 * 1024 * 1024


def date_files(spark: SparkSession, table_root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """``dt, files, size_bytes, small`` of each date; small files hold less than half the target."""
    size = F.col("size_bytes")
    return raw_files(spark, table_root).groupBy("dt").agg(
        F.count(F.lit(1)).alias("files"), F.sum(size).alias("size_bytes"), F.count_if(size < target_bytes / 2).alias("small")
    )


def _restore(spark: SparkSession, curated_root: str, merged_root: str) -> None:
    """Fill the dates that an earlier run left empty."""
    if path_exists(spark, merged_root):
        merged = read_dated_table(spark, merged_root, CURATED_SCHEMA)
        dates = [r["dt"] for r in merged.select("dt").distinct().collect()]
        lost = [d for d in dates if not has_data_files(spark, partition_path(curated_root, d))]
        if lost:
            replace_dates(merged.where(F.col("dt").isin(lost)), curated_root, CURATED_SCHEMA)


def compact_curated(spark: SparkSession, curated_root: str, merged_root: str, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Merge the files of each date that has several small ones; return those dates.

    ``merged_root`` is a folder for the merged rows while the run lasts. Dates
    of one file, and of large files only, are not touched. Merged files can turn
    out smaller than expected, so the listing is asked again until it finds nothing to merge.
    """
    _restore(spark, curated_root, merged_root)
    done: set[str] = set()
    while True:
        states = date_files(spark, curated_root, target_bytes).where(
            (F.col("files") > 1) & ((F.col("small") > 1) | (F.col("size_bytes") < target_bytes))
        )
        parts = {r["dt"]: max(1, math.floor(r["size_bytes"] / target_bytes)) for r in states.collect()}
        if not parts:
            return sorted(done)
        # Complete dates stay so: the marker is in the folder that is replaced.
        complete = completed_dates(spark, curated_root).keys() & parts.keys()
        rows = read_dated_table(spark, curated_root, CURATED_SCHEMA, [*parts])
        replace_dates(_dealt(rows, parts), merged_root, CURATED_SCHEMA)
        merged = read_dated_table(spark, merged_root, CURATED_SCHEMA, [*parts])
        replace_dates(_dealt(merged, parts), curated_root, CURATED_SCHEMA)
        mark_dates_complete(spark, curated_root, complete)
        spark.createDataFrame([], CURATED_SCHEMA).write.mode("overwrite").partitionBy("dt").parquet(merged_root)
        done |= parts.keys()


def _dealt(rows: DataFrame, parts: dict[str, int]) -> DataFrame:
    """One task, and so one file, for each part of a date."""
    wanted = rows.sparkSession.createDataFrame([*parts.items()], "dt string, parts int")
    part = F.pmod(F.xxhash64("event_id"), F.col("parts"))
    return rows.join(wanted, "dt").repartition(sum(parts.values()), "dt", part)
