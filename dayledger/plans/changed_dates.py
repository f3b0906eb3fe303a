"""Refresh exactly the dates that received raw files since they were last built.

A ledger keeps, per date, the raw files that its curated rows were built from.
Each run lists the raw folders first and compares: a date with a file that the
ledger doesn't know, or knows with another size or time, is rebuilt from all
its files. The ledger of a date is replaced only after its metrics are in
place, so a run that stops earlier leaves the date to be rebuilt again, and a
file that lands during a run is noticed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.plans.jobs import DateResult, is_date, refresh
from dayledger.plans.layout import Layout
from dayledger.sources.storage import path_exists
from dayledger.sources.tables import read_dated_table, replace_dates

RAW_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("dt", T.StringType()),
    ]
)


def raw_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """All data files below ``raw_root/dt=D/``, listed by Spark without opening them."""
    if not path_exists(spark, raw_root):
        return spark.createDataFrame([], RAW_FILES_SCHEMA)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(raw_root)
    return files.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.regexp_extract("path", r"/dt=([^/]+)/[^/]+$", 1).alias("dt"),
    ).where("dt <> ''")


def refresh_changed(spark: SparkSession, layout: Layout) -> list[DateResult]:
    """Curate the dates with new raw files again and rebuild their metrics; leave all others.

    Returns the results of both jobs for the dates that ran. Dates built by
    other jobs are unknown to the ledger, so the first run rebuilds them.
    """
    raw_files(spark, layout.raw).write.mode("overwrite").parquet(layout.listed_files)
    listed = spark.read.schema(RAW_FILES_SCHEMA).parquet(layout.listed_files)
    built = read_dated_table(spark, layout.built_files, RAW_FILES_SCHEMA)
    new = listed.join(built, RAW_FILES_SCHEMA.names, "left_anti").select("dt").distinct()
    dates = [r["dt"] for r in new.collect() if is_date(r["dt"])]
    if not dates:
        return []
    results = refresh(spark, layout, dates, force=True)
    replace_dates(listed.where(F.col("dt").isin(dates)), layout.built_files, RAW_FILES_SCHEMA)
    return results
