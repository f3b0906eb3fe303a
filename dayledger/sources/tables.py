"""Date-partitioned Parquet tables: read chosen dates, replace chosen dates.

Replacing dates uses dynamic partition overwrite: only the date folders that
receive rows are swapped at commit, every other date is left as it was, and
a write that dies before its commit leaves the old folders in place. A date
that must become empty receives no rows, so its folder is overwritten on its
own with an empty file that carries the schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayledger.sources.storage import mark_all_complete, partition_path, path_exists


def read_dated_table(
    spark: SparkSession,
    table_root: str,
    schema: T.StructType,
    dates: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the given dates (all dates when None) with ``dt`` as a string.

    Only the folders of the requested dates are listed and read. A requested
    date without a folder contributes no rows and raises no error.
    """
    columns = [f.name for f in schema.fields]
    if dates is None:
        if not path_exists(spark, table_root):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(table_root).select(*columns)
    paths = [p for p in (partition_path(table_root, d) for d in dates) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_root).parquet(*paths).select(*columns)


def replace_dates(
    df: DataFrame,
    table_root: str,
    schema: T.StructType,
    empty_dates: Iterable[str] = (),
) -> None:
    """Replace the dates present in ``df``; make each of ``empty_dates`` empty.

    ``df`` must carry the ``dt`` column. Dates neither in ``df`` nor in
    ``empty_dates`` are not touched.
    """
    columns = [f.name for f in schema.fields]
    (
        df.select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(table_root)
    )
    spark = df.sparkSession
    data_schema = T.StructType([f for f in schema.fields if f.name != "dt"])
    empty = sorted(set(empty_dates))

    def clear(d: str) -> None:
        # Without a marker of its own: the caller marks the date once its record is kept.
        none = spark.createDataFrame([], data_schema).write.mode("overwrite")
        none.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partition_path(table_root, d))

    # Each empty date is its own small job; independent jobs run concurrently.
    if len(empty) <= 1:
        for d in empty:
            clear(d)
    else:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=min(8, len(empty))) as pool:
            list(pool.map(clear, empty))


def mark_dates_complete(spark: SparkSession, table_root: str, dates: Iterable[str]) -> None:
    """Write the completion marker of each date folder (after its data is in place)."""
    mark_all_complete(spark, [partition_path(table_root, d) for d in sorted(set(dates))])
