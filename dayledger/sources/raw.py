"""Raw JSON Lines: read date folders, parse landing logs of lines, write folders.

Raw files land under ``<raw_root>/dt=YYYY-MM-DD/``. They are always read with
the fixed raw schema. ``dt`` is declared as a string so partition discovery
never turns it into a date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.json_lines import records_of_line
from dayledger.schemas import RAW_COLUMNS, RAW_FIELDS, RAW_RECORD, RAW_SCHEMA
from dayledger.sources.storage import partition_path, path_exists


def parse_raw_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per record of each line, keeping the line's other columns.

    The outcome equals reading the same lines as JSON Lines files with the raw
    schema (see ``dayledger.functions.json_lines``), so a landing log of lines
    can be curated without first writing it out as files.
    """
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, F.explode(records_of_line(line_col, RAW_RECORD)).alias("_r")).select(
        *keep, *[F.col("_r").getField(f).alias(f) for f in RAW_FIELDS]
    )


def _date_paths(spark: SparkSession, raw_root: str, dates: Sequence[str] | None, must_exist: bool) -> list[str]:
    if dates is None:
        return [raw_root]
    paths = []
    for d in dates:
        p = partition_path(raw_root, d)
        if path_exists(spark, p):
            paths.append(p)
        elif must_exist:
            raise FileNotFoundError(f"Raw folder not found: {p}")
    return paths


def read_raw_jsonl(
    spark: SparkSession,
    raw_root: str,
    dates: Sequence[str] | None = None,
    must_exist: bool = True,
) -> DataFrame:
    """Raw records of the given dates (all dates when None), with ``dt``.

    Only the requested date folders are listed and read. A missing folder
    raises ``FileNotFoundError`` unless ``must_exist`` is false, in which case
    it contributes no rows.
    """
    paths = _date_paths(spark, raw_root, dates, must_exist)
    if not paths:
        return spark.createDataFrame([], RAW_SCHEMA).select(*RAW_COLUMNS)
    reader = spark.read.schema(RAW_SCHEMA).option("basePath", raw_root)
    return reader.json(paths).select(*RAW_COLUMNS)


def read_raw_lines(
    spark: SparkSession,
    raw_root: str,
    dates: Sequence[str] | None = None,
    must_exist: bool = True,
) -> DataFrame:
    """The raw landing log read from files: dt, file_name, landed_at, line.

    ``landed_at`` is the file's modification time, the moment it was complete
    in its folder.
    """
    paths = _date_paths(spark, raw_root, dates, must_exist)
    if not paths:
        from dayledger.schemas import RAW_LINES_SCHEMA

        return spark.createDataFrame([], RAW_LINES_SCHEMA)
    df = spark.read.option("basePath", raw_root).schema("value string, dt string").text(paths)
    return df.select(
        F.col("dt"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def write_raw_jsonl(records: DataFrame, raw_root: str) -> None:
    """Write raw records as JSON Lines, one folder per ``dt``.

    Each date present in ``records`` is replaced as a whole; dates not present
    are left untouched. Null fields are written as JSON nulls, so a record
    reads back with the same values. Every task writes its own rows, so a
    date with a large share of the rows is still written in parallel.
    """
    (
        records.select(*RAW_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("dt")
        .json(raw_root)
    )
