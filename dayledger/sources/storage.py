"""File-system checks on table folders through Hadoop's FileSystem API.

Going through the session's Hadoop configuration makes the same calls work on
local disks, HDFS and object stores. Only folder listings and small marker
files are handled here; table data is always read and written by Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_DT_FOLDER = re.compile(r"^dt=(.+)$")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists and holds a file that Spark's readers would read."""
    fs, jpath = _jvm_path(spark, folder)
    if not fs.exists(jpath):
        return False
    return any(s.isFile() and s.getPath().getName()[0] not in "._" for s in fs.listStatus(jpath))


def partition_path(table_root: str, dt: str) -> str:
    return f"{table_root.rstrip('/')}/dt={dt}"


def dated_folders(spark: SparkSession, table_root: str) -> list[str]:
    """Dates that have a ``dt=`` folder directly under the table root."""
    fs, jpath = _jvm_path(spark, table_root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        if status.isDirectory():
            m = _DT_FOLDER.match(status.getPath().getName())
            if m:
                out.append(m.group(1))
    return sorted(out)


def completed_dates(spark: SparkSession, table_root: str) -> dict[str, int]:
    """Dates whose folder holds a completion marker, with the marker's time in ms."""
    fs, _ = _jvm_path(spark, table_root)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_root.rstrip('/')}/dt=*/{SUCCESS_MARKER}")
    statuses = fs.globStatus(pattern)
    out: dict[str, int] = {}
    if statuses is None:
        return out
    for status in statuses:
        m = _DT_FOLDER.match(status.getPath().getParent().getName())
        if m:
            out[m.group(1)] = int(status.getModificationTime())
    return out


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the completion marker of a folder whose write has finished."""
    fs, _ = _jvm_path(spark, folder)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{SUCCESS_MARKER}")
    fs.create(marker, True).close()


def mark_all_complete(spark: SparkSession, folders: Iterable[str], parallelism: int = 16) -> None:
    """Create the markers of many finished folders concurrently.

    Each marker is one small file-system call (a PUT on object stores), so a
    backfill's markers are issued from a few threads instead of one by one.
    """
    folders = list(folders)
    if len(folders) <= 1:
        for f in folders:
            mark_complete(spark, f)
        return
    with ThreadPoolExecutor(max_workers=min(parallelism, len(folders))) as pool:
        list(pool.map(lambda f: mark_complete(spark, f), folders))
