"""Intermediate tables in the folder that a cluster's driver and executors share."""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; where that is unset, one on this machine."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that doesn't exist yet, below the shared one."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a Parquet table, so lost executors cost no earlier work.

    The table is removed when the program that made it ends.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(frame.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    with contextlib.suppress(Exception):  # the session may have ended before
        jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context.hadoopConfiguration()).delete(folder, True)
