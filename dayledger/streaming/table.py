"""Continuous curation into a plain date-partitioned table, whose files may be replaced.

The file sink of ``start_curated_stream`` keeps a log that names every file it
wrote, so those files can't be merged. Here each micro-batch is appended to the
table itself. Only the first batch after a start can have been written before,
by a run that stopped before it noted the batch as done; its rows are
compared with the table, so that none is added twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dayledger.schemas import CURATED_SCHEMA
from dayledger.sources.tables import read_dated_table
from dayledger.streaming.ingest import curated_stream, raw_stream


def _not_stored(rows: DataFrame, curated_root: str) -> DataFrame:
    dates = [r["dt"] for r in rows.select("dt").distinct().collect()]
    stored = read_dated_table(rows.sparkSession, curated_root, CURATED_SCHEMA, dates).select("dt", "event_id")
    return rows.join(stored, ["dt", "event_id"], "left_anti")


def start_curated_table(
    spark: SparkSession,
    raw_root: str,
    curated_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append curated rows to the table at ``curated_root`` as raw files land.

    Compact the table while the stream is stopped.
    """
    started = []

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = batch if started else _not_stored(batch, curated_root)
            new.select(CURATED_SCHEMA.names).write.mode("append").partitionBy("dt").parquet(curated_root)
            started.append(batch_id)
        finally:
            batch.unpersist()

    rows = curated_stream(raw_stream(spark, raw_root, max_files_per_trigger)).where(F.col("dt").isNotNull())
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(**trigger) if trigger else writer).start()
