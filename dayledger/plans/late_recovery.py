"""Bring events that landed in another date's folder to the date they carry.

Curation drops a record whose ``event_date`` isn't its folder's date. Recovery
adds such records to the curated rows of the date they carry, unless that date
already has their event id. Rows that are there stay as they are.

A run can stop anywhere and be started again. What it added before is found by
the comparison with the curated rows, and the completion marker of a date is
renewed before rows are added, so its metrics count as outdated until they are
rebuilt. A forced refresh builds a date from its own folder alone; recovering
again then brings the late events back.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.columns import all_of
from dayledger.operators.curation import curated_events
from dayledger.operators.dedup import dedup_events
from dayledger.operators.validation import has_required_fields, type_is_allowed
from dayledger.plans.audit_log import append_audit, audit_row, utc_now
from dayledger.plans.jobs import aggregate, outdated_metrics
from dayledger.plans.layout import Layout
from dayledger.schemas import CURATED_SCHEMA
from dayledger.sources.raw import read_raw_jsonl
from dayledger.sources.storage import completed_dates, has_data_files
from dayledger.sources.tables import mark_dates_complete, read_dated_table


def carries_other_date() -> Column:
    """``event_date`` is a calendar date, written exactly ``YYYY-MM-DD``, and not the folder's."""
    day = F.col("event_date")
    return all_of([day.try_cast("date").cast("string") == day, F.char_length(day) == 10, day != F.col("dt")])


def late_events(records: DataFrame) -> DataFrame:
    """One record per carried date and event id, with that date as ``dt``."""
    late = records.where(has_required_fields() & type_is_allowed() & carries_other_date())
    return dedup_events(late.withColumn("dt", F.col("event_date")))


def recover_late_events(spark: SparkSession, layout: Layout, folders: Sequence[str] | None = None) -> dict[str, int]:
    """Add late events found in ``folders`` (all when None); return the rows that each date gained.

    Dates that were never curated or are being rebuilt are left to their own
    refresh, except those without any raw files, which only late events can fill.
    """
    run_id, started, t0 = uuid.uuid4().hex, utc_now(), time.time()
    late = late_events(read_raw_jsonl(spark, layout.raw, folders)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        complete = completed_dates(spark, layout.curated)
        carried = [r["dt"] for r in late.select("dt").distinct().collect()]
        open_dates = [d for d in carried if d in complete or not has_data_files(spark, layout.partition(layout.raw, d))]
        late_here = late.where(F.col("dt").isin(open_dates))
        stored = read_dated_table(spark, layout.curated, CURATED_SCHEMA, open_dates).select("dt", "event_id")
        # The few stored rows that late ones repeat come first, so the curated table is never shuffled for the comparison.
        repeated = stored.join(late_here.select("dt", "event_id"), ["dt", "event_id"], "left_semi")
        new = late_here.join(repeated, ["dt", "event_id"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            gained = {r["dt"]: r["count"] for r in new.groupBy("dt").count().collect()}
            if gained:
                mark_dates_complete(spark, layout.curated, gained.keys() & complete.keys())
                rows = curated_events(new, ingested_at=started).select(CURATED_SCHEMA.names).hint("rebalance", "dt")
                rows.write.mode("append").partitionBy("dt").parquet(layout.curated)
        finally:
            new.unpersist()
    finally:
        late.unpersist()
    append_audit(spark, layout.audit, [
        audit_row(run_id=run_id, dt=d, job="recover", status="success", recovered=n, elapsed_seconds=time.time() - t0,
                  output_paths=[layout.partition(layout.curated, d)]) for d, n in sorted(gained.items())
    ])
    filled = [d for d in open_dates if d not in complete and has_data_files(spark, layout.partition(layout.curated, d))]
    mark_dates_complete(spark, layout.curated, filled)
    aggregate(spark, layout, outdated_metrics(spark, layout) & {*open_dates}, force=True)
    return gained
