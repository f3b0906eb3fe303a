"""Adapt a typed events table to the raw record schema.

The table has ``event_id, ts (timestamp_ntz), user_id, event_type, ...``.
``event_ts`` becomes fractional epoch seconds of the wall-clock ``ts`` and
``event_date`` and ``dt`` its calendar date, both independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.functions.columns import calendar_date_ntz, epoch_seconds_ntz
from dayledger.schemas import RAW_COLUMNS


def events_as_raw(events: DataFrame) -> DataFrame:
    """Raw-schema records (``dt`` first) from a typed events table."""
    day = calendar_date_ntz("ts")
    return events.select(
        day.alias("dt"),
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("event_type").cast("string").alias("event_type"),
        epoch_seconds_ntz("ts").cast("double").alias("event_ts"),
        day.alias("event_date"),
    ).select(*RAW_COLUMNS)
