"""Seeded synthetic raw events, generated in parallel by Spark.

Each row number ``id`` of ``spark.range`` is hashed per column, so the output
depends only on the seed, the date and the row count, never on how the rows
are partitioned. Defaults follow the usual load profile: event ids uniform in
1..2,000,000, users uniform in 1..200,000, three types, and a timestamp
inside the date.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.columns import hashed_long
from dayledger.schemas import ALLOWED_EVENT_TYPES, RAW_COLUMNS

SECONDS_PER_DAY = 86400


def synthetic_events(
    spark: SparkSession,
    dt: str,
    events: int,
    seed: str = "42",
    event_id_range: int = 2_000_000,
    user_id_range: int = 200_000,
    event_types: Sequence[str] = ALLOWED_EVENT_TYPES,
    num_partitions: int | None = None,
) -> DataFrame:
    """``events`` raw records for date ``dt``, all valid for that date."""
    day = _dt.date.fromisoformat(dt)
    midnight = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp()
    ids = spark.range(0, events, numPartitions=num_partitions) if num_partitions else spark.range(0, events)
    d = F.lit(dt)
    types = F.array(*[F.lit(t) for t in event_types])

    def h(name: str):
        return hashed_long(seed, d, name, F.col("id"))

    return ids.select(
        d.alias("dt"),
        (h("event_id") % F.lit(event_id_range) + F.lit(1)).cast("bigint").alias("event_id"),
        (h("user_id") % F.lit(user_id_range) + F.lit(1)).cast("bigint").alias("user_id"),
        F.element_at(types, (h("event_type") % F.lit(len(event_types)) + F.lit(1)).cast("int")).alias(
            "event_type"
        ),
        (F.lit(midnight) + (h("event_ts") % F.lit(SECONDS_PER_DAY))).cast("double").alias("event_ts"),
        d.alias("event_date"),
    ).select(*RAW_COLUMNS)
