"""Business-key deduplication of valid events.

One row survives per ``(dt, event_id)``: the same id on two dates survives on
both, because a date is curated on its own. Among copies that differ, the one
with the lowest ``(event_ts, user_id, event_type)`` survives, so the result
does not depend on row order or file layout; copies equal in those columns
are identical rows.

The survivor is the minimum of a struct that leads with the ordering
columns, computed as an aggregation: each task first reduces its own copies
of a key to one row (partial aggregation), then a single shuffle on the key
merges those. A key repeated very many times therefore moves at most one
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.schemas import DEDUP_KEY

SURVIVOR_ORDER: tuple[str, ...] = ("event_ts", "user_id", "event_type")


def dedup_events(
    valid: DataFrame,
    key: Sequence[str] = DEDUP_KEY,
    order: Sequence[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """Keep one row per key, the first in ``order``; columns and their order are unchanged."""
    columns = valid.columns
    carried = list(order) + [c for c in columns if c not in key and c not in order]
    survivor = F.min(F.struct(*carried)).alias("_survivor")
    return valid.groupBy(*key).agg(survivor).select(
        *[F.col(c) if c in key else F.col("_survivor").getField(c).alias(c) for c in columns]
    )
