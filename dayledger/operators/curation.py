"""Shape deduplicated events into curated rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.schemas import CURATED_COLUMNS, RAW_FIELDS


def curated_events(deduped: DataFrame, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Fixed column order ``dt, event_id, ..., event_date, ingested_at``.

    ``ingested_at`` is one value for the whole write: the given start time of
    the writing job, or the query's start time when none is given. Values of
    the other columns come unchanged from the surviving row.
    """
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return deduped.select("dt", *RAW_FIELDS, stamp.alias("ingested_at")).select(*CURATED_COLUMNS)
