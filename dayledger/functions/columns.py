"""Small column expressions reused across operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Conjunction of conditions, where a null condition counts as false."""
    out = None
    for c in conditions:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else (out & c)
    return F.lit(True) if out is None else out


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Fractional seconds between 1970-01-01 00:00:00 and a zone-less timestamp.

    The wall-clock value is used as is, so the result does not depend on the
    session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col.cast("timestamp_ntz")) / F.lit(1e6)


def calendar_date_ntz(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp as a ``YYYY-MM-DD`` string."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("timestamp_ntz").cast("date").cast("string")


def hashed_long(seed: str, dt: Column, column_name: str, row_id: Column) -> Column:
    """A non-negative 60-bit integer derived from md5 of ``seed:dt:column:id``.

    The value depends only on its inputs, so generated data is the same for
    any partitioning of the row ids.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), dt, F.lit(column_name), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
