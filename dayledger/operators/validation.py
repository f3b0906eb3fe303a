"""Validation rules for raw records.

A record is valid when its required fields are present, its ``event_date``
equals the date folder ``dt`` as exact strings, and its ``event_type`` is
exactly one of the allowed types. There are no range checks and no
normalisation: negative ids, zero and NaN timestamps pass, while ``Click``,
``' view'`` or ``2025-11-3`` fail. Rejected records are dropped, never moved
to another date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.functions.columns import all_of
from dayledger.schemas import ALLOWED_EVENT_TYPES, REQUIRED_FIELDS

MISSING_REQUIRED = "missing_required"
WRONG_DATE = "wrong_date"
BAD_TYPE = "bad_type"


def has_required_fields(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """All required fields non-null; NaN counts as present."""
    return all_of(F.col(c).isNotNull() for c in required)


def date_matches_partition() -> Column:
    """``event_date`` equals ``dt`` exactly; a null on either side fails."""
    return F.coalesce(F.col("event_date") == F.col("dt"), F.lit(False))


def type_is_allowed(allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> Column:
    """``event_type`` is exactly one of ``allowed``; null fails."""
    return F.coalesce(F.col("event_type").isin(list(allowed)), F.lit(False))


def is_valid(
    required: Sequence[str] = REQUIRED_FIELDS,
    allowed: Sequence[str] = ALLOWED_EVENT_TYPES,
) -> Column:
    """All three rules at once; the order of the checks does not matter."""
    return has_required_fields(required) & date_matches_partition() & type_is_allowed(allowed)


def reject_reason(
    required: Sequence[str] = REQUIRED_FIELDS,
    allowed: Sequence[str] = ALLOWED_EVENT_TYPES,
) -> Column:
    """The first rule a record fails, in rule order, or null for a valid record."""
    return (
        F.when(~has_required_fields(required), F.lit(MISSING_REQUIRED))
        .when(~date_matches_partition(), F.lit(WRONG_DATE))
        .when(~type_is_allowed(allowed), F.lit(BAD_TYPE))
    )


def required_fields_filter(records: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Records whose required fields are all present; other fields may be anything."""
    return records.where(has_required_fields(required))


def partition_date_filter(records: DataFrame) -> DataFrame:
    """Records whose ``event_date`` equals their date folder."""
    return records.where(date_matches_partition())


def event_type_allowlist(records: DataFrame, allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Records whose type is exactly an allowed one."""
    return records.where(type_is_allowed(allowed))


def valid_events(
    records: DataFrame,
    required: Sequence[str] = REQUIRED_FIELDS,
    allowed: Sequence[str] = ALLOWED_EVENT_TYPES,
) -> DataFrame:
    """Records that pass every validation rule; repeats are kept."""
    return records.where(is_valid(required, allowed))
