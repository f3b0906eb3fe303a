"""Column expressions: JSON Lines parsing, safe ratios, zone-less time and hashing."""

from dayledger.functions.columns import (
    all_of,
    calendar_date_ntz,
    epoch_seconds_ntz,
    hashed_long,
    ratio_or_zero,
)
from dayledger.functions.json_lines import (
    all_fields_null,
    is_blank_line,
    null_record,
    records_of_line,
)

__all__ = [
    "all_fields_null",
    "all_of",
    "calendar_date_ntz",
    "epoch_seconds_ntz",
    "hashed_long",
    "is_blank_line",
    "null_record",
    "ratio_or_zero",
    "records_of_line",
]
