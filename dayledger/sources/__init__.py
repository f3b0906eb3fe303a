"""Sources and sinks: raw JSON Lines, curated and metric Parquet tables, generators."""

from dayledger.sources.events_table import events_as_raw
from dayledger.sources.raw import parse_raw_lines, read_raw_jsonl, read_raw_lines, write_raw_jsonl
from dayledger.sources.synthetic import synthetic_events

__all__ = [
    "events_as_raw",
    "parse_raw_lines",
    "read_raw_jsonl",
    "read_raw_lines",
    "synthetic_events",
    "write_raw_jsonl",
]
