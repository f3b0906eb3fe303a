"""Data-quality reports on raw and curated events.

Every report is a plain aggregation planned by Spark. Distinct counts are
computed in two steps (group by the key first, then by date), so rows that
repeat one key are merged inside each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.functions.columns import ratio_or_zero
from dayledger.functions.json_keys import json_type, marked_objects, unmarked
from dayledger.functions.json_lines import all_fields_null, is_blank_line, records_of_line
from dayledger.operators.validation import (
    BAD_TYPE,
    MISSING_REQUIRED,
    WRONG_DATE,
    date_matches_partition,
    has_required_fields,
    is_valid,
    reject_reason,
    type_is_allowed,
)
from dayledger.schemas import INGEST_STATS_COLUMNS, RAW_FIELDS, RAW_RECORD


def _report_dates(per_date: DataFrame, dates: DataFrame | None, count_cols: list[str]) -> DataFrame:
    if dates is None:
        return per_date
    joined = dates.select("dt").distinct().join(per_date, "dt", "left")
    return joined.select(
        "dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols]
    )


def with_dup_rate(counts: DataFrame) -> DataFrame:
    """Add ``dup_removed = valid - dedup`` and ``dup_rate = dup_removed / valid``."""
    return counts.withColumn("dup_removed", F.col("valid") - F.col("dedup")).withColumn(
        "dup_rate", ratio_or_zero("dup_removed", "valid")
    )


def ingest_stats(records: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per date: raw records read, valid records, distinct valid event ids, duplicate rate.

    ``dup_rate`` divides by ``valid`` and is 0.0 when nothing is valid.
    Dates listed in ``dates`` but without records get zero counts.
    """
    ok = is_valid()
    per_key = records.groupBy("dt", F.when(ok, F.col("event_id")).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(ok).alias("_valid"),
    )
    per_date = per_key.groupBy("dt").agg(
        F.sum("_n").cast("bigint").alias("raw"),
        F.sum("_valid").cast("bigint").alias("valid"),
        F.count("_key").alias("dedup"),
    )
    return with_dup_rate(_report_dates(per_date, dates, ["raw", "valid", "dedup"])).select(
        *INGEST_STATS_COLUMNS
    )


def reject_counts_by_rule(records: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per date: records rejected by each rule, each counted under the first rule it fails."""
    reason = reject_reason()
    per_date = records.groupBy("dt").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(reason == F.lit(MISSING_REQUIRED)).alias("missing_required"),
        F.count_if(reason == F.lit(WRONG_DATE)).alias("wrong_date"),
        F.count_if(reason == F.lit(BAD_TYPE)).alias("bad_type"),
        F.count_if(reason.isNull()).alias("valid"),
    )
    cols = ["raw", "missing_required", "wrong_date", "bad_type", "valid"]
    return _report_dates(per_date, dates, cols).select("dt", *cols)


def late_events(records: DataFrame) -> DataFrame:
    """Otherwise-valid records that carry another date than their folder.

    Grouped by folder and the ``event_date`` text as received (null is its
    own group): ``rows`` counts repeats, ``distinct_ids`` distinct event ids.
    """
    dropped = records.where(has_required_fields() & type_is_allowed() & ~date_matches_partition())
    per_id = dropped.groupBy("dt", "event_date", "event_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("dt", "event_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("event_id").alias("distinct_ids"),
    )


def conflicting_duplicates(valid: DataFrame) -> DataFrame:
    """Keys ``(dt, event_id)`` whose valid copies disagree in user, type or time.

    ``copies`` counts valid rows of the key, ``payloads`` distinct
    ``(user_id, event_type, event_ts)`` combinations (NaN equals NaN) and
    ``users`` distinct users. Exact repeats alone give no row.

    Rows are counted by payload, then by user, then by key, each time with
    partial sums, so the raw records are read once and no group is gathered.
    """
    per_payload = valid.groupBy("dt", "event_id", "user_id", "event_type", "event_ts").agg(F.count(F.lit(1)).alias("copies"))
    per_user = per_payload.groupBy("dt", "event_id", "user_id").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("payloads")
    )
    per_key = per_user.groupBy("dt", "event_id").agg(
        F.sum("copies").alias("copies"), F.sum("payloads").alias("payloads"), F.count("user_id").alias("users")
    )
    return per_key.where(F.col("payloads") > 1)


def cross_date_duplicates(curated: DataFrame) -> DataFrame:
    """Event ids curated on two or more dates, with the first and last such date.

    Curated rows are unique per ``(dt, event_id)``, so the number of dates of
    an id is its row count: one aggregation, reduced in each task first.
    """
    per_id = curated.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("dates"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return per_id.where(F.col("dates") > 1)


def malformed_lines_by_file(lines: DataFrame) -> DataFrame:
    """Per raw file: lines, blank lines, parsed records and all-null records.

    Records follow the JSON Lines reader: blank lines give none, an array one
    per element, anything else one (all-null when it does not parse).
    """
    recs = records_of_line("line", RAW_RECORD)
    per_line = lines.select(
        "dt",
        "file_name",
        "landed_at",
        is_blank_line("line").alias("_blank"),
        F.size(recs).alias("_records"),
        F.size(F.filter(recs, lambda r: all_fields_null(r, RAW_RECORD))).alias("_null_records"),
    )
    return per_line.groupBy("dt", "file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.sum("_records").cast("bigint").alias("records"),
        F.sum("_null_records").cast("bigint").alias("null_records"),
    )


# Raw file names carry the producer's hour: events-YYYYMMDD-HHMM-...jsonl
FILE_HOUR_PATTERN = r"^events-(\d{8}-\d{4})-"


def late_files(lines: DataFrame, min_delay_hours: float = 24.0) -> DataFrame:
    """Raw files that landed at least ``min_delay_hours`` after the hour in their name.

    One row per late ``(dt, file_name)``: the hour from the name, the landing
    time, the delay in hours and the file's line count. Files whose name
    carries no possible hour are not reported.
    """
    hour_text = F.regexp_extract("file_name", FILE_HOUR_PATTERN, 1)
    per_file = lines.groupBy("dt", "file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
    )
    # The hour in the name is UTC; the zone is given so the session zone does not matter.
    hour = F.try_to_timestamp(F.when(hour_text != "", F.concat(hour_text, F.lit("Z"))), F.lit("yyyyMMdd-HHmmX"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("file_hour")) / F.lit(3.6e9)
    return (
        per_file.withColumn("file_hour", hour)
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") >= F.lit(min_delay_hours))
        .select("dt", "file_name", "file_hour", "landed_at", "delay_hours", "lines")
    )


def metrics_maturity(valid: DataFrame, dates: DataFrame, days: int = 7) -> DataFrame:
    """How much of each date's event total had landed by the end of that day and of each day after it.

    Output: ``dt, days_after, total_events, share`` for every ``dt`` in
    ``dates`` and 0 to ``days`` days. Days end at midnight UTC. ``valid`` has
    ``landed_at``; an event counts from the first landing of any copy. The
    share is that of the total over all rows, and null where that is 0. For a
    date folder whose name is no calendar date nothing has landed in time.
    """
    landed = F.floor(F.unix_micros("landed_at") / 86_400_000_000)
    late = (landed - F.unix_date(F.col("dt").try_cast("date"))).alias("late")
    events = valid.select("dt", "event_id", late).groupBy("dt", "event_id").agg(F.min("late").alias("late"))
    totals = events.groupBy("dt").agg(
        F.count(F.lit(1)).alias("final"), F.array(*[F.count_if(F.col("late") <= n) for n in range(days + 1)]).alias("landed")
    )
    landed_by = F.coalesce("landed", F.array_repeat(F.lit(0).cast("bigint"), days + 1))
    rows = dates.select("dt").distinct().join(totals, "dt", "left").select("dt", "final", F.posexplode(landed_by).alias("days_after", "total_events"))
    return rows.select("dt", "days_after", "total_events", (F.col("total_events") / F.col("final")).alias("share"))


__all__ = [
    "conflicting_duplicates",
    "cross_date_duplicates",
    "ingest_stats",
    "late_events",
    "late_files",
    "malformed_lines_by_file",
    "metrics_maturity",
    "reject_counts_by_rule",
    "with_dup_rate",
]


def raw_key_profile(lines: DataFrame) -> DataFrame:
    """Per date: which keys raw records hold at their top level, with which types of value.

    Output: ``dt, key, json_type, records, in_schema``. Keys are compared as
    written, so a key in another letter case, which the fixed schema reads as
    null, has a row of its own. A record counts once for each key and type.
    """
    records = lines.select("dt", F.explode(marked_objects("line")).alias("record"))
    pairs = F.transform(
        F.map_entries("record"), lambda e: F.struct(unmarked(e["key"]).alias("key"), json_type(e["value"]).alias("json_type"))
    )
    found = records.select("dt", F.inline(F.array_distinct(pairs)))
    counts = found.groupBy("dt", "key", "json_type").agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn("in_schema", F.col("key").isin(*RAW_FIELDS))
