"""Reports over a folder of input tables.

Each function takes the Spark session and a folder holding the platform's
input tables as Parquet and returns a lazy DataFrame:

* ``raw_event_lines``  the raw landing log, one row per line of a received
  raw file (``dt, file_name, landed_at, line``);
* ``audit_documents``  captured copies of audit files (``doc_id, path,
  captured_at, body``);
* ``layer_files``      a listing of the curated and metric folders
  (``path, size_bytes, modified_at``);
* ``events``           a typed events table (``event_id, ts, user_id,
  event_type, ...``).

Raw lines are parsed exactly as the JSON Lines file reader would parse the
files they came from, so these reports agree with the jobs that read the
landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.operators import activity, audit_history, completeness, metrics, quality
from dayledger.operators.curation import curated_events
from dayledger.operators.dedup import dedup_events
from dayledger.operators.validation import (
    event_type_allowlist,
    partition_date_filter,
    required_fields_filter,
    valid_events,
)
from dayledger.plans.audit_log import utc_now
from dayledger.schemas import RAW_COLUMNS
from dayledger.sources.events_table import events_as_raw
from dayledger.sources.raw import parse_raw_lines


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landing log: one row per line of a received raw file."""
    return _table(spark, tables_dir, "raw_event_lines").select("dt", "file_name", "landed_at", "line")


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of every landed line, with the fixed raw schema and ``dt``."""
    return parse_raw_lines(landing_log(spark, tables_dir)).select(*RAW_COLUMNS)


def _landed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_log(spark, tables_dir).select("dt").distinct()


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_events(valid_events(raw_records(spark, tables_dir)))


# ------------------------------------------------------------ raw filters


def required_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose event id, user id and timestamp are present (NaN counts as present)."""
    return required_fields_filter(raw_records(spark, tables_dir))


def partition_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose event_date equals their date folder as exact strings."""
    return partition_date_filter(raw_records(spark, tables_dir))


def allowed_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose type is exactly click, view or purchase."""
    return event_type_allowlist(raw_records(spark, tables_dir))


def valid_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records passing every validation rule, repeats kept."""
    return valid_events(raw_records(spark, tables_dir))


def dedup_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid record per event id within each date."""
    return _curated(spark, tables_dir).select(*RAW_COLUMNS)


def curated_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows as a write would store them, stamped with this call's time."""
    return curated_events(_curated(spark, tables_dir), ingested_at=utc_now())


# ------------------------------------------------------------ metrics


def daily_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed date, ``(dt, 0, 0)`` for dates without valid rows."""
    return metrics.daily_metrics(_curated(spark, tables_dir), _landed_dates(spark, tables_dir))


def events_by_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and type present, curated events."""
    return metrics.events_by_type(_curated(spark, tables_dir))


def event_type_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and type, the share of the date's curated events."""
    return metrics.event_type_share(metrics.events_by_type(_curated(spark, tables_dir)))


def top_event_types_report(spark: SparkSession, tables_dir: str, event_date: str) -> DataFrame:
    """One date's types by volume; only that date's lines are read."""
    lines = landing_log(spark, tables_dir).where(F.col("dt") == F.lit(event_date))
    curated = dedup_events(valid_events(parse_raw_lines(lines).select(*RAW_COLUMNS)))
    return metrics.rank_event_types(metrics.events_by_type(curated), event_date)


def metrics_preview_report(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The daily metrics of the earliest ``n`` dates."""
    return metrics.metrics_preview(daily_metrics_report(spark, tables_dir), n)


def range_active_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated events, distinct users and active dates over the whole range."""
    return metrics.range_active_users(_curated(spark, tables_dir))


def heavy_users_report(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Per date, users holding at least ``min_share`` of its curated events."""
    return metrics.heavy_users(_curated(spark, tables_dir), min_share)


def approx_daily_active_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed date, exact curated events and an estimate of active users."""
    return metrics.approx_daily_active_users(_curated(spark, tables_dir), _landed_dates(spark, tables_dir))


def approx_range_active_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated events and an estimate of distinct users over the whole range."""
    return metrics.approx_range_active_users(_curated(spark, tables_dir))


def user_sessions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events in sessions that half an hour of inactivity ends."""
    return activity.user_sessions(valid_events(raw_records(spark, tables_dir)))


def user_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each date of first activity come back after each number of days."""
    return activity.user_retention(valid_events(raw_records(spark, tables_dir)))


def purchase_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, how many users viewed, then clicked, then purchased."""
    return activity.purchase_funnel(_curated(spark, tables_dir), _landed_dates(spark, tables_dir))


# ------------------------------------------------------------ data quality


def raw_key_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date folder, the keys and value types that raw records hold."""
    return quality.raw_key_profile(landing_log(spark, tables_dir))


def ingest_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed date, raw, valid and deduplicated counts with the duplicate rate."""
    return quality.ingest_stats(raw_records(spark, tables_dir), _landed_dates(spark, tables_dir))


def reject_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed date, rejected records by the first rule they fail."""
    return quality.reject_counts_by_rule(raw_records(spark, tables_dir), _landed_dates(spark, tables_dir))


def late_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Otherwise-valid records dropped because they carry another date."""
    return quality.late_events(raw_records(spark, tables_dir))


def conflicting_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids whose valid copies disagree in user, type or time, per date."""
    return quality.conflicting_duplicates(valid_events(raw_records(spark, tables_dir)))


def cross_date_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids curated on more than one date."""
    return quality.cross_date_duplicates(_curated(spark, tables_dir))


def malformed_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file, lines, blank lines, parsed records and all-null records."""
    return quality.malformed_lines_by_file(landing_log(spark, tables_dir))


def metrics_maturity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each date's event total was at the end of that day and of the seven days after it."""
    lines = landing_log(spark, tables_dir).select("dt", "landed_at", "line")
    return quality.metrics_maturity(valid_events(parse_raw_lines(lines)), _landed_dates(spark, tables_dir))


def late_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that landed a day or more after their hour."""
    return quality.late_files(landing_log(spark, tables_dir))


# ------------------------------------------------------------ events table


def events_table_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals and active users of a typed events table read as raw records."""
    raw = events_as_raw(_table(spark, tables_dir, "events"))
    return metrics.daily_metrics(dedup_events(valid_events(raw)), metrics.dates_of(raw))


def events_table_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and type, curated events of a typed events table read as raw records."""
    raw = events_as_raw(_table(spark, tables_dir, "events"))
    return metrics.events_by_type(dedup_events(valid_events(raw)))


# ------------------------------------------------------------ audit history


def audit_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured copies of audit documents."""
    return _table(spark, tables_dir, "audit_documents").select("doc_id", "path", "captured_at", "body")


def audit_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat audit history: one row per distinct valid document version."""
    return audit_history.audit_versions(audit_captures(spark, tables_dir))


def audit_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose body is not a valid JSON object (quarantined)."""
    return audit_history.rejected_captures(audit_captures(spark, tables_dir))


def audit_latest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest recorded state of each date and job."""
    return audit_history.latest_state(audit_versions_report(spark, tables_dir))


def audit_run_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and job, runs by outcome and first and last run times."""
    return audit_history.run_history(audit_versions_report(spark, tables_dir))


def job_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, elapsed-time summary of successful runs and events written."""
    return audit_history.job_duration_stats(audit_versions_report(spark, tables_dir))


def failed_dates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose latest ingest or aggregate run failed, to be rerun."""
    return audit_history.failed_dates(audit_versions_report(spark, tables_dir))


def audit_nested_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested ingest and aggregate results of successful pipeline runs, flattened."""
    return audit_history.nested_results(audit_history.parse_captures(audit_captures(spark, tables_dir)))


# ------------------------------------------------------------ folder state


def partition_completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date folder of the output tables, completeness and data size."""
    return completeness.folder_states(_table(spark, tables_dir, "layer_files"))


def refresh_plan_report(
    spark: SparkSession, tables_dir: str, first_date: str, last_date: str
) -> DataFrame:
    """Run, skip or fail per date, job and force, from landed dates and folder state."""
    states = completeness.folder_states(_table(spark, tables_dir, "layer_files"))
    return completeness.refresh_actions(
        completeness.date_range(spark, first_date, last_date), _landed_dates(spark, tables_dir), states
    )


# ------------------------------------------------------------ result SQL
# DuckDB SQL over the input tables registered as views under their names,
# stating what some reports return. Tests compare the reports with them.

EVENTS_TABLE_DAILY_METRICS_SQL = """
WITH raw AS (
  SELECT CAST(CAST(ts AS DATE) AS VARCHAR) AS dt, event_id, user_id, event_type,
         epoch_us(ts) / 1e6 AS event_ts, CAST(CAST(ts AS DATE) AS VARCHAR) AS event_date
  FROM events
), valid AS (
  SELECT * FROM raw
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
    AND event_date = dt AND event_type IN ('click', 'view', 'purchase')
), curated AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, event_id
                                 ORDER BY event_ts, user_id, event_type) AS n
    FROM valid) t
  WHERE n = 1
)
SELECT p.dt AS event_date, count(c.event_id) AS total_events, count(DISTINCT c.user_id) AS dau
FROM (SELECT DISTINCT dt FROM raw WHERE dt IS NOT NULL) p LEFT JOIN curated c ON c.dt = p.dt
GROUP BY p.dt
"""

EVENTS_TABLE_EVENTS_BY_TYPE_SQL = """
WITH raw AS (
  SELECT CAST(CAST(ts AS DATE) AS VARCHAR) AS dt, event_id, user_id, event_type,
         epoch_us(ts) / 1e6 AS event_ts, CAST(CAST(ts AS DATE) AS VARCHAR) AS event_date
  FROM events
), valid AS (
  SELECT * FROM raw
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
    AND event_date = dt AND event_type IN ('click', 'view', 'purchase')
), curated AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, event_id
                                 ORDER BY event_ts, user_id, event_type) AS n
    FROM valid) t
  WHERE n = 1
)
SELECT dt AS event_date, event_type, count(*) AS events FROM curated GROUP BY dt, event_type
"""

_FOLDER_STATES_SQL = """
WITH files AS (
  SELECT DISTINCT path, size_bytes, modified_at FROM layer_files
), located AS (
  SELECT
    CASE WHEN regexp_matches(path, '/curated/dt=[^/]+/') THEN 'curated'
         ELSE regexp_extract(path, '/metrics/dt=[^/]+/(daily_metrics|events_by_type)/', 1) END AS tbl,
    CASE WHEN regexp_matches(path, '/curated/dt=[^/]+/') THEN regexp_extract(path, '/curated/dt=([^/]+)/', 1)
         ELSE regexp_extract(path, '/metrics/dt=([^/]+)/(daily_metrics|events_by_type)/', 1) END AS dt,
    CASE WHEN regexp_matches(path, '/curated/dt=[^/]+/') THEN regexp_extract(path, '/curated/dt=[^/]+/(.+)$', 1)
         ELSE regexp_extract(path, '/metrics/dt=[^/]+/(daily_metrics|events_by_type)/(.+)$', 2) END AS rest,
    size_bytes, modified_at
  FROM files
), states AS (
  SELECT dt, tbl,
         bool_or(rest = '_SUCCESS') AS complete,
         timezone('UTC', max(CASE WHEN rest = '_SUCCESS' THEN modified_at END)) AS done_at,
         count(*) FILTER (WHERE rest NOT LIKE '%/%' AND rest LIKE '%.parquet') AS data_files,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE rest NOT LIKE '%/%' AND rest LIKE '%.parquet'), 0)
              AS BIGINT) AS data_bytes
  FROM located WHERE tbl <> '' GROUP BY dt, tbl
)
"""

PARTITION_COMPLETENESS_SQL = _FOLDER_STATES_SQL + """
SELECT dt, tbl AS "table", complete, done_at, data_files, data_bytes FROM states
"""

REFRESH_PLAN_SQL = _FOLDER_STATES_SQL + """
, days AS (
  SELECT CAST(CAST(range AS DATE) AS VARCHAR) AS dt
  FROM range(DATE '2025-10-20', DATE '2025-12-01', INTERVAL 1 DAY)
), flags AS (
  SELECT d.dt,
         d.dt IN (SELECT DISTINCT dt FROM raw_event_lines) AS has_raw,
         coalesce(bool_or(s.complete) FILTER (WHERE s.tbl = 'curated'), false) AS curated_done,
         coalesce(bool_or(s.complete) FILTER (WHERE s.tbl = 'daily_metrics'), false)
           AND coalesce(bool_or(s.complete) FILTER (WHERE s.tbl = 'events_by_type'), false) AS metrics_done
  FROM days d LEFT JOIN states s ON s.dt = d.dt
  GROUP BY d.dt
), decided AS (
  SELECT f.dt, x.forced,
         CASE WHEN NOT f.has_raw THEN 'fail'
              WHEN NOT x.forced AND f.curated_done THEN 'skip'
              ELSE 'run' END AS ingest,
         f.metrics_done
  FROM flags f, (VALUES (false), (true)) x(forced)
)
SELECT dt, 'ingest' AS job, forced, ingest AS action FROM decided
UNION ALL
SELECT dt, 'aggregate' AS job, forced,
       CASE WHEN ingest = 'fail' THEN 'not_reached'
            WHEN forced OR ingest = 'run' THEN 'run'
            WHEN metrics_done THEN 'skip'
            ELSE 'run' END AS action
FROM decided
"""

_AUDIT_VERSIONS_SQL = """
WITH versions AS (
  SELECT path, body, timezone('UTC', min(captured_at)) AS captured_at
  FROM audit_documents GROUP BY path, body
), parsed AS (
  SELECT path, captured_at, body FROM versions
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), flat AS (
  SELECT path,
         regexp_extract(path, '([^/]+)\\.json$', 1) AS job,
         json_extract_string(body, '$.dt') AS dt,
         json_extract_string(body, '$.status') AS status,
         json_extract_string(body, '$.reason') AS reason,
         json_extract_string(body, '$.error') AS error,
         timezone('UTC', CAST(json_extract_string(body, '$.written_at_utc') AS TIMESTAMPTZ)) AS written_at_utc,
         captured_at,
         CAST(json_extract(body, '$.elapsed_seconds') AS DOUBLE) AS elapsed_seconds,
         CAST(json_extract(body, '$.raw') AS BIGINT) AS raw,
         CAST(json_extract(body, '$.valid') AS BIGINT) AS valid,
         CAST(json_extract(body, '$.dedup') AS BIGINT) AS dedup,
         CAST(json_extract(body, '$.dup_removed') AS BIGINT) AS dup_removed,
         CAST(json_extract(body, '$.dup_rate') AS DOUBLE) AS dup_rate,
         CAST(json_extract(body, '$.daily_metrics.total_events') AS BIGINT) AS total_events,
         CAST(json_extract(body, '$.daily_metrics.dau') AS BIGINT) AS dau,
         CAST(json_extract(body, '$.events_requested') AS BIGINT) AS events_requested,
         CAST(json_extract(body, '$.downstream_force') AS BOOLEAN) AS forced
  FROM parsed
)
"""

AUDIT_IMPORT_SQL = _AUDIT_VERSIONS_SQL + """
SELECT * FROM flat
"""

AUDIT_LATEST_SQL = _AUDIT_VERSIONS_SQL + """
SELECT dt, job, status, written_at_utc, raw, valid, dedup, dup_rate, total_events, dau
FROM (SELECT *, row_number() OVER (PARTITION BY dt, job ORDER BY written_at_utc DESC, path DESC) AS n
      FROM flat) t
WHERE n = 1
"""

AUDIT_RUN_HISTORY_SQL = _AUDIT_VERSIONS_SQL + """
SELECT dt, job, count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       min(written_at_utc) AS first_run, max(written_at_utc) AS last_run
FROM flat GROUP BY dt, job
"""

FAILED_DATES_SQL = _AUDIT_VERSIONS_SQL + """
SELECT dt, job, written_at_utc, error
FROM (SELECT *, row_number() OVER (PARTITION BY dt, job ORDER BY written_at_utc DESC, path DESC) AS n
      FROM flat WHERE job IN ('ingest', 'aggregate')) t
WHERE n = 1 AND status = 'failed'
"""

JOB_DURATION_SQL = _AUDIT_VERSIONS_SQL + """
SELECT job, count(*) AS runs, min(elapsed_seconds) AS min_seconds, max(elapsed_seconds) AS max_seconds,
       avg(elapsed_seconds) AS mean_seconds,
       CAST(sum(CASE WHEN job = 'ingest' THEN dedup WHEN job = 'aggregate' THEN total_events END) AS BIGINT)
         AS total_events_written
FROM flat WHERE status = 'success' AND elapsed_seconds IS NOT NULL
GROUP BY job
"""

AUDIT_REJECTS_SQL = """
SELECT doc_id, path FROM audit_documents
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""
