"""Curation and metrics against DuckDB on deterministically dirtied events.

The shared events table is clean, so DuckDB first adds nulls, wrong dates,
wrong case and three kinds of duplicate to it (exact copies, the same key
with another payload, the same key on the next date). The same raw rows go
through the Spark operators and through SQL stating each result.
"""

from __future__ import annotations

import duckdb
import pytest

from dayledger.operators import metrics, quality
from dayledger.operators.dedup import dedup_events
from dayledger.operators.validation import valid_events
from dayledger.schemas import RAW_COLUMNS

DIRTY_RAW_SQL = """
WITH base AS (
  SELECT event_id AS id, user_id, event_type, CAST(ts AS DATE) AS d,
         epoch_us(ts) AS us, event_id % 97 AS k
  FROM read_parquet('{path}')
), copies AS (
  SELECT * FROM base
  UNION ALL SELECT * FROM base WHERE id % 20 = 0
  UNION ALL SELECT id, user_id + 1, 'view', d, us + (id % 3 - 1) * 1000000, 0 FROM base WHERE id % 10 = 3
  UNION ALL SELECT id, user_id, event_type, d + 1, us, 0 FROM base WHERE id % 50 = 7
)
SELECT CAST(d AS VARCHAR) AS dt,
       CASE WHEN k <> 1 THEN id END AS event_id,
       CASE WHEN k <> 2 THEN user_id END AS user_id,
       CASE WHEN k = 6 THEN upper(event_type) WHEN k <> 7 THEN event_type END AS event_type,
       CASE WHEN k <> 3 THEN us / 1e6 END AS event_ts,
       CASE WHEN k = 4 THEN CAST(d - 1 AS VARCHAR) WHEN k <> 5 THEN CAST(d AS VARCHAR) END AS event_date
FROM copies
"""

VIEWS_SQL = """
CREATE VIEW valid AS
SELECT * FROM raw_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
  AND event_date = dt AND event_type IN ('click', 'view', 'purchase');
CREATE VIEW curated AS
SELECT dt, event_id, user_id, event_type, event_ts, event_date
FROM (SELECT *, row_number() OVER (PARTITION BY dt, event_id ORDER BY event_ts, user_id, event_type) AS n
      FROM valid) t WHERE n = 1;
CREATE VIEW daily AS
SELECT p.dt AS event_date, count(c.event_id) AS total_events, count(DISTINCT c.user_id) AS dau
FROM (SELECT DISTINCT dt FROM raw_events) p LEFT JOIN curated c ON c.dt = p.dt GROUP BY p.dt;
CREATE VIEW by_type AS
SELECT dt AS event_date, event_type, count(*) AS events FROM curated GROUP BY dt, event_type;
CREATE VIEW stats AS
SELECT r.dt, count(*) AS raw,
       count(*) FILTER (WHERE r.event_id IS NOT NULL AND r.user_id IS NOT NULL AND r.event_ts IS NOT NULL
                        AND r.event_date = r.dt AND r.event_type IN ('click', 'view', 'purchase')) AS valid,
       (SELECT count(*) FROM curated c WHERE c.dt = r.dt) AS dedup
FROM raw_events r GROUP BY r.dt;
"""

EXPECTED = {
    "sf0.001": (1170, 688, 602, 30, 90, (38, 15, 13, 8)),
    "sf0.01": (11700, 6919, 6118, 31, 92, (420, 250, 219, 109)),
}


def _norm(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def dirty(request, spark, data_dir):
    con = duckdb.connect()
    path = f"{data_dir}/{request.param}/events.parquet"
    con.execute("CREATE TABLE raw_events AS " + DIRTY_RAW_SQL.format(path=path))
    con.execute(VIEWS_SQL)
    pdf = con.execute("SELECT * FROM raw_events").df()
    raw = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "dt string, event_id bigint, "
                                "user_id bigint, event_type string, event_ts double, event_date string")
    return request.param, con, raw.select(*RAW_COLUMNS)


def test_curated_rows_match(dirty):
    sf, con, raw = dirty
    curated = dedup_events(valid_events(raw))
    mine = _norm(curated.select(*RAW_COLUMNS).collect())
    expected = _norm(con.execute("SELECT * FROM curated").fetchall())
    assert mine == expected
    n_raw, n_valid, n_curated = EXPECTED[sf][:3]
    assert (raw.count(), valid_events(raw).count(), len(mine)) == (n_raw, n_valid, n_curated)


def test_metrics_match(dirty):
    sf, con, raw = dirty
    curated = dedup_events(valid_events(raw))
    daily = _norm(metrics.daily_metrics(curated, metrics.dates_of(raw)).collect())
    assert daily == _norm(con.execute("SELECT * FROM daily").fetchall())
    by_type = _norm(metrics.events_by_type(curated).collect())
    assert by_type == _norm(con.execute("SELECT * FROM by_type").fetchall())
    assert (len(daily), len(by_type)) == EXPECTED[sf][3:5]


def test_ingest_stats_match(dirty):
    sf, con, raw = dirty
    stats = {r.dt: r for r in quality.ingest_stats(raw).collect()}
    for dt, n_raw, n_valid, n_dedup in con.execute("SELECT dt, raw, valid, dedup FROM stats").fetchall():
        r = stats[dt]
        assert (r.raw, r.valid, r.dedup, r.dup_removed) == (n_raw, n_valid, n_dedup, n_valid - n_dedup)
        assert r.dup_rate == ((n_valid - n_dedup) / n_valid if n_valid else 0.0)
    first = stats["2024-01-01"]
    daily = {r.event_date: r for r in metrics.daily_metrics(dedup_events(valid_events(raw))).collect()}
    assert (first.raw, first.valid, first.dedup, daily["2024-01-01"].dau) == EXPECTED[sf][5]


def test_reject_rules_partition_raw(dirty):
    _, _, raw = dirty
    stats = {r.dt: r for r in quality.ingest_stats(raw).collect()}
    for r in quality.reject_counts_by_rule(raw).collect():
        assert r.missing_required + r.wrong_date + r.bad_type + r.valid == r.raw
        assert r.valid == stats[r.dt].valid
