"""Raw JSON Lines parsing: hand-written dirty lines and the file-reader round trip."""

from __future__ import annotations

import os

from dayledger.operators import metrics, quality
from dayledger.operators.dedup import dedup_events
from dayledger.operators.validation import valid_events
from dayledger.schemas import RAW_COLUMNS, RAW_SCHEMA
from dayledger.sources.raw import parse_raw_lines, read_raw_jsonl, read_raw_lines

DT = "2024-01-01"

# Made-up raw lines for one date, dirty on purpose: duplicates, wrong types,
# bad dates, bad event types and malformed JSON.
DIRTY_LINES = [
    '{"event_id":1,"user_id":10,"event_type":"click","event_ts":1704067201.5,"event_date":"2024-01-01"}',
    '{"event_id":1,"user_id":10,"event_type":"click","event_ts":1704067201.5,"event_date":"2024-01-01"}',
    '{"event_id":2,"user_id":12,"event_type":"purchase","event_ts":1704067209.0,"event_date":"2024-01-01"}',
    '{"event_id":2,"user_id":11,"event_type":"view","event_ts":1704067202.0,"event_date":"2024-01-01"}',
    '{"event_id":3,"user_id":null,"event_type":"view","event_ts":1704067203.0,"event_date":"2024-01-01"}',
    '{"event_id":3,"user_id":10,"event_type":"view","event_ts":1704067204,"event_date":"2024-01-01","extra":true}',
    '{"user_id":13,"event_type":"click","event_ts":1704067205.0,"event_date":"2024-01-01"}',
    '{"event_id":"4","user_id":13,"event_type":"click","event_ts":1704067206.0,"event_date":"2024-01-01"}',
    '{"event_id":5,"user_id":13.0,"event_type":"click","event_ts":1704067207.0,"event_date":"2024-01-01"}',
    '{"event_id":6,"user_id":13,"event_type":"click","event_ts":"2024-01-01T00:00:08Z","event_date":"2024-01-01"}',
    '{"event_id":7,"user_id":13,"event_type":"click","event_ts":1704067210.0,"event_date":"2024-1-1"}',
    '{"event_id":8,"user_id":13,"event_type":"click","event_ts":1704153601.0,"event_date":"2024-01-02"}',
    '{"event_id":9,"user_id":13,"event_type":"Click","event_ts":1704067211.0,"event_date":"2024-01-01"}',
    '{"event_id":10,"user_id":13,"event_type":null,"event_ts":1704067212.0,"event_date":"2024-01-01"}',
    '{"event_id":-11,"user_id":0,"event_type":"purchase","event_ts":0.0,"event_date":"2024-01-01"}',
    '{"event_id":12,"user_id":14,"event_type":"view","event_ts":NaN,"event_date":"2024-01-01"}',
    '{"event_id":13,"user_id":15,"event_type":"view","event_ts":1704067213.0,"event_date":"2024-01-01","note":oops}',
    "not json",
    "",
]

# Made-up lines for the reader's structural cases.
SHAPE_LINES = [
    '[{"event_id":20,"user_id":1,"event_type":"view","event_ts":1.0,"event_date":"2024-01-01"},'
    '{"event_id":21,"user_id":1,"event_type":"view","event_ts":2.0,"event_date":"2024-01-01"}]',
    "[]",
    "[1, 2]",
    "   ",
    "\t",
    "null",
    '{"event_id":22,"user_id":1,"event_type":"view","event_ts":3.0,"event_date":"2024-01-01"}{"event_id":23}',
    "{'event_id':24,'user_id':1,'event_type':'view','event_ts':4.0,'event_date':'2024-01-01'}",
    '  {"event_id":25,"user_id":1,"event_type":"view","event_ts":5.0,"event_date":"2024-01-01"}  ',
    '{"event_id":26,"user_id":1,"event_type":"vi\\u0065w","event_ts":6.0,"event_date":"2024-01-01"}',
    '{"event_id":99999999999999999999,"user_id":1,"event_type":"view","event_ts":7.0,"event_date":"2024-01-01"}',
    '{"event_id":1e3,"user_id":1,"event_type":"view","event_ts":8.0,"event_date":"2024-01-01"}',
    '{"EVENT_ID":27,"user_id":1,"event_type":"view","event_ts":9.0,"event_date":"2024-01-01"}',
    "<html>\u0000</html>",
]


def _lines_df(spark, lines, dt=DT):
    return spark.createDataFrame([(dt, "f.jsonl", line) for line in lines], "dt string, file_name string, line string")


def _write_files(spark, lines, root, dt=DT):
    _lines_df(spark, lines, dt).select("dt", "line").write.mode("overwrite").partitionBy("dt").text(root)


def test_dirty_day_counts_and_survivors(spark):
    records = parse_raw_lines(_lines_df(spark, DIRTY_LINES)).select(*RAW_COLUMNS)
    stats = quality.ingest_stats(records).collect()[0]
    assert (stats.raw, stats.valid, stats.dedup, stats.dup_removed) == (18, 7, 5, 2)
    assert abs(stats.dup_rate - 2 / 7) < 1e-15
    curated = dedup_events(valid_events(records))
    rows = {r.event_id: r for r in curated.collect()}
    assert sorted(rows) == [-11, 1, 2, 3, 12]
    assert rows[2].user_id == 11  # the earlier copy survives
    assert rows[3].user_id == 10 and rows[3].event_ts == 1704067204.0
    assert rows[12].event_ts != rows[12].event_ts  # NaN passes validation
    daily = metrics.daily_metrics(curated).collect()[0]
    assert (daily.total_events, daily.dau) == (5, 4)
    by_type = {r.event_type: r.events for r in metrics.events_by_type(curated).collect()}
    assert by_type == {"view": 3, "click": 1, "purchase": 1}


def test_empty_day(spark):
    lines = DIRTY_LINES[6:14]
    records = parse_raw_lines(_lines_df(spark, lines)).select(*RAW_COLUMNS)
    dates = spark.createDataFrame([(DT,)], "dt string")
    stats = quality.ingest_stats(records, dates).collect()[0]
    assert (stats.raw, stats.valid, stats.dedup, stats.dup_rate) == (8, 0, 0, 0.0)
    curated = dedup_events(valid_events(records))
    assert [tuple(r) for r in metrics.daily_metrics(curated, dates).collect()] == [(DT, 0, 0)]
    assert metrics.events_by_type(curated).count() == 0


def _multiset(df):
    def key(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    return sorted((key(r) for r in df.select(*RAW_COLUMNS).collect()), key=repr)


def test_parse_equals_file_reader_on_hand_written_lines(spark, tmp_root):
    lines = DIRTY_LINES + SHAPE_LINES
    root = os.path.join(tmp_root, "raw")
    _write_files(spark, lines, root)
    from_files = spark.read.schema(RAW_SCHEMA).json(root)
    parsed = parse_raw_lines(_lines_df(spark, lines))
    assert _multiset(parsed) == _multiset(from_files)
    # Structural cases: arrays explode, blanks vanish, junk is one null record.
    shapes = parse_raw_lines(_lines_df(spark, SHAPE_LINES)).collect()
    ids = sorted(r.event_id for r in shapes if r.event_id is not None)
    assert ids == [20, 21, 22, 24, 25, 26]
    assert sum(1 for r in shapes if r.event_id is None) == 6


def test_parse_equals_file_reader_on_odd_tables(spark, data_dir, tmp_root):
    odd = os.path.join(data_dir, "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(f"{folder}/raw_event_lines.parquet")
    root = os.path.join(tmp_root, "raw")
    lines.select("dt", "line").write.partitionBy("dt").text(root)
    from_files = read_raw_jsonl(spark, root)
    parsed = parse_raw_lines(lines).select(*RAW_COLUMNS)
    assert from_files.count() == parsed.count()
    assert from_files.exceptAll(parsed).count() == 0
    assert parsed.exceptAll(from_files).count() == 0
    # Reading the landed files as lines and parsing them gives the same records.
    reparsed = parse_raw_lines(read_raw_lines(spark, root)).select(*RAW_COLUMNS)
    assert reparsed.exceptAll(from_files).count() == 0


def test_malformed_lines_by_file_counts(spark):
    lines = DIRTY_LINES + SHAPE_LINES
    out = quality.malformed_lines_by_file(
        spark.createDataFrame(
            [(DT, "f.jsonl", None, line) for line in lines],
            "dt string, file_name string, landed_at timestamp, line string",
        )
    ).collect()[0]
    assert out.lines == len(lines)
    assert out.blank_lines == 3
    assert out.records == 18 + 12
    assert out.null_records == 2 + 3


def test_landing_log_read_from_files_keeps_provenance(spark, tmp_root):
    root = os.path.join(tmp_root, "raw")
    lines = DIRTY_LINES + SHAPE_LINES
    _write_files(spark, lines, root)
    log = read_raw_lines(spark, root).collect()
    assert len(log) == len(lines)
    assert {r.dt for r in log} == {DT}
    on_disk = {f for f in os.listdir(os.path.join(root, f"dt={DT}")) if not f.startswith((".", "_"))}
    assert {r.file_name for r in log} <= on_disk
    assert all(r.landed_at is not None for r in log)
    assert sorted(r.line for r in log) == sorted(lines)
