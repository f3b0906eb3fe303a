"""Keys and value types of raw lines, made up for the test."""

from __future__ import annotations

from dayledger.operators.quality import raw_key_profile
from dayledger.sources.raw import parse_raw_lines

LINES = {
    '{"event_id": 1, "user_id": "7", "event_ts": 1.0, "ok": true, "none": null}': "event_id integer, user_id string, event_ts decimal, ok boolean, none null",
    '{"Event_Id": -5, "userId": 1e3, "event_ts": NaN, "n": 123456789012345678901234567890123456789012345}': "Event_Id integer, userId decimal, event_ts decimal, n integer",
    r'{"event_id": 1, "a\"b": "c\\", "é": "x\":\"y"}': 'event_id integer, a"b string, é string',
    '{"props": {"event_id": {"deep": [1, {"x": 2}]}}, "list": [1, "a"], "text": "{\\"a\\": 1}"}': "props object, list array, text string",
    '[{"event_id": 1}, {"event_id": "1", "s": "null"}]': "event_id integer, event_id string, s string",
    '{"first": 1}{"second": 2}': "first integer",
    "  {\"spaced\" : \"1\" , \"t\": \"true\"}  ": "spaced string, t string",
    "{'single': 'quoted', 'n': 1}": "single string, n integer",
    '{"event_id": 1, "user_id"': "",
    '{"event_id": 1, "text": "cut of': "",
    "": "",
    "  ": "",
    "null": "",
    "[]": "",
    "{}": "",
    "<html>": "",
    '{"long": "' + '\\"' * 50_000 + '"}': "long string",
}


def test_keys_and_types_of_each_line(spark):
    rows = [(str(i), line) for i, line in enumerate(LINES)]
    found: dict = {dt: set() for dt, _ in rows}
    for r in raw_key_profile(spark.createDataFrame(rows, "dt string, line string")).collect():
        found[r.dt].add((r.key, r.json_type))
        assert r.records == 1 and r.in_schema == (r.key in ("event_id", "user_id", "event_type", "event_ts", "event_date"))
    for (dt, line), want in zip(rows, LINES.values(), strict=True):
        assert found[dt] == {tuple(w.rsplit(" ", 1)) for w in want.split(", ") if w}, line[:80]


def test_profile_agrees_with_the_reader(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/raw_event_lines.parquet")
    ids = parse_raw_lines(lines.select("dt", "line")).where("event_id IS NOT NULL").groupBy("dt").count()
    profile = raw_key_profile(lines).where("key = 'event_id' AND json_type = 'integer'").select("dt", "records")
    # Whole numbers beyond 64 bits are integers that the reader can't hold.
    for dt, read, held in ids.join(profile, "dt").collect():
        assert read <= held <= read * 1.02, dt
