"""Exact JSON Lines round trip, and time-zone independence of the events adapter."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dayledger.plans import reports
from dayledger.sources.events_table import events_as_raw
from dayledger.sources.raw import read_raw_jsonl, write_raw_jsonl


def test_jsonl_write_read_round_trip_is_exact(spark, data_dir, tmp_root):
    folder = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else f"{data_dir}/sf0.001"
    records = reports.raw_records(spark, folder).cache()
    root = os.path.join(tmp_root, "landing")
    write_raw_jsonl(records, root)
    day = records.select(F.min("dt")).first()[0]
    write_raw_jsonl(records.where(F.col("dt") == day), root)
    back = read_raw_jsonl(spark, root)
    assert back.count() == records.count()
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    # Bit-exact doubles and byte-exact strings, NaN included.
    bits = F.hex(F.col("event_ts").cast("string"))
    a = records.select("dt", "event_id", bits.alias("b"), F.hex(F.encode("event_type", "UTF-8")).alias("t"))
    b = back.select("dt", "event_id", bits.alias("b"), F.hex(F.encode("event_type", "UTF-8")).alias("t"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_events_adapter_ignores_session_time_zone(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.001/events.parquet")
    before = sorted(tuple(r) for r in events_as_raw(events).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(tuple(r) for r in events_as_raw(events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert before[0][0] == "2024-01-01"
