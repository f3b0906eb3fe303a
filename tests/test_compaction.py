"""Merging files between batches of a stream; all events are made up."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from dayledger.plans import compaction
from dayledger.plans.compaction import compact_curated, date_files
from dayledger.schemas import CURATED_SCHEMA
from dayledger.sources.tables import read_dated_table
from dayledger.streaming.table import start_curated_table

DAYS = ["2025-11-03", "2025-11-04"]


class Streamed:
    def __init__(self, spark, root: str):
        self.spark, self.root, self.landed = spark, Path(root), 0

    def run(self, *days: str) -> None:
        """One more file for each day, which repeats an event of the file before; then the stream until it has read all."""
        self.landed += 1
        for day in days:
            folder = self.root / "raw" / f"dt={day}"
            folder.mkdir(parents=True, exist_ok=True)
            rows = [{"event_id": i, "user_id": i, "event_type": "view", "event_ts": 1.0, "event_date": day} for i in (self.landed - 1, self.landed)]
            (folder / f"{self.landed}.jsonl").write_text("\n".join(map(json.dumps, rows)))
        self.stream().awaitTermination()

    def stream(self):
        return start_curated_table(self.spark, f"{self.root}/raw", self.table, f"{self.root}/checkpoint", trigger={"availableNow": True})

    @property
    def table(self) -> str:
        return f"{self.root}/curated"

    def compact(self) -> list[str]:
        return compact_curated(self.spark, self.table, f"{self.root}/merged")

    def rows(self) -> list[tuple]:
        return sorted(tuple(r) for r in read_dated_table(self.spark, self.table, CURATED_SCHEMA).collect())

    def files(self) -> dict[str, int]:
        return {r.dt: r.files for r in date_files(self.spark, self.table).collect()}


@pytest.mark.parametrize("stop_at", [None, 1, 2])
def test_no_row_is_lost_or_doubled(spark, tmp_root, monkeypatch, stop_at):
    table = Streamed(spark, tmp_root)
    table.run(*DAYS)
    table.run(DAYS[0])
    before, calls = table.rows(), []
    if stop_at:
        real = compaction.replace_dates

        def stop(*args, **kwargs):
            calls.append(args)
            if len(calls) < stop_at:
                return real(*args, **kwargs)
            if stop_at == 2:  # the old folder went, and the merged one never came
                for file in (Path(table.table) / f"dt={DAYS[0]}").iterdir():
                    file.unlink()
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            patch.setattr(compaction, "replace_dates", stop)
            with pytest.raises(KeyboardInterrupt):
                table.compact()
    table.compact()
    assert table.rows() == before and table.files() == {DAYS[0]: 1, DAYS[1]: 1}
    assert table.compact() == []
    table.run(*DAYS)
    assert [r[:1] for r in table.rows() if r[-1] == DAYS[0]] == [(0,), (1,), (2,), (3,)]


def test_a_batch_written_before_a_stop_is_not_written_again(spark, tmp_root):
    table = Streamed(spark, tmp_root)
    table.run(DAYS[0])
    before = table.rows()
    # As after a stop between the write and the note that the batch is done.
    for commit in (Path(tmp_root) / "checkpoint" / "commits").iterdir():
        commit.unlink()
    table.stream().awaitTermination()
    assert table.rows() == before
