"""Folder layout of one data root.

Every table has its own root and is partitioned by the string column ``dt``:

* ``raw/dt=D/``                       JSON Lines files as they landed
* ``curated/dt=D/``                   validated, deduplicated events (Parquet)
* ``metrics/daily_metrics/dt=D/``     one row per date
* ``metrics/events_by_type/dt=D/``    one row per date and type present
* ``metrics/user_sketches/dt=D/``     one mergeable sketch of the date's users
* ``metrics/user_sets/dt=D/``         the date's exact users as bit sets
* ``metrics/set_sketches/dt=D/``      a sketch of the date's users that can be intersected
* ``metrics/delay_sketches/dt=D/``    a sketch of how long the date's records took to arrive
* ``audit/``                          append-only run history
* ``files/built/dt=D/``               raw files that a date was last built from
* ``files/listed/``                   raw files found by the run under way
* ``files/kept/dt=D/``                lines that an erasure leaves, while it runs

A date folder is complete when it holds a ``_SUCCESS`` marker, written only
after the date's data is in place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Table folders under ``root``; raw files may land elsewhere (``raw_root``)."""

    root: str
    raw_root: str | None = None

    def _sub(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self.raw_root.rstrip("/") if self.raw_root else self._sub("raw")

    @property
    def curated(self) -> str:
        return self._sub("curated")

    @property
    def daily_metrics(self) -> str:
        return self._sub("metrics", "daily_metrics")

    @property
    def events_by_type(self) -> str:
        return self._sub("metrics", "events_by_type")

    @property
    def user_sketches(self) -> str:
        return self._sub("metrics", "user_sketches")

    @property
    def user_sets(self) -> str:
        return self._sub("metrics", "user_sets")

    @property
    def set_sketches(self) -> str:
        return self._sub("metrics", "set_sketches")

    @property
    def delay_sketches(self) -> str:
        return self._sub("metrics", "delay_sketches")

    @property
    def audit(self) -> str:
        return self._sub("audit")

    @property
    def built_files(self) -> str:
        return self._sub("files", "built")

    @property
    def listed_files(self) -> str:
        return self._sub("files", "listed")

    @property
    def kept_lines(self) -> str:
        return self._sub("files", "kept")

    def partition(self, table_root: str, dt: str) -> str:
        return f"{table_root.rstrip('/')}/dt={dt}"
