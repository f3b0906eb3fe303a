"""Removes byte strings that also occur elsewhere, in the same or another document.

A byte goes if some string of ``LENGTH`` bytes that covers it starts at more
than one place of the corpus. The corpus isn't sorted byte by byte. As in
prefix-free parsing, triggers of a rolling hash cut every text into phrases:
here the trigger of a string is the lowest rolling hash near its start, so
equal strings have equal triggers wherever they stand. The strings with one
trigger form a run, some 40 bytes apart in start on average.

- The dictionary holds each different run once, found by its hash. A run that
  occurs twice is repeated as a whole, and needs no further look.
- Runs are then put in the order of the text that follows their trigger. Only
  where different runs share this text can parts of them be equal, and only
  there are single strings compared, by their hashes within that group.

Hashes have 64 bits and stand for the strings. A group with very many
different runs, such as the edge of a licence text, is compared by one row per
string instead, which any number of tasks can share.

Defined cases: a null text counts as empty; texts under ``LENGTH`` bytes are
never changed; all rows of a repeated text are removed, rows that repeat their
id included; matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.map_texts import map_texts
from dayledger.llm.scratch import written
from dayledger.llm.text_arrays import _BYTE_CODE, mix, text_of, utf8

LENGTH = 200
#: Bytes of the rolling hash, and places from a string's start at which its trigger may lie.
ROLL, REACH = 16, 97
#: Bytes from the trigger on that every string of the run has.
FOLLOWING = LENGTH - REACH + 1
#: Different runs in a group that one task compares.
GROUP_RUNS = 20_000

_BASE, _TOP = np.uint64(0x9E3779B97F4A7C15), np.uint64(2**64 - 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


class StringHashes:
    """Hashes of any strings of some bytes, each from two running sums."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(len(data), 1).bit_length()
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * _powers(int(_BASE), size)[: len(data)], out=self.total[1:])
        self.back = _powers(int(_INVERSE), size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.back[starts])


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``text, start, size, following, content`` of each run of strings that share a trigger."""
    n = len(data)
    hashes = StringHashes(data)
    rolled = np.full(-(-(n + REACH) // REACH) * REACH + REACH, _TOP)
    at = np.arange(max(0, n - ROLL + 1))
    # The upper half is the hash; the lower half prefers the last of equal ones.
    rolled[: len(at)] = (hashes(at, at + ROLL) & ~np.uint64(2**32 - 1)) | (np.uint64(2**32 - 1) - at.astype(np.uint64))
    blocks = rolled.reshape(-1, REACH)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()

    room = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    first = np.cumsum(room) - room
    start = np.arange(int(room.sum())) + np.repeat(offsets[:-1] - first, room)
    text = np.repeat(np.arange(len(room)), room)
    lowest = np.minimum(behind[start], ahead[start + REACH - 1])
    trigger = (np.uint64(2**32 - 1) - (lowest & np.uint64(2**32 - 1))).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])
    cut = np.flatnonzero(new)
    size = np.diff(np.append(cut, len(start)))
    start, text, trigger = start[cut], text[cut], trigger[cut]
    following = hashes(trigger, trigger + FOLLOWING)
    content = hashes(start, start + size + LENGTH - 1)
    return text, start - offsets[text], size, following.view(np.int64), mix(content.view(np.uint64) + size.astype(np.uint64)).view(np.int64)


def all_runs(docs: DataFrame) -> DataFrame:
    """``text_key, start, size, following, content`` of all runs of ``text_key, text``."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        text, *columns = runs(data, offsets)
        at = pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32())
        return [pa.ListArray.from_arrays(at, pa.array(c)) for c in columns]

    lists = map_texts(docs, "text", "start array<bigint>, size array<bigint>, following array<bigint>, content array<bigint>", work, False)
    zipped = F.explode(F.arrays_zip("start", "size", "following", "content"))
    one = lists.select("text_key", zipped.alias("run"))
    return one.select("text_key", F.col("run.start").cast("int").alias("start"), F.col("run.size").cast("short").alias("size"), "run.following", "run.content")


def _marked_spans(marks: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of unbroken marks within one row."""
    at = np.flatnonzero(marks)
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])
    return at[new[:-1]], at[new[1:]]


def _strings(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and hash of every string of some runs, given ``start, size, bytes`` in the columns so named."""
    raw = batch["bytes"].combine_chunks() if isinstance(batch, pa.Table) else batch["bytes"]
    data, offsets = utf8(raw.cast(pa.large_binary()))
    size = batch["size"].to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    at = offsets[:-1][row] + place
    return row, batch["start"].to_numpy().astype(np.int64)[row] + place, StringHashes(data)(at, at + LENGTH)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among runs sorted by what follows their trigger; groups are kept whole."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        row, start, key = _strings(table)
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        marks = np.zeros(len(key), bool)
        marks[order[1:][same]] = marks[order[:-1][same]] = True
        first, last = _marked_spans(marks, row)
        keys = table["text_key"].combine_chunks().take(pa.array(row[first]))
        return pa.RecordBatch.from_arrays([keys, pa.array(start[first]), pa.array(start[last])], names=["text_key", "first", "last"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        following = batch["following"].to_numpy()
        whole = int(np.searchsorted(following, following[-1])) if len(following) else 0
        if len(following) and (whole or (waiting and waiting[-1]["following"][-1].as_py() != following[0])):
            yield compared(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
            waiting = []
        waiting.append(batch.slice(whole))
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, start, key = _strings(batch)
        yield pa.RecordBatch.from_arrays(
            [batch["text_key"].take(pa.array(row)), pa.array(start), pa.array(key.view(np.int64))], names=["text_key", "start", "key"]
        )


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``text_key, first, last``: starts of repeated strings in ``text_key, text``, from first to last."""
    spot = F.struct("text_key", "start")
    group, equal = Window.partitionBy("following"), Window.partitionBy("following", "content")
    # The group comes first, so that its shuffle serves both windows.
    found = (
        all_runs(texts)
        .withColumn("several", F.min("content").over(group) < F.max("content").over(group))
        .withColumns({"low": F.min(spot).over(equal), "high": F.max(spot).over(equal)})
        .withColumns({"one": spot == F.col("low"), "whole": F.col("low") < F.col("high")})
        .withColumns({"open": ~F.every("whole").over(group), "n": F.sum(F.col("one").cast("int")).over(group)})
        .where("whole OR several")
    )
    found = written(
        found.select("text_key", "start", "size", "following", "whole", (F.expr("several AND open AND one")).alias("compare"), "n"), "runs"
    )
    whole = found.where("whole").select("text_key", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("size") - 1).cast("long").alias("last"))

    wanted = found.where("compare").groupBy("text_key").agg(F.collect_set(F.struct("start", "size", "following", "n")).alias("runs"))
    binary = F.encode("text", "UTF-8")
    cut = texts.join(wanted, F.bitwise_not(texts["text_key"]) == F.bitwise_not(wanted["text_key"])).select(
        wanted["text_key"], binary.alias("raw"), F.explode("runs").alias("run")
    )
    cut = cut.select(
        "text_key",
        F.col("run.start").alias("start"),
        F.col("run.size").alias("size"),
        F.col("run.following").alias("following"),
        F.col("run.n").alias("n"),
        F.substring("raw", F.col("run.start") + 1, F.col("run.size") + F.lit(LENGTH - 1)).alias("bytes"),
    )
    small = cut.where(F.col("n") <= GROUP_RUNS).drop("n").repartition("following").sortWithinPartitions("following")
    out = whole.unionByName(small.mapInArrow(_compare_groups, "text_key bigint, first bigint, last bigint"))
    if not found.where(F.col("compare") & (F.col("n") > GROUP_RUNS)).isEmpty():
        strings = cut.where(F.col("n") > GROUP_RUNS).drop("n").mapInArrow(_single_strings, "text_key bigint, start bigint, key bigint")
        twice = strings.groupBy("key").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low < high")
        again = strings.join(twice.select(F.bitwise_not("key").alias("other")), F.bitwise_not("key") == F.col("other"))
        out = out.unionByName(again.select("text_key", F.col("start").alias("first"), F.col("start").alias("last")))
    return out


def remove_repeats(docs: DataFrame, text_col: str = "text", keep_bytes: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and the remaining bytes of every document."""
    texts = docs.select("doc_id", F.coalesce(text_col, F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    copies = texts.where(F.octet_length("text") >= LENGTH).groupBy("text_key").agg(
        F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("n_bytes")
    )
    all_of_it = copies.where("copies > 1").select("text_key", F.lit(0).cast("long").alias("first"), (F.col("n_bytes") - LENGTH).cast("long").alias("last"))
    spans = (
        repeated_strings(texts.select("text_key", "text"))
        .unionByName(all_of_it)
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))
        .select(F.bitwise_not("text_key").alias("key"), F.col("spans.first").alias("first"), F.col("spans.last").alias("last"))
    )
    joined = texts.join(spans, F.bitwise_not("text_key") == F.col("key"), "left").select("doc_id", "text", "first", "last")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            size = np.diff(offsets)
            firsts, lasts = (batch[c].flatten().to_numpy() for c in ("first", "last"))
            row = np.repeat(np.arange(len(size)), batch["first"].value_lengths().fill_null(0).to_numpy())
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, offsets[row] + firsts, 1)
            np.add.at(edges, offsets[row] + lasts + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            begins, _ = _marked_spans(gone, np.repeat(np.arange(len(size)), size))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
            kept_data, kept_at = data[~gone], offsets - np.concatenate([[0], np.cumsum(removed)])
            kept = [kept_data[a:b].tobytes() for a, b in zip(kept_at[:-1], kept_at[1:], strict=True)]
            columns = [
                batch["doc_id"],
                pa.array(size),
                pa.array(removed),
                pa.array(np.bincount(text_of(begins, offsets), minlength=len(size))),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                pa.array(kept if keep_bytes else [None] * len(kept), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_bytes binary")
