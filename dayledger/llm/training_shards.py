"""Writes token sequences to shards in training order, for sequential and resumable reads.

Texts are encoded, joined with an end mark after each, and cut into sequences
of equal length. Every sequence has a number from 0. A keyed Feistel network
permutes the numbers: it works on the next even power of two, and a result
beyond the last sequence is permuted again until it falls below (cycle
walking). So each sequence has its own slot, no shuffled list is ever held,
and whoever has the key can compute any slot alone.

Sequences are then range-partitioned by slot, and each shard is written by one
task as one file. A sequence takes the same number of bytes everywhere: slot
``s`` lies in shard ``s // per_shard`` at byte ``s % per_shard * stride``. A
reader that stopped goes on from its last slot. A shard is written under a
name of its own attempt and moved into place when complete, so a task can be
run again at any time.

Defined cases: null and empty texts give no tokens; the last sequence of an
input partition is filled up with end marks; repeated rows are encoded again;
an empty table gives no shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.scratch import written
from dayledger.llm.sentencepiece_viterbi import PieceModel
from dayledger.llm.text_arrays import chunks, mix, utf8

SEQUENCE_TOKENS = 4096
PER_SHARD = 4096
ROUNDS = 4


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number below ``total``; a permutation that the key selects."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for turn in range(ROUNDS):
            code = mix(right + mix(np.full(1, key, np.uint64) + np.uint64(turn)))
            left, right = right, left ^ (code & low)
        return left << np.uint64(half) | right

    out = once(numbers.astype(np.uint64))
    while (beyond := out >= total).any():
        out[beyond] = once(out[beyond])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, model: PieceModel, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``part, place, doc_ids, tokens``: sequences of each input partition, with the documents in them.

    Tokens are little-endian 16-bit or 32-bit numbers, compressed for the way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    width = token_type(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        packer = zstandard.ZstdCompressor()
        tokens, owners = np.zeros(0, width), np.zeros(0, np.int64)

        def cut(n: int) -> pa.RecordBatch:
            rows = owners[: n * length].reshape(n, -1)
            opens = np.ones(rows.shape, bool)
            opens[:, 1:] = rows[:, 1:] != rows[:, :-1]
            ids = [[None if x == _NO_ID else x for x in dict.fromkeys(row[new].tolist())] for row, new in zip(rows, opens, strict=True)]
            packed = [packer.compress(tokens[i * length : (i + 1) * length].tobytes()) for i in range(n)]
            columns = [pa.array([part] * n, pa.int32()), pa.array(range(place, place + n), pa.int64())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int64())), pa.array(packed, pa.binary())], names=names)

        for batch in batches:
            doc_ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            data, offsets = utf8(batch.column(1))
            for low, high in chunks(offsets):
                cuts = offsets[low : high + 1]
                ids, at = shared.value.encode(data[cuts[0] : cuts[-1]], cuts - cuts[0])
                filled = np.diff(at) > 0
                ids = np.insert(ids, at[1:][filled], end_id)
                tokens = np.concatenate([tokens, ids.astype(width)])
                owners = np.concatenate([owners, np.repeat(doc_ids[low:high], np.diff(at) + filled)])
                if n := len(tokens) // length:
                    yield cut(n)
                    tokens, owners, place = tokens[n * length :], owners[n * length :], place + n
        if len(tokens):
            tokens = np.concatenate([tokens, np.full(length - len(tokens), end_id, width)])
            yield cut(1)

    names = ["part", "place", "doc_ids", "tokens"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "part int, place bigint, doc_ids array<bigint>, tokens binary")


_NO_ID = np.iinfo(np.int64).min


def token_type(model: PieceModel) -> np.dtype:
    return np.dtype("<u2" if model.size <= 1 << 16 else "<u4")


def write_shards(
    docs: DataFrame, model: PieceModel, end_id: int, folder: str, key: int, length: int = SEQUENCE_TOKENS, per_shard: int = PER_SHARD
) -> DataFrame:
    """Writes all shards and returns their index: ``slot, shard, byte_offset, doc_ids, checksum``, one row per sequence."""
    sequences = written(token_sequences(docs, model, end_id, length), "sequences")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per partition
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    first = parts.select("part", F.coalesce(before, F.lit(0)).alias("first"))
    total = sequences.count()
    stride = length * token_type(model).itemsize

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = pa.array(slots(batch.column(0).to_numpy(), total, key))
            yield pa.RecordBatch.from_arrays([slot, *batch.columns[1:]], names=["slot", "doc_ids", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        opener = zstandard.ZstdDecompressor()
        shard, out, name = -1, None, ""
        for batch in batches:
            sums = []
            for slot, packed in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                if slot // per_shard != shard:
                    if out:
                        out.close()
                        store.move(name, f"{root}/{shard:08d}.tokens")
                    shard, name = slot // per_shard, f"{root}/.{slot // per_shard:08d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(name)
                tokens = opener.decompress(packed.as_py())
                out.write(tokens)
                sums.append(int(mix(np.frombuffer(tokens, np.uint64) + np.arange(len(tokens) // 8, dtype=np.uint64)).sum() >> np.uint64(1)))
            slot = batch.column(0).to_numpy()
            columns = [batch.column(0), pa.array(slot // per_shard), pa.array(slot % per_shard * stride), batch.column(1), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["slot", "shard", "byte_offset", "doc_ids", "checksum"])
        if out:
            out.close()
            store.move(name, f"{root}/{shard:08d}.tokens")

    # One row per input partition: small enough to send everywhere, so the sequences are shuffled once.
    numbered = sequences.join(F.broadcast(first), "part").select((F.col("first") + F.col("place")).alias("number"), "doc_ids", "tokens")
    placed = numbered.mapInArrow(place, "slot bigint, doc_ids array<bigint>, tokens binary")
    n_shards = max(1, -(-total // per_shard))
    ranged = placed.repartitionByRange(n_shards, F.floor(F.col("slot") / per_shard)).sortWithinPartitions("slot")
    index = ranged.mapInArrow(write, "slot bigint, shard bigint, byte_offset bigint, doc_ids array<bigint>, checksum bigint")
    return written(index, "shard-index")


def read_slots(folder: str, first: int, count: int, model: PieceModel, length: int = SEQUENCE_TOKENS, per_shard: int = PER_SHARD) -> Iterator[np.ndarray]:
    """Sequences from slot ``first`` on, as a training job reads them."""
    store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    stride = length * token_type(model).itemsize
    for slot in range(first, first + count):
        with store.open_input_file(f"{root}/{slot // per_shard:08d}.tokens") as file:
            yield np.frombuffer(file.read_at(stride, slot % per_shard * stride), token_type(model))
