"""Groups documents that share most of their word shingles.

A document's set holds the runs of ``size`` words of its whole text, with A-Z
in lower case. Documents with equal sets are one node. Two nodes are linked if
their sets' intersection is at least ``percent`` of their union.

Candidates come from tensored banding. Two small collections of keys, each of
three minhashes, are computed for a set; every pair of one key from either
collection is the key of a table, so ``n + n`` keys serve ``n * n`` tables.
Sets that agree on 80 percent meet in one of 100 tables with a probability of
99.8 percent, for 60 minhashes instead of 600.

Candidates are then confirmed on their full texts. First, all nodes of a table
entry are compared with a few of them, drawn by hash. Where the links found so
far leave an entry in several components, the nodes outside the first head's
component are compared with all that they aren't connected to, unless the
counts of their shingles by class already rule a link out. So a large group of copies
costs a few comparisons per document rather than all pairs, and every
candidate pair is either confirmed, refuted or already connected.

Defined cases: a text with fewer than ``size`` words has all its words as one
shingle; a text without words is linked with nothing; rows that repeat an id
and text get equal results; a null id comes into no ``component_id`` but that
of a group without other ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.components import components
from dayledger.llm.map_texts import map_texts
from dayledger.llm.scratch import written
from dayledger.llm.text_arrays import chunks, mix, shingles, span_hashes, utf8, word_spans

#: Keys in either collection, and minhashes in each key.
KEYS, MINHASHES = 10, 3
#: Nodes of a table entry that all its nodes are compared with at first.
HEADS = 4
#: Classes of shingles, counted to bound the intersection of two sets from above.
CLASSES = 256

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
_SEEDS = mix(np.arange(1, 2 * KEYS * MINHASHES + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of each text, sorted, and the offsets of the texts in them."""
    data = _TO_LOWER[data]
    starts, ends, owner = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    keys, at = shingles(words, owner, size)
    owners = owner[at]
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(owner, short)
        whole = np.array([int(_sequence(words[a : a + n])) for a, n in zip(first, counts[short], strict=True)], np.uint64)
        keys, owners = np.concatenate([keys, whole]), np.concatenate([owners, short])
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[new], owners[new]
    return keys, np.searchsorted(owners, np.arange(len(offsets)))


def _sequence(words: np.ndarray) -> np.uint64:
    key = np.full(1, len(words), np.uint64)
    for word in words:
        key = mix(key * np.uint64(31) + word)
    return key[0]


def sketches(docs: DataFrame, size: int, text_col: str = "text") -> DataFrame:
    """``id, text_key, n_shingles, node, left_keys, right_keys, classes`` of every row; no node without words."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        keys, at = shingle_sets(data, offsets, size)
        n, full = np.diff(at), np.flatnonzero(np.diff(at))
        first = at[:-1][full]
        node = np.zeros(len(n), np.int64)
        bands = np.zeros((2 * KEYS, len(n)), np.uint64)
        if len(full):
            node[full] = mix(np.add.reduceat(mix(keys), first) + n[full].astype(np.uint64)).view(np.int64)
            for band in range(2 * KEYS):
                key = np.full(len(full), band, np.uint64)
                for seed in _SEEDS[band * MINHASHES : (band + 1) * MINHASHES]:
                    key = mix(key + np.minimum.reduceat(keys * seed, first))
                bands[band, full] = key
        lists = pa.array(np.arange(len(n) + 1) * KEYS, pa.int32())
        sides = [pa.ListArray.from_arrays(lists, pa.array(side.T.ravel().view(np.int64))) for side in (bands[:KEYS].copy(), bands[KEYS:].copy())]
        place = np.repeat(np.arange(len(n)), n) * CLASSES + (keys % np.uint64(CLASSES)).astype(np.int64)
        classes = pa.array(np.bincount(place, minlength=len(n) * CLASSES).astype(np.int32))
        return [n, pa.array(node, mask=n == 0), *sides, pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * CLASSES, pa.int32()), classes)]

    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    added = "n_shingles bigint, node bigint, left_keys array<bigint>, right_keys array<bigint>, classes array<int>"
    return map_texts(rows, "text", added, work, keep_text=False)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full sets agree, given ``node, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, left_at = utf8(batch.column(2))
            right, right_at = utf8(batch.column(3))
            good = []
            for low, high in chunks(left_at + right_at):
                sets = []
                for data, at in ((left, left_at), (right, right_at)):
                    part = at[low : high + 1]
                    sets.append(shingle_sets(data[part[0] : part[-1]], part - part[0], size))
                rows = [np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(at)) for _, at in sets]
                owned = [mix(keys + mix(row)) for (keys, _), row in zip(sets, rows, strict=True)]
                both = np.isin(owned[0], owned[1])
                common = np.bincount(rows[0][both].astype(np.int64), minlength=high - low)
                union = np.diff(sets[0][1]) + np.diff(sets[1][1]) - common
                good.append(100 * common >= percent * union)
            keep = pa.array(np.concatenate(good) if good else np.zeros(0, bool))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, and the row's ``text_key`` and ``group``."""
    rows = written(sketches(docs, size, text_col), "sketches")
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("id", "text_key", "left_keys", "right_keys", "n_shingles", "classes")).alias("one")
    )
    nodes = written(nodes.select("node", "one.*"), "nodes")
    entries = nodes.select("node", F.explode("left_keys").alias("left"), "right_keys").select(
        "node", F.explode(F.transform("right_keys", lambda right: F.xxhash64("left", right))).alias("entry")
    )
    shared = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = entries.join(shared.select(F.bitwise_not("entry").alias("key")), F.bitwise_not("entry") == F.col("key"))
    met = written(met.select("entry", "node"), "entries")
    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(k)), "node"))["node"] for k in range(HEADS)]
    heads = met.groupBy("entry").agg(F.array(*drawn).alias("heads")).select(F.bitwise_not("entry").alias("key"), "heads")
    met = met.join(heads, F.bitwise_not("entry") == F.col("key"))
    met = written(met.select("entry", "node", "heads", F.get("heads", F.lit(0)).alias("head")), "heads")

    wanted = met.select("node").distinct().join(nodes.select("node", "id", "text_key"), "node")
    source = docs.select(F.col("doc_id").alias("_id"), F.col(text_col).alias("text"))
    texts = source.join(wanted, F.col("_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key")))
    texts = texts.select("node", "text")
    if not rows.groupBy("id", "text_key").count().where("count > 1").isEmpty():
        texts = texts.dropDuplicates(["node"])  # else each repeat of a row would be compared with each of another
    texts = written(texts, "candidate-texts")

    first = met.select("node", F.explode("heads").alias("head")).where("node <> head")
    first = first.select(F.greatest("node", "head").alias("a"), F.least("node", "head").alias("b")).distinct()
    links = written(confirmed(first, texts, size, percent), "links")
    parts = components(links)

    def labelled(frame: DataFrame, column: str, name: str) -> DataFrame:
        known = parts.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        return frame.join(known, F.col(column) == F.col("_node"), "left").select(
            *frame.columns, F.coalesce("_component", column).alias(name)
        )

    placed = labelled(labelled(met, "node", "part"), "head", "head_part")
    unsettled = placed.where("part <> head_part").select("entry").distinct()
    facts = nodes.select("node", "n_shingles", "classes", "left_keys", "right_keys")
    placed = written(placed.drop("heads").join(unsettled, "entry").join(facts, "node"), "unsettled")
    columns = ("node", "part", *facts.columns[1:])
    outside = placed.where("part <> head_part").select("entry", *[F.col(c).alias(f"{c}_a") for c in columns])
    others = placed.select(
        F.bitwise_not("entry").alias("key"), *[F.col(c).alias(f"{c}_b") for c in columns], "head_part"
    )
    # A pair that meets in several entries counts in the first one only.
    left, right = (F.get(F.array_intersect(f"{side}_keys_a", f"{side}_keys_b"), F.lit(0)) for side in ("left", "right"))
    both = F.least("n_shingles_a", "n_shingles_b")
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    common = F.aggregate(F.zip_with("classes_a", "classes_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    possible = F.when((100 + percent) * both < percent * total, False).otherwise((100 + percent) * common >= percent * total)
    rest = (
        outside.join(
            others,
            (F.bitwise_not("entry") == F.col("key"))
            & (F.col("part_a") != F.col("part_b"))
            & ((F.col("part_b") == F.col("head_part")) | (F.col("node_a") < F.col("node_b")))
            & (F.col("entry") == F.xxhash64(left, right))
            & possible,
        )
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )
    parts = components(links.unionByName(written(confirmed(rest, texts, size, percent), "links")))

    groups = labelled(rows.select("id", "text_key", "n_shingles", "node"), "node", "group")
    lowest = groups.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("lowest")).select(F.bitwise_not("group").alias("key"), "lowest")
    return groups.join(lowest, F.bitwise_not("group") == F.col("key"), "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("lowest", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("lowest", "id")).alias("kept"),
        "text_key",
        "group",
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text_col: str = "text") -> DataFrame:
    """One document of each group: that with the lowest id, and of equal ids that with the lowest text hash."""
    rows = written(near_duplicates(docs, size, percent, text_col).where("kept"), "near-duplicates")
    same = F.coalesce("group", "text_key")
    one = rows.groupBy(F.col("doc_id").alias("_id"), same.alias("_group")).agg(F.min("text_key").alias("_text_key"), F.count("*").alias("_rows"))
    if not one.where("_rows > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", text_col])
    found = docs["doc_id"].eqNullSafe(one["_id"]) & (F.xxhash64(docs[text_col]) == one["_text_key"])
    return docs.join(one, found).select(*[docs[f"`{c}`"] for c in docs.columns])
