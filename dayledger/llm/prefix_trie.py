"""Prefix trie of conversations: what they share, and what sharing saves.

Every distinct beginning of a conversation is a node; the root stands for the
empty one. The trie is built by halving. Sequences are cut at half depth, and
each distinct upper half gives its end a name. The upper halves form the top
of the trie; the lower halves, each under the name of its cut, form the forest
below. Both are cut again in the same step, until single turns remain. Totals
then go the other way: at each cut, what lies below is added to the turns
above it.

The name of a beginning combines 128-bit hashes of its turns and their places,
so equal beginnings get equal names wherever they are cut. Equal sequences
merge after each cut, so a beginning that very many conversations share is one
row from then on. Conversations of more than 1,024 turns are cut into blocks
first, and the ends of blocks form a trie of their own.

Defined cases:
- a null role or text counts as an empty one; turns without a number come first;
- repeated rows are turns of their own; turns with equal numbers stand in order of their digests;
- conversations given without turns are members of the root alone;
- without conversations there are no nodes. Other columns are not used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.ordering import placed
from dayledger.llm.scratch import written

#: Turns of one conversation that a row holds at most.
BLOCK = 1024

_NO_ONE = hashlib.sha256(b"").hexdigest()


def named_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, place, turn_key, n_chars``: turns in order from 0, their role and text as one digest."""
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    key = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    keyed = turns.select(
        F.col(f"`{conv_col}`").alias("conv_id"), F.col(f"`{turn_col}`").alias("turn"), key.alias("turn_key"), F.char_length(text).cast("long").alias("n_chars")
    )
    return placed(written(keyed, "turns"), ["conv_id"], ["turn", "turn_key"], "turns-sorted").select("conv_id", "place", "turn_key", "n_chars")


def _joined(name: Column, item: Column) -> Column:
    """Name of the sequence that follows ``name`` by one item, or by a sequence of items."""
    return F.struct(name["a"].bitwiseXOR(item["a"]).alias("a"), name["b"].bitwiseXOR(item["b"]).alias("b"))


def _end(name: Column, items: Column) -> Column:
    return F.aggregate(items, name, _joined)


def _halved(strands: DataFrame, half: int) -> DataFrame:
    """Strands cut at half depth, equal ones merged.

    A strand is a sequence of items below the node ``above``, with the number
    and the lowest id of the conversations that hold it, and how many of them
    end with it.
    """
    goes_on = F.size("items") > half
    upper = F.slice("items", 1, half)
    both = F.array(
        F.struct("above", "depth", upper.alias("items"), F.when(goes_on, 0).otherwise(F.col("ends")).alias("ends")),
        F.when(
            goes_on,
            F.struct(
                _end(F.col("above"), upper).alias("above"),
                (F.col("depth") + half).alias("depth"),
                F.slice("items", half + 1, half).alias("items"),
                F.col("ends").alias("ends"),
            ),
        ),
    )
    cut = strands.select(F.explode(F.array_compact(both)).alias("half"), "n", "lowest").select("half.*", "n", "lowest")
    return _merged(cut)


def _merged(strands: DataFrame) -> DataFrame:
    return strands.groupBy("above", "depth", "items").agg(F.sum("n").alias("n"), F.min("lowest").alias("lowest"), F.sum("ends").alias("ends"))


def _cut(strands: DataFrame, height: int) -> dict[int, DataFrame]:
    """Strands of at most ``height``, half of it, and so on to 1."""
    levels = {height: written(_merged(strands), "strands")}
    while height > 1:
        height //= 2
        levels[height] = written(_halved(levels[height * 2], height), "strands")
    return levels


def _nodes(levels: dict[int, DataFrame]) -> DataFrame:
    """One row per node: strands of one item."""
    item = F.col("items")[0]
    return levels[1].select(
        _joined(F.col("above"), item).alias("name"), "above", "depth", "n", "lowest", "ends", item["n_chars"].alias("n_chars")
    )


def _grafted(levels: dict[int, DataFrame], own: DataFrame) -> DataFrame:
    """``name, leaves, saved``: each node's own values and those of all nodes below it.

    ``own`` holds ``name, above, depth, leaves, saved``. At each height the
    totals under a cut are added to the nodes of the upper half that ends there.
    """
    parts, height = own, 2
    while height in levels:
        half = height // 2
        below = _summed(parts.where(F.col("depth") % height == half), F.col("above").alias("cut"))
        uppers = levels[half].where((F.col("depth") % height == 0) & (F.size("items") == half) & (F.col("n") > F.col("ends")))
        path = F.aggregate(
            F.slice("items", 1, half),
            F.array(F.col("above")),
            lambda names, item: F.concat(names, F.array(_joined(F.element_at(names, -1), item))),
        )
        uppers = uppers.select("depth", path.alias("names")).withColumn("cut", F.element_at("names", -1))
        added = uppers.join(below, "cut").select("depth", "names", "leaves", "saved", F.posexplode(F.slice("names", 2, half)).alias("at", "name"))
        added = _summed(added, "name", F.col("names")[F.col("at")].alias("above"), (F.col("depth") + F.col("at")).alias("depth"))
        parts = parts.unionByName(written(added, "grafts"))
        height *= 2
    return _summed(parts, "name")


def _summed(values: DataFrame, *keys: str | Column) -> DataFrame:
    return values.groupBy(*keys).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _without_place(items: Column) -> Column:
    return F.transform(items, lambda i: F.struct(i["a"].alias("a"), i["b"].alias("b"), i["n_chars"].alias("n_chars")))


def _height(longest: int) -> int:
    return 1 << max(longest - 1, 0).bit_length()


def _ends(members: DataFrame) -> DataFrame:
    """``name, ends_sha256``: hash of the ascending ids of the conversations that end at each node.

    Ids are sorted over all tasks and joined to texts there, so the task that
    hashes a node gets few long rows, however many conversations end there.
    """
    keys = ["name", "conv_id"]
    ordered = members.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch[c].to_numpy() for c in ("a", "b"))
                starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
                ids = pa.ListArray.from_arrays(pa.array([*starts, len(a)], pa.int32()), pc.cast(batch["conv_id"], pa.string()))
                firsts = batch.take(pa.array(starts))
                yield pa.RecordBatch.from_arrays([firsts["a"], firsts["b"], firsts["conv_id"], pc.binary_join(ids, ",")], names=["a", "b", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    flat = ordered.select("name.a", "name.b", "conv_id")
    texts = flat.mapInArrow(join, "a bigint, b bigint, first bigint, ids string").repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return texts.mapInArrow(hashed, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("name"), "ends_sha256")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r, strict=True)) for r in rows], pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per node of the trie over ``turns``, which holds what ``named_turns`` returns.

    ``conversations`` holds every ``conv_id`` once, those without turns too.
    A node is known by its lowest member ``conv_id`` and its ``depth``. It has
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters of its subtree that need no second copy) and
    ``ends_sha256`` (of the conversations that end at it).
    """
    # The root is an item of its own before the first turn.
    place = F.col("place") + 1
    items = turns.select(
        "conv_id", place.alias("place"), F.xxhash64(place, "turn_key").alias("a"), F.xxhash64("turn_key", place).alias("b"), "n_chars"
    ).unionByName(conversations.select(F.col("conv_id"), *[F.lit(v).cast("long").alias(c) for c, v in (("place", 0), ("a", 1), ("b", 1), ("n_chars", 0))]))
    item = F.struct("place", "a", "b", "n_chars")
    blocks = items.groupBy("conv_id", F.floor(F.col("place") / block).alias("block")).agg(
        F.array_sort(F.collect_list(item)).alias("items"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    )
    # One row for each block of turns, so even a very long conversation is short here.
    order = Window.partitionBy("conv_id").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    above = F.struct(*[F.coalesce(F.bit_xor(c).over(before), F.lit(0).cast("long")).alias(c) for c in ("a", "b")])
    blocks = blocks.select(
        "conv_id", "block", "a", "b", above.alias("above"), _without_place(F.col("items")).alias("items"),
        F.lead("block").over(order).isNull().cast("long").alias("ends"),
    )
    blocks = written(blocks, "blocks")
    strands = blocks.select("above", (F.col("block") * block).alias("depth"), "items", F.lit(1).alias("n"), F.col("conv_id").alias("lowest"), "ends")
    longest, most = blocks.agg(F.max(F.size("items")), F.max("block")).first()
    levels = _cut(strands, _height(longest or 1))
    nodes = written(_nodes(levels), "nodes")

    values = nodes.select(
        "name", "above", "depth", (F.col("ends") == F.col("n")).cast("long").alias("leaves"), ((F.col("n") - 1) * F.col("n_chars")).alias("saved")
    )
    totals = _grafted(levels, values)
    if most:
        totals = written(totals, "totals")
        totals = _summed(totals.unionByName(_grafted(levels, _below_blocks(blocks, nodes, totals, block, most))), "name")

    children = nodes.groupBy(F.col("above").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    whole = nodes.join(totals, "name").join(children, "name", "left").join(_ends(blocks.where("ends = 1").select("conv_id", _joined(F.col("above"), F.struct("a", "b")).alias("name"))), "name", "left")
    # The inverted key makes the join shuffle both sides itself, so that adaptive
    # execution can split the children of one node over several tasks.
    parents = nodes.select(F.bitwise_not("name.a").alias("key"), F.col("name.b").alias("key_b"), F.col("lowest").alias("parent_conv_id"))
    on = (F.bitwise_not("above.a") == F.col("key")) & (F.col("above.b") == F.col("key_b"))
    return whole.join(parents, on, "left").select(
        F.col("lowest").alias("conv_id"),
        "depth",
        "parent_conv_id",
        F.col("n").alias("n_convs"),
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NO_ONE)).alias("ends_sha256"),
    )


def _below_blocks(blocks: DataFrame, nodes: DataFrame, totals: DataFrame, block: int, most: int) -> DataFrame:
    """What lies below the last node of each full block, as values of that node.

    The full blocks of a conversation are the items of a shorter one, whose
    nodes hold the totals of the blocks that follow them.
    """
    item = F.struct("block", "a", "b", F.lit(0).cast("long").alias("n_chars"))
    full = blocks.where("ends = 0").groupBy("conv_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    zero = F.lit(0).cast("long")
    strands = full.select(
        F.struct(zero.alias("a"), zero.alias("b")).alias("above"), zero.alias("depth"), _without_place(F.col("items")).alias("items"),
        F.lit(1).cast("long").alias("n"), F.col("conv_id").alias("lowest"), F.lit(1).cast("long").alias("ends"),
    )
    levels = _cut(strands, _height(most))
    heads = nodes.where((F.col("depth") > 0) & (F.col("depth") % block == 0)).select("name", F.col("above").alias("end"))
    following = _summed(heads.join(totals, "name").drop("name"), F.col("end").alias("name"))
    sums = _grafted(levels, _nodes(levels).select("name", "above", "depth").join(following, "name"))
    return written(nodes.select("name", "above", "depth").join(sums, "name"), "block-totals")
