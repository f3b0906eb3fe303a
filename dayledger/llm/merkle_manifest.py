"""A Merkle tree over documents, kept as a persistent tree with one version per changed document.

The leaves are digests of whole documents. In each group (a source, say) they
stand in order of their ids, and every 16 consecutive nodes get one parent,
level by level, until one node remains. These subroots, in order of their
groups, form the top of the tree in the same way.

The tree is built in aligned blocks of 4,096 nodes. One task raises a block by
three levels, and the tops of all blocks are the nodes of the next tier, so
no group is ever in one task. On the way back each block learns the siblings
above it. A changed document makes a new version of the tree that shares every
node with the original but its own ancestors: ``copied`` holds those, from the
lowest up, first within the block and then along the path above it.

Defined cases:
- a null value and an empty one give different leaves; null groups come first;
- rows that repeat an id are leaves of their own, in order of their digests;
- a lone leaf is its group's subroot, and a lone subroot the root;
- without documents the result is empty. Other columns are not returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.ordering import placed
from dayledger.llm.scratch import written

#: Nodes under one parent.
FAN = 16
#: Levels by which one task raises a block of FAN ** LEVELS nodes.
LEVELS = 3

NODE = "tree string, place bigint, size bigint, digest string"
PATH = "tree string, place bigint, digest string, subroot string, root string, before array<string>, after array<string>"


def leaf(values: Sequence[Column]) -> Column:
    """Digest of a document's values, each with its length, so that no two lists of values look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def raised(nodes: list[str], alone: bool, levels: int = LEVELS) -> list[list[str]]:
    """The nodes of a block and of each level above them; a block that is ``alone`` ends in one node."""
    rows = [nodes]
    while len(rows[-1]) > 1 if alone else len(rows) <= levels:
        below = rows[-1]
        rows.append([digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return rows


def siblings(row: list[str], at: int) -> tuple[str, str]:
    """What stands before and after a node under its parent."""
    start = at - at % FAN
    return "".join(row[start:at]), "".join(row[at + 1 : start + FAN])


def _by_block(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.shiftright("place", 4 * levels).alias("block"))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The node above each block, as nodes of the next tier."""
    block = FAN**levels

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        first, size = rows["place"][0].as_py(), rows["size"][0].as_py()
        node = raised(rows["digest"].to_pylist(), size <= block, levels)[-1][0]
        made = {"tree": rows["tree"][:1], "place": [first // block], "size": [-(-size // block)], "digest": [node]}
        return pa.table(made)

    return _by_block(nodes.select("tree", "place", "size", "digest"), levels).applyInArrow(top, NODE)


def _paths(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Siblings of each node of a block, up to the root."""
    rows, path = rows.sort_by("place"), above.to_pylist()[0]
    tiers = raised(rows["digest"].to_pylist(), rows["size"][0].as_py() <= FAN**levels, levels)
    sides = [[siblings(tier, at // FAN**k) for k, tier in enumerate(tiers[:-1])] for at in range(len(rows))]
    return pa.table(
        {
            "tree": rows["tree"],
            "place": rows["place"],
            "digest": rows["digest"],
            "subroot": pa.array([path["subroot"]] * len(rows), pa.string()),
            "root": pa.array([path["root"]] * len(rows), pa.string()),
            "before": pa.array([[s[0] for s in side] + path["before"] for side in sides], pa.list_(pa.string())),
            "after": pa.array([[s[1] for s in side] + path["after"] for side in sides], pa.list_(pa.string())),
        }
    )


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], work: Callable[[pa.Table, pa.Table], pa.Table], schema: str, levels: int) -> DataFrame:
    """Applies ``work`` to every block of nodes and the path above it.

    ``finish`` gives the paths above the tops once each tree has only one.
    """
    tops = written(_tops(nodes, levels), "tree-tops")
    if tops.where("size > 1").isEmpty():
        above = finish(tops)
    else:
        above = _climb(tops, finish, lambda rows, path: _paths(rows, path, levels), PATH, levels)
    return _by_block(nodes, levels).cogroup(above.groupBy("tree", "place")).applyInArrow(work, schema)


def manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    present: Mapping[str, Column] | None = None,
    id_col: str = "doc_id",
    group_col: str = "source",
    levels: int = LEVELS,
) -> DataFrame:
    """One row per document: its place in the tree, its proof, and the version that its present state makes.

    ``columns`` enter a leaf, in this order. ``present`` gives what some of
    them hold now, where that may differ from what the tree was built from.
    Returned are the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of
    all siblings on the way to the root), ``folded_root`` (the root of the
    document's version), ``verified`` (it is the root) and ``copied``.
    """
    present = dict(present or {})
    changed = F.lit(False)
    for name, value in present.items():
        changed = changed | ~value.eqNullSafe(F.col(f"`{name}`"))
    then = leaf([F.col(f"`{c}`") for c in columns])
    now = leaf([present.get(c, F.col(f"`{c}`")) for c in columns])
    group = F.col(f"`{group_col}`").cast("string")
    # Groups keep their order, and the null one comes first.
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(f"`{id_col}`").alias("id"), then.alias("digest"), F.when(changed, now).alias("now")
    )
    nodes = placed(written(leaves, "leaves"), ["tree"], ["id", "digest"], "leaves-sorted")
    id_type = leaves.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, copied array<string>"
    )

    def ends(tops: DataFrame) -> DataFrame:
        none = F.array().cast("array<string>")
        node = F.col("digest")
        return tops.select("tree", "place", "digest", node.alias("subroot"), node.alias("root"), none.alias("before"), none.alias("after"))

    def over_groups(subroots: DataFrame) -> DataFrame:
        """Paths from each group's subroot to the root."""
        ordered = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["tree"], ["group"], "subroots")
        ordered = written(ordered, "subroots")
        paths = _climb(ordered.drop("group"), ends, lambda rows, path: _paths(rows, path, levels), PATH, levels)
        return paths.join(ordered.select("place", "group"), "place").select(
            F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "digest", F.col("digest").alias("subroot"), "root", "before", "after"
        )

    def proofs(rows: pa.Table, path: pa.Table) -> pa.Table:
        rows, up = rows.sort_by("place"), path.to_pylist()[0]
        leaves, changes = rows["digest"].to_pylist(), rows["now"].to_pylist()
        tiers = raised(leaves, rows["size"][0].as_py() <= FAN**levels, levels)
        high = [*zip(up["before"], up["after"], strict=True)]
        # Siblings on the way up from each node, from the top of the block down, so that parents share theirs.
        texts = ["".join(a + b for a, b in high)]
        for tier in tiers[-2::-1]:
            sides = [siblings(tier, at) for at in range(len(tier))]
            texts = [a + b + texts[at // FAN] for at, (a, b) in enumerate(sides)]
        copied = []
        for at, new in enumerate(changes):
            made = []
            for before, after in [*(siblings(tier, at // FAN**k) for k, tier in enumerate(tiers[:-1])), *high] if new else ():
                new = digest(before + new + after)
                made.append(new)
            copied.append(made)
        root = up["root"]
        folded = [root if new is None else (made or [new])[-1] for new, made in zip(changes, copied, strict=True)]
        return pa.table(
            {
                "id": rows["id"],
                "leaf": rows["digest"],
                "subroot": pa.array([up["subroot"]] * len(rows), pa.string()),
                "root": pa.array([root] * len(rows), pa.string()),
                "proof_sha256": [digest(text) for text in texts],
                "folded_root": folded,
                "verified": [f == root for f in folded],
                "copied": pa.array(copied, pa.list_(pa.string())),
            }
        )

    return _climb(nodes, over_groups, proofs, schema, levels).withColumnRenamed("id", id_col)
