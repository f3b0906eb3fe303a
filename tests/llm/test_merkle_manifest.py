"""Proofs and versions of the document tree against one computed in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dayledger.llm.merkle_manifest import manifest

DOCS = "doc_id bigint, text string, source string, lang string, n_chars bigint, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc: tuple) -> str:
    doc_id, text, source, lang, n_chars, _ = doc
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int, new: str) -> tuple[str, str, list[str]]:
    """The top, the top with ``new`` at one place, and the siblings on the way."""
    beside = []
    while len(nodes) > 1:
        start = at // 16 * 16
        run = nodes[start : start + 16]
        beside += run[: at - start] + run[at - start + 1 :]
        new = sha("".join([*run[: at - start], new, *run[at - start + 1 :]]))
        nodes, at = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], new, beside


def brute_force(docs: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc in docs:
        groups.setdefault(doc[2], []).append((doc[0], leaf(doc), leaf((doc[0], doc[1] and doc[1].replace("A", "a"), *doc[2:]))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = []
    for group in order:
        groups[group].sort()
        tops.append(climb([d[1] for d in groups[group]], 0, "")[0])
    rows = []
    for g, group in enumerate(order):
        for at, (doc_id, own, now) in enumerate(groups[group]):
            subroot, changed, low = climb([d[1] for d in groups[group]], at, now)
            root, folded, high = climb(tops, g, changed)
            rows.append((doc_id, own, subroot, root, sha("".join(low + high)), folded, folded == root))
    return sorted(rows, key=str)


def made_up(n: int) -> list[tuple]:
    """One source with most documents, many with one, and odd values."""
    sources = [None, "", "ä", "z", "Z"]
    docs = [(i, f"{'A' if i % 3 else 'b'} text {i}", "large" if i % 4 else (sources + [f"s{i}"] * 6)[i // 4 % 11], "en", i, None) for i in range(n)]
    return [*docs, (n, None, "large", None, None, None), (n + 1, "", "large", "", 0, None), (3, "A second text", "large", None, None, None), docs[5]]


@pytest.mark.parametrize("n", [600, 20])
def test_tree_against_plain_python(spark, n):
    docs = made_up(n)
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    # One level a task, so that blocks of 16 nodes make several tiers.
    result = manifest(frame, present={"text": F.translate("text", "A", "a")}, levels=1)
    assert sorted((tuple(r)[:7] for r in result.collect()), key=str) == brute_force(docs)
    assert all((len(r.copied) > 0) != r.verified for r in result.collect())


def test_levels_in_a_task_change_nothing(spark):
    frame = spark.createDataFrame(made_up(300), DOCS)
    present = {"text": F.upper("text")}
    assert sorted(manifest(frame, present=present).collect()) == sorted(manifest(frame, present=present, levels=2).collect())


def test_lone_and_missing_documents(spark):
    one = [(7, "A", "s", "en", 1, None)]
    row = manifest(spark.createDataFrame(one, DOCS)).first()
    assert row.leaf == row.subroot == row.root == leaf(one[0]) and row.verified and row.proof_sha256 == sha("")
    changed = manifest(spark.createDataFrame(one, DOCS), present={"text": F.lit("a")}).first()
    assert not changed.verified and changed.folded_root == leaf((7, "a", *one[0][2:]))
    assert manifest(spark.createDataFrame([], DOCS)).collect() == []
