"""The trie against one built in plain Python, with conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from dayledger.llm.prefix_trie import named_turns, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, place string"


def made_up() -> list[tuple]:
    """Few different turns, so that many conversations begin alike; one is long, two are equal."""
    draw = random.Random(3)
    texts = ["yes", "no", "", None, "a longer answer ß", "x" * 300]
    convs = {c: [(None if draw.random() < 0.1 else "user", draw.choice(texts[: 2 + c % 5])) for _ in range(draw.randint(1, 9))] for c in range(-5, 70)}
    convs[70] = convs[3]
    convs[71] = [("user", texts[i % 2]) for i in range(90)]
    convs[72] = convs[71][:50] + [("user", "other")] * 30
    convs[73] = convs[71][:64]
    return [(c, None if at == 0 and c % 7 == 0 else at, *turn, "own") for c, turns in convs.items() for at, turn in enumerate(turns)]


def brute_force(rows: list[tuple], ids: list[int]) -> list[tuple]:
    turns: dict = {c: [] for c in ids}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    members: dict = {}
    for conv, sequence in turns.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(tuple(sequence[:depth]), []).append(conv)
    children: dict = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1024, 8])
def test_trie_against_plain_python(spark, block):
    rows = made_up()
    ids = [*{r[0] for r in rows}, 500, 501]
    turns = named_turns(spark.createDataFrame(rows, TURNS).repartition(4))
    result = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"), block=block)
    assert sorted((tuple(r) for r in result.collect()), key=str) == brute_force(rows, ids)


def test_equal_and_repeated_turns_keep_an_order(spark):
    rows = [(1, 0, "user", "b", None), (1, 0, "user", "a", None), (1, 0, "user", "a", None), (2, 5, "user", "a", None)]
    ids = spark.createDataFrame([(1,), (2,)], "conv_id bigint")
    first, again = (sorted(prefix_trie(named_turns(spark.createDataFrame(r, TURNS)), ids).collect()) for r in (rows, rows[::-1]))
    assert first == again and max(r.depth for r in first) == 3


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(named_turns(none), none.select("conv_id")).collect() == []
