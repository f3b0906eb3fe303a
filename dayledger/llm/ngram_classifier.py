"""Scores documents for quality with logistic regression over hashed word n-grams.

Words here are runs of letters and digits, and runs of other characters; pairs
of neighbours count too, and a word that repeats the one before it counts as
one common pair. A text's score is the logistic of the mean weight of its
words and pairs, a sparse dot product. The weights are learned with
follow-the-regularised-leader updates, which leave rare n-grams at zero.

Learning takes a bounded sample of labelled documents and never one of the
held-out fifth. Only the text enters a score.

Defined cases: a null or empty text gets the score of the bias alone; repeated
rows get equal scores; without labels of both kinds every score is their rate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.labelled import held_out, training_sample
from dayledger.llm.map_texts import map_texts
from dayledger.llm.text_arrays import IS_SPACE, mix, span_hashes, text_of

#: Documents that the weights are learned from, at most.
TRAINING_DOCS = 5000
PASSES = 3
SLOTS = 1 << 18
THRESHOLD = 0.3

_KIND = np.ones(256, np.int8)
_KIND[[b for b in range(128) if not chr(b).isalnum()]] = 2
_KIND[IS_SPACE] = 0


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and pairs of words, and the text of each, in order of texts."""
    kind = np.concatenate([[0], _KIND[data]])
    turn = kind[1:] != kind[:-1]
    edges = offsets[:-1]
    turn[edges[edges < len(data)]] = True
    cuts = np.flatnonzero(turn)
    ends = np.append(cuts[1:], len(data))[: len(cuts)]
    word = _KIND[data[cuts]] > 0
    starts, ends = cuts[word], ends[word]
    owner, hashes = text_of(starts, offsets), span_hashes(data, starts, ends)
    together = np.flatnonzero(owner[1:] == owner[:-1])
    left, right = hashes[together], hashes[together + 1]
    pairs = np.where(left == right, np.uint64(1), mix(left * np.uint64(3) + right))
    slots = np.concatenate([hashes, pairs]) % np.uint64(SLOTS)
    owners = np.concatenate([owner, owner[together]])
    order = np.argsort(owners, kind="stable")
    return slots[order].astype(np.int32), owners[order]


def learn(texts: list[np.ndarray], labels: np.ndarray, passes: int = PASSES, alpha: float = 20.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> Model:
    """Follow-the-regularised-leader over texts given as slots, in their order, ``passes`` times."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weight(slots: np.ndarray) -> np.ndarray:
        lead = z[slots]
        shrunk = np.sign(lead) * l1 - lead
        return np.where(np.abs(lead) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[slots])) / alpha + l2))

    found = [np.unique(t, return_counts=True) for t in texts]
    for _ in range(passes):
        for (slots, counts), label in zip(found, labels, strict=True):
            x = np.append(counts / max(counts.sum(), 1), 0.1)
            slots = np.append(slots, SLOTS)
            w = weight(slots)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label
            gradient = error * x
            z[slots] += gradient - (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / alpha * w
            n[slots] += gradient**2
    weights = weight(np.arange(SLOTS + 1))
    return Model(weights[:-1].astype(np.float32), float(weights[-1] * 0.1))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", limit: int = TRAINING_DOCS) -> Model:
    """Learns from at most ``limit`` labelled documents outside the held-out fifth."""

    def slots(data: np.ndarray, offsets: np.ndarray) -> list:
        found, owner = ngrams(data, offsets)
        ends = np.searchsorted(owner, np.arange(len(offsets)))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))]

    sample = training_sample(docs, labels, label_col, limit)
    rows = map_texts(sample, "text", "slots array<int>", slots, keep_text=False).toArrow().combine_chunks()
    kind = rows["label"].to_numpy()
    if len({*kind}) < 2:
        rate = np.clip(kind.mean() if len(kind) else 0.5, 0.01, 0.99)
        return Model(np.zeros(SLOTS, np.float32), float(np.log(rate / (1 - rate))))
    texts = [np.asarray(x.values) for x in rows["slots"]]
    order = np.lexsort(([len(t) for t in texts], [int(mix(t[:50].astype(np.uint64)).sum() >> np.uint64(1)) for t in texts]))
    return learn([texts[i] for i in order], kind[order])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with ``held_out``, ``score`` and ``predicted``."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        slots, owner = ngrams(data, offsets)
        n = len(offsets) - 1
        total = np.bincount(owner, weights=model.weights[slots], minlength=n)
        mean = total / np.maximum(np.bincount(owner, minlength=n), 1)
        return [1 / (1 + np.exp(-np.clip(mean + model.bias, -35, 35)))]

    scored = map_texts(docs, text_col, "score double", work, keep_text)
    return scored.withColumns({"held_out": held_out(id_col), "predicted": (F.col("score") >= THRESHOLD).cast("int")})
