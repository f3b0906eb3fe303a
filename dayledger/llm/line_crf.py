"""Keeps documents whose lines read as content rather than boilerplate.

Plain counts reject the obvious cases: fewer than ten words, or over a fifth
of the words in five-word runs that occur more than once in the text. For the
rest, a linear-chain conditional random field labels each line as content or
boilerplate, from the line's look and its neighbours' labels (Viterbi
decoding). A document stays if at least half of its words stand in content.

The field is fitted here, on a bounded sample of labelled documents: lines of
good ones count as content, lines of bad ones as boilerplate. Its parameters
are a dozen numbers, so a larger sample would not change it much.

Defined cases: a null or empty text has no words and is rejected; repeated
rows get equal verdicts; without labels of both kinds all lines are content.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from dayledger.llm.labelled import training_sample
from dayledger.llm.map_texts import map_texts
from dayledger.llm.text_arrays import (
    IS_SPACE,
    later_copies,
    line_spans,
    mix,
    per_text,
    shingles,
    span_hashes,
    word_spans,
)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
MIN_CONTENT_SHARE = 0.5
#: Documents that the field is fitted on, at most.
TRAINING_DOCS = 4000
#: Lines of a document are fitted in runs of this many; decoding takes whole documents.
TRAINING_RUN = 32

COLUMNS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, content_share double, kept boolean"


def _bytes(text: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text.encode())] = True
    return table


_SYMBOL, _DIGIT = _bytes(SYMBOLS), _bytes("0123456789")
_UPPER, _MARK = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("!?=_~^{}[]\\/@")
_STOP = _bytes('.!?:;"')
_CHAR_START = (np.arange(256) & 0xC0) != 0x80


class Field(NamedTuple):
    """Weights of a line's features for content, and of pairs of labels (0 boilerplate, 1 content)."""

    weights: np.ndarray
    pairs: np.ndarray


class TextFacts(NamedTuple):
    """Counts of each text, and what is known of each line."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    line_text: np.ndarray


def text_facts(data: np.ndarray, offsets: np.ndarray) -> TextFacts:
    """Counts and line features of some texts."""
    n = len(offsets) - 1
    starts, ends, owner = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    n_words = np.bincount(owner, minlength=n)

    runs, at = shingles(hashes, owner, REPEAT_WORDS)
    keys = mix(runs + owner[at].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    repeated = at[order[np.append(equal, False) | np.append(False, equal)]] if len(at) else at
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + REPEAT_WORDS, -1)
    in_repeat = np.cumsum(edges)[:-1] > 0

    line_start, line_end, line_text = line_spans(data, offsets)
    line_hash = mix(span_hashes(data, line_start, line_end) + line_text.astype(np.uint64))
    first_word = np.searchsorted(starts, line_start)
    line_words = np.searchsorted(starts, line_end) - first_word
    filled = np.flatnonzero(line_words > 0)
    copies = np.zeros(len(line_start), bool)
    copies[filled] = later_copies(line_hash[filled])

    def in_line(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[line_end] - total[line_start]

    solid = np.maximum(in_line(~IS_SPACE[data]), 1)
    words = np.maximum(line_words, 1)
    again = np.zeros(len(starts) + 1, np.int64)
    again[1:-1] = np.cumsum(hashes[1:] == hashes[:-1])
    again[-1] = again[-2] if len(starts) else 0
    ends_well = np.zeros(len(line_start), bool)
    ends_well[filled] = _STOP[data[ends[first_word[filled] + line_words[filled] - 1] - 1]]
    features = np.stack(
        [
            np.ones(len(line_start)),
            np.minimum(4 * in_line(_SYMBOL[data]) / solid, 1),
            np.minimum(4 * in_line(_MARK[data]) / solid, 1),
            in_line(_UPPER[data]) / solid,
            in_line(_DIGIT[data]) / solid,
            (again[first_word + line_words] - again[first_word]) / words,
            line_words < 3,
            solid / words > 15,
            copies,
            ends_well,
        ],
        axis=1,
    )
    counts = {
        "n_words": n_words,
        "word_chars": per_text(_CHAR_START[data] & ~IS_SPACE[data], offsets),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[copies], minlength=n),
        "n_repeat_words": np.bincount(owner[in_repeat], minlength=n),
    }
    return TextFacts(counts, features, line_words, line_text)


def fit_field(features: np.ndarray, labels: np.ndarray, run: np.ndarray, steps: int = 200) -> Field:
    """Maximum likelihood with a small penalty, by gradient ascent over all runs of lines at once."""
    n_runs, width = int(run[-1]) + 1, int(np.bincount(run).max())
    place = np.arange(len(run)) - np.searchsorted(run, run)
    x = np.zeros((n_runs, width, features.shape[1]))
    y = np.zeros((n_runs, width), np.int64)
    real = np.zeros((n_runs, width), bool)
    x[run, place], y[run, place], real[run, place] = features, labels, True
    both = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)

    theta = np.zeros(features.shape[1] + 4)
    speed, scale = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, pairs = theta[:-4], theta[-4:].reshape(2, 2)
        emit = np.stack([np.zeros((n_runs, width)), x @ weights], axis=2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, width):
            new = np.logaddexp(forward[:, t - 1, :1] + pairs[0], forward[:, t - 1, 1:] + pairs[1]) + emit[:, t]
            forward[:, t] = np.where(real[:, t, None], new, forward[:, t - 1])
        for t in range(width - 2, -1, -1):
            ahead = backward[:, t + 1] + emit[:, t + 1]
            new = np.logaddexp(pairs[:, 0] + ahead[:, :1], pairs[:, 1] + ahead[:, 1:])
            backward[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None]
        content = np.exp(forward[..., 1] + backward[..., 1] - total)
        gradient = np.einsum("rt,rtf->f", np.where(real, y - content, 0), x)
        joint = forward[:, :-1, :, None] + pairs + (emit + backward)[:, 1:, None, :] - total[..., None, None]
        expected = np.exp(np.minimum(joint, 0))[both].sum(axis=0)
        gradient = np.concatenate([gradient, (seen - expected).ravel()]) / len(run) - 1e-4 * theta
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        theta += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return Field(theta[:-4], theta[-4:].reshape(2, 2))


def decode(field: Field, features: np.ndarray, line_text: np.ndarray, n_texts: int) -> np.ndarray:
    """The likeliest labels of all lines; texts advance together, line by line."""
    emit = np.stack([np.zeros(len(features)), features @ field.weights], axis=1)
    lengths = np.bincount(line_text, minlength=n_texts)
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    best, back = emit.copy(), np.zeros((len(emit), 2), np.int8)
    longest = int(lengths[0]) if n_texts else 0
    open_texts = np.searchsorted(-lengths, -np.arange(longest), "left")
    for t in range(1, longest):
        here = first[: open_texts[t]] + t
        ways = best[here - 1][:, :, None] + field.pairs
        back[here] = ways.argmax(axis=1)
        best[here] += ways.max(axis=1)
    label = np.zeros(len(emit), np.int64)
    last = first + lengths - 1
    label[last] = best[last].argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        here = first[: open_texts[t]] + t
        label[here - 1] = back[here, label[here]]
    return label


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", limit: int = TRAINING_DOCS) -> Field:
    """Fits the field on at most ``limit`` labelled documents."""

    def lines(data: np.ndarray, offsets: np.ndarray) -> list:
        facts = text_facts(data, offsets)
        parts = np.split(facts.features.astype(np.float32), np.flatnonzero(np.diff(facts.line_text)) + 1)
        return [[part.ravel() for part in parts]]

    rows = map_texts(training_sample(docs, labels, label_col, limit), "text", "features array<float>", lines, False).toArrow()
    width = text_facts(np.zeros(0, np.uint8), np.zeros(2, np.int64)).features.shape[1]
    kind = rows["label"].to_numpy()
    if len({*kind}) < 2:
        return Field(np.eye(width)[0], np.zeros((2, 2)))
    parts = [np.asarray(x.values).reshape(-1, width) for x in rows["features"]]
    run = np.concatenate([np.arange(len(p)) // TRAINING_RUN for p in parts])
    run = np.cumsum(np.concatenate([[0], (np.diff(np.repeat(np.arange(len(parts)), [len(p) for p in parts])) != 0) | (np.diff(run) != 0)]))
    return fit_field(np.concatenate(parts), np.repeat(kind, [len(p) for p in parts]), run)


def judge(docs: DataFrame, field: Field, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with their counts, the share of words in content lines, and the verdict ``kept``."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        facts = text_facts(data, offsets)
        c, n = facts.counts, len(offsets) - 1
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
        content = decode(field, facts.features, facts.line_text, n)
        good = np.bincount(facts.line_text, weights=content * facts.line_words, minlength=n)
        share = good / np.maximum(c["n_words"], 1)
        return [*c.values(), failed, share, ~failed & (share >= MIN_CONTENT_SHARE)]

    return map_texts(docs, text_col, COLUMNS, work, keep_text)
