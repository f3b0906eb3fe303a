"""Language of each text, and of each span where languages are mixed.

Words are runs of letters. The script of a word narrows its languages to those
that were seen in it; letter triples and the word itself then score each of
them. The Viterbi path through these scores, with a penalty for every change
of language, cuts the text into spans. The text's language is the one
with most letters in its spans, and ``score`` is their share of all letters.

Languages are learned from the documents' own labels: per language, from about
``limit`` documents at most, chosen by their ids. A held-out quarter of all
documents never takes part, and only texts enter a prediction.

Defined cases:
- a null text and one without letters are ``und`` with score 0, and have no spans;
- so are all texts where no language could be learned;
- a script that no language was seen in leaves all of them possible; of equal
  languages the first by name wins;
- added columns replace own columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.map_texts import map_texts
from dayledger.llm.text_arrays import CHUNK_BYTES, IS_SPACE, chunks, mix, span_hashes, text_of, utf8

#: Documents that each language is learned from, about at most.
TRAINING_DOCS = 1000
#: What a change of language costs, as a log-likelihood.
SWITCH = 12.0
#: The most that one word says against a language.
WORD_LIMIT = 10.0
SLOTS = 1 << 17
UNKNOWN = "und"

#: First and last code point of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0xAA), (0xB5, 0xB5), (0xBA, 0xBA), (0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x36F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x58F)],
    "hebrew": [(0x591, 0x5F4)],
    "arabic": [(0x610, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "indic": [(0x900, 0xDFF)],
    "thai": [(0xE01, 0xE4E)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7A3)],
    "kana": [(0x3041, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
    "other": [(0xE80, 0x109F), (0x1200, 0x1DFF), (0x2C00, 0x2DFF), (0xA000, 0xABFF), (0xF900, 0xFDFF), (0xFE70, 0xFFDC), (0x10000, 0x1EFFF)],
}
_RANGES = sorted((first, last, number) for number, ranges in enumerate(SCRIPTS.values(), 1) for first, last in ranges)
_EDGES = np.array([edge for first, last, _ in _RANGES for edge in (first, last + 1)])
_INSIDE = np.array([0] + [x for *_, number in _RANGES for x in (number, 0)], np.int8)


def _script_of(points: np.ndarray) -> np.ndarray:
    return _INSIDE[np.searchsorted(_EDGES, points, "right")]


_ASCII = np.where(np.arange(256) < 0x80, _script_of(np.arange(256)), 0).astype(np.int8)


class Words(NamedTuple):
    """Words of some texts: their text, first character, letters, script, and scores or slots."""

    text: np.ndarray
    start: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    found: np.ndarray


class Languages(NamedTuple):
    """Names, log-likelihood of each slot, and which scripts each language is written in."""

    names: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the slot of each letter triple and of each word, and where a word's triples start."""
    begins = (data & 0xC0) != 0x80
    at = np.flatnonzero(begins)
    script = _ASCII[data[at]]
    wide = np.flatnonzero(data[at] >= 0x80)
    padded = np.append(data, np.zeros(3, np.uint8))
    first, second, third, fourth = (padded[at[wide] + k].astype(np.int32) for k in range(4))
    points = np.where(first < 0xE0, (first & 31) << 6 | second & 63, (first & 15) << 12 | (second & 63) << 6 | third & 63)
    points = np.where(first >= 0xF0, (first & 7) << 18 | (second & 63) << 12 | (third & 63) << 6 | fourth & 63, points)
    script[wide] = _script_of(points)

    # Words as ranges of characters; none runs from one text into the next.
    letter = script > 0
    new_text = np.zeros(len(at) + 1, bool)
    text_start = np.searchsorted(at, offsets)
    new_text[text_start] = True
    opens = letter & (np.append(True, ~letter[:-1])[: len(at)] | new_text[:-1])
    closes = letter & (np.append(~letter[1:], True)[: len(at)] | new_text[1:])
    low, high = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    byte_at = np.append(at, len(data))
    starts, ends = byte_at[low], byte_at[high]

    # Lower case for ASCII and for the accented letters of Latin-1.
    small = data.copy()
    small[(data >= 0x41) & (data <= 0x5A)] += 32
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    small[after[(data[after] >= 0x80) & (data[after] <= 0x9E)]] += 32

    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.repeat(starts - firsts, lengths) + np.arange(int(lengths.sum()))
    inner = small[place].astype(np.uint64)
    left, right = np.append(0, inner[:-1])[: len(inner)], np.append(inner[1:], 0)[: len(inner)]
    left[firsts], right[firsts + lengths - 1] = 0, 0
    triples = mix(left.astype(np.uint64) << np.uint64(16) | inner << np.uint64(8) | right.astype(np.uint64))
    whole = span_hashes(small, starts, ends)
    half = np.uint64(SLOTS // 2)
    owner = text_of(starts, offsets)
    words = Words(owner, low - text_start[owner], high - low, script[low].astype(np.int64), firsts)
    return words, (triples % half).astype(np.int32), (whole % half + half).astype(np.int32)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """One very long text in pieces that end between words where possible; anything else as it is."""
    if len(offsets) > 2 or len(data) <= 2 * CHUNK_BYTES:
        yield data, offsets, 0
        return
    low = chars = 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        if high < len(data):
            part = data[low:high]
            spaces, begins = np.flatnonzero(IS_SPACE[part]), np.flatnonzero((part & 0xC0) != 0x80)
            high = low + int(spaces[-1] if len(spaces) and spaces[-1] else begins[-1])
        part = data[low:high]
        yield part, np.array([0, len(part)]), chars
        low, chars = high, chars + int(((part & 0xC0) != 0x80).sum())


def scored_words(languages: Languages, data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words with what each says about each language, relative to the likeliest."""
    parts = []
    for part, edges, chars in _pieces(data, offsets):
        words, triples, whole = _slots(part, edges)
        total = languages.weights[:, whole]
        if len(whole):
            total = total + np.add.reduceat(languages.weights[:, triples], words.found, axis=1)
        possible = languages.scripts[:, words.script]
        total = np.where(possible | ~possible.any(axis=0), total, -np.inf)
        total = np.maximum(total - total.max(axis=0, initial=-1e30), -WORD_LIMIT)
        parts.append(words._replace(start=words.start + chars, found=total.T.astype(np.float32)))
    return Words(*(np.concatenate(columns) for columns in zip(*parts, strict=True)))


def best_path(scores: np.ndarray, text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of each word on the likeliest path through its text.

    Where neighbouring words agree on a language so clearly that two changes
    would cost less than any other, the path takes it for all of them. What
    lies between such runs is decided on its own, all stretches at once.
    """
    if scores.shape[1] < 2 or not len(scores):
        return np.zeros(len(scores), np.int64)
    path = scores.argmax(axis=1)
    ordered = np.partition(scores, -2, axis=1)
    lead = (ordered[:, -1] - ordered[:, -2]).astype(np.float64)
    new_text = np.append(True, text[1:] != text[:-1])
    runs = np.flatnonzero(new_text | np.append(True, path[1:] != path[:-1]))
    free = np.repeat(np.add.reduceat(lead, runs) <= 2 * switch, np.diff(np.append(runs, len(path))))
    low = np.flatnonzero(free & (new_text | np.append(True, ~free[:-1])))
    high = np.flatnonzero(free & (np.append(new_text[1:], True) | np.append(~free[1:], True))) + 1
    # Each stretch takes in the settled words beside it.
    opened, closed = ~new_text[low], ~np.append(new_text, True)[high]
    counts = high - low + opened + closed
    first = np.cumsum(counts) - counts
    at = np.repeat(low - opened - first, counts) + np.arange(int(counts.sum()))
    taken = scores[at].astype(np.float64)
    settled = ~free[at]
    taken[settled] = np.where(np.arange(scores.shape[1]) == path[at[settled], None], 0, -1e9)
    found = _viterbi(taken, first, counts, switch)
    path[at[~settled]] = found[~settled]
    return path


def _viterbi(scores: np.ndarray, first: np.ndarray, counts: np.ndarray, switch: float) -> np.ndarray:
    """Best labels of stretches given by their first word and length; all advance together, word by word."""
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), "left")
    best, stays, leader = scores, np.ones(scores.shape, bool), np.zeros(len(scores), np.int64)
    for t in range(1, longest):
        here = first[: active[t]] + t
        before = best[here - 1]
        top = before.max(axis=1, keepdims=True)
        leader[here - 1] = before.argmax(axis=1)
        stays[here] = before >= top - switch
        best[here] += np.maximum(before, top - switch) - top
    path = np.zeros(len(scores), np.int64)
    last = first + counts - 1
    path[last] = best[last].argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        here = first[: active[t]] + t
        now = path[here]
        path[here - 1] = np.where(stays[here, now], now, leader[here - 1])
    return path


def held_out(doc_id: str) -> Column:
    """One document in four, chosen by its id, which no language is learned from."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limit: int = TRAINING_DOCS) -> Languages:
    """Counts letter triples and words in labelled documents outside the held-out quarter."""
    known = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    known = known.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("id"))
    # One row per language, so that the texts themselves are read once and not moved.
    shares = [F.lit(x) for row in known.groupBy("lang").count().collect() for x in (row["lang"], min(1.0, limit / row["count"]))]
    share = F.element_at(F.create_map(*shares), F.col("lang")) if shares else F.lit(0.0)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            data, offsets = utf8(batch["text"])
            for low, high in chunks(offsets):
                cut = offsets[low : high + 1]
                for part, edges, _ in _pieces(data[cut[0] : cut[-1]], cut - cut[0]):
                    words, triples, whole = _slots(part, edges)
                    owner = np.repeat(words.text, np.diff(np.append(words.found, len(triples))))
                    for lang in {*langs[low:high]}:
                        same = langs[low:high] == lang
                        slots = [triples[same[owner]], whole[same[words.text]], SLOTS + words.script[same[words.text]]]
                        tally = np.bincount(np.concatenate(slots), minlength=SLOTS + len(SCRIPTS) + 1)
                        seen[lang] = seen.get(lang, 0) + tally
        for lang, tally in seen.items():
            slots = np.flatnonzero(tally)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(slots), "slot": slots, "n": tally[slots]})

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted({*counted["lang"].to_pylist()})
    table = np.zeros((len(names), SLOTS + len(SCRIPTS) + 1))
    row = np.searchsorted(np.array(names, object), np.array(counted["lang"].to_pylist(), object)) if names else []
    table[row, counted["slot"].to_numpy()] = counted["n"].to_numpy()
    weights = []
    for part in (table[:, : SLOTS // 2], table[:, SLOTS // 2 : SLOTS]):
        weights.append(np.log((part + 0.5) / (part.sum(axis=1, keepdims=True) + 0.5 * part.shape[1])))
    written_in = table[:, SLOTS:]
    return Languages(names, np.concatenate(weights, axis=1).astype(np.float32), written_in >= 0.01 * written_in.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with ``held_out``, ``lang_pred``, ``score`` and ``spans``.

    Each span has ``start`` and ``length`` in characters, so that
    ``substring(text, start, length)`` is its text, and ``lang``.
    """

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        n = len(offsets) - 1
        if not languages.names:
            return [np.full(n, -1), np.zeros(n), *[pa.array([[]] * n, pa.list_(pa.int64()))] * 3]
        words = scored_words(languages, data, offsets)
        path = best_path(words.found, words.text)
        size = len(languages.names)
        letters = np.bincount(words.text * size + path, weights=words.letters, minlength=n * size).reshape(n, size)
        total = letters.sum(axis=1)
        lang = np.where(total > 0, letters.argmax(axis=1), -1)
        new = np.append(True, (path[1:] != path[:-1]) | (words.text[1:] != words.text[:-1]))[: len(path)]
        opens = np.flatnonzero(new)
        closes = np.append(opens[1:], len(path))[: len(opens)] - 1
        edges = pa.array(np.searchsorted(words.text[opens], np.arange(n + 1)), pa.int32())
        start, end = words.start[opens], words.start[closes] + words.letters[closes]
        lists = [pa.ListArray.from_arrays(edges, pa.array(x, pa.int64())) for x in (start + 1, end - start, path[opens])]
        return [lang, letters.max(axis=1) / np.maximum(total, 1), *lists]

    added = "lang_pred bigint, score double, spans array<bigint>, _length array<bigint>, _lang array<bigint>"
    found = map_texts(docs, text_col, added, work, keep_text)
    names = F.array(*[F.lit(name) for name in languages.names]).cast("array<string>")
    spans = F.transform(
        "spans", lambda start, i: F.struct(start.alias("start"), F.get("_length", i).alias("length"), F.get(names, F.get("_lang", i)).alias("lang"))
    )
    pred = F.coalesce(F.get(names, F.col("lang_pred")), F.lit(UNKNOWN))
    return found.withColumns({"held_out": held_out(id_col), "lang_pred": pred, "spans": spans}).drop("_length", "_lang")
