"""Numpy views of Arrow text columns, for operators that treat words and lines in bulk.

Texts are handled as one UTF-8 byte array plus the offset at which each text
starts. A null text counts as an empty one. Words are runs of characters other
than ASCII white space (space and the control characters 9 to 13).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is taken alone and whole.
CHUNK_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE_CODE = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def place_codes(places: np.ndarray) -> np.ndarray:
    """A fixed odd 64-bit factor for each place in a word or line."""
    if len(places) == 0 or places.max() < len(_PLACE_CODE):
        return _PLACE_CODE[places]
    return mix((places.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column, and the offsets of the texts (one more than texts)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes each; every text falls in one."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, min(high, n)
        low = min(high, n)


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set bytes in each text."""
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of its text."""
    word = np.concatenate([[False], ~IS_SPACE[data], [False]])
    opens = word[1:-1] & ~word[:-2]
    closes = word[1:-1] & ~word[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = word[1:-1][edges]
    closes[edges - 1] = word[1:-1][edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, text_of(starts, offsets)


def text_of(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the text in which each (ascending) place lies."""
    cuts = np.searchsorted(places, offsets)
    return np.repeat(np.arange(len(offsets) - 1), np.diff(cuts))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ascending spans that don't overlap; equal bytes give equal hashes."""
    lengths = ends - starts
    out = np.zeros(len(starts), np.uint64)
    full = lengths > 0
    if full.any():
        lengths, starts = lengths[full], starts[full]
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        codes = _BYTE_CODE[data[np.repeat(starts, lengths) + place]] * place_codes(place)
        out[full] = mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))
    return out


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line between line feeds, and the number of its text.

    A text has one line more than line feeds, so an empty text has one empty line.
    """
    feeds = np.flatnonzero(data == 10)
    owner = np.concatenate([np.arange(len(offsets) - 1), text_of(feeds, offsets)])
    starts = np.concatenate([offsets[:-1], feeds + 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:] - 1, 0)
    last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
    ends[last] = offsets[owner[last] + 1]
    return starts, ends, owner


def later_copies(keys: np.ndarray) -> np.ndarray:
    """Marks every key that equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return same


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the place of each first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    key = np.zeros(len(at), np.uint64)
    for k in range(size):
        key = mix(key + hashes[at + k] * _PLACE_CODE[k])
    return key, at
