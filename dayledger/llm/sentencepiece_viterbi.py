"""Encodes texts with a SentencePiece model and decodes them again, in batches.

Texts are cut into words at the places no piece crosses, and each different
word of a batch is segmented once. All words advance together, one character
at a time. Hashes of their substrings are looked up in the sorted keys of the
pieces, and every reached place keeps its best last piece, from which the
segmentation is read backwards.

What "best" means depends on the model. For a unigram model it is the highest
sum of scores. A byte-pair model has no scores to add up: its result is the
one segmentation in which every two neighbours would also stay apart if merged
on their own, so a piece scores 1 after a piece it is compatible with, and 0
otherwise. Both give the ids of the reference implementation.

Defined cases: a null or empty text has no ids; characters outside the
vocabulary become byte pieces, or the unknown id if the model has none;
repeated rows get equal ids. Decoding returns the text, with the piece
separator U+2581 read as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from dayledger.llm.map_texts import map_texts
from dayledger.llm.text_arrays import mix, place_codes

SPACE = 0x2581
_GROW = np.uint64(0x9E3779B97F4A7C15)
_NO_PIECE = -1
#: Words whose ids are kept between batches.
REMEMBERED = 500_000


def _char_codes(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of some spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(lengths.sum())) + np.repeat(starts - ends + lengths, lengths)


@dataclass
class PieceModel:
    """Tables of a SentencePiece model; small and of fixed size."""

    unigram: bool
    scores: np.ndarray
    #: By length: sorted hashes of all beginnings of pieces, and the piece that ends there or -1.
    beginnings: list[tuple[np.ndarray, np.ndarray]]
    #: Pieces that merge into each piece, and when: -1 for single characters.
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray
    #: Sorted ``left * size + right`` of all merges, and their pieces.
    pair_keys: np.ndarray
    pair_pieces: np.ndarray
    byte_ids: np.ndarray | None
    unknown: int
    #: Bytes that each piece stands for, one after the other, and where each begins.
    spelled: np.ndarray
    spelled_at: np.ndarray
    _seen: dict = field(default_factory=dict, repr=False)
    _words: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_seen": {}, "_words": {}}

    @property
    def size(self) -> int:
        return len(self.scores)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Reads a model file that normalises nothing and keeps white space in front of words."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models without text normalisation are supported")
        if trained.model_type not in (1, 2) or trained.treat_whitespace_as_suffix or any(p.type == 4 for p in model.pieces):
            raise ValueError("only unigram and byte-pair models without own symbols are supported")
        names, kinds = [p.piece for p in model.pieces], np.array([p.type for p in model.pieces])
        words = {name: i for i, name in enumerate(names) if kinds[i] == 1}
        if any(chr(SPACE) in name.lstrip(chr(SPACE)) for name in words):
            raise ValueError("pieces that span two words are not supported")
        scores = np.array([p.score for p in model.pieces])
        n = len(names)
        left, right, rank = np.full(n, _NO_PIECE), np.full(n, _NO_PIECE), np.full(n, -1)
        if trained.model_type == 2:
            for name, i in words.items():
                if len(name) > 1:
                    parts = _last_merge(name, words, scores)
                    if parts is None:
                        rank[i] = -2  # merging never makes this piece
                    else:
                        left[i], right[i] = parts
            merged = np.flatnonzero(left >= 0)
            rank[merged] = np.unique(-scores[merged], return_inverse=True)[1]
        usable = {name: i for name, i in words.items() if rank[i] > -2}
        merged = np.flatnonzero(left >= 0)
        pair_keys = left[merged] * n + right[merged]
        order = np.argsort(pair_keys)
        bytes_of = [
            bytes([int(name[1:-1], 16)]) if kind == 6 else name.replace(chr(SPACE), " ").encode() if kind == 1 else b""
            for name, kind in zip(names, kinds, strict=True)
        ]
        bytes_of[trained.unk_id] = " \u2047 ".encode()
        return cls(
            unigram=trained.model_type == 1,
            scores=scores,
            beginnings=_beginnings(usable),
            left=left,
            right=right,
            rank=rank,
            pair_keys=pair_keys[order],
            pair_pieces=merged[order],
            byte_ids=np.flatnonzero(kinds == 6) if (kinds == 6).sum() == 256 else None,
            unknown=trained.unk_id,
            spelled=np.frombuffer(b"".join(bytes_of), np.uint8),
            spelled_at=np.concatenate([[0], np.cumsum([len(b) for b in bytes_of])]),
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of two pieces would end with just these two.

        Answers are kept in a table of fixed size.
        """
        if not self._seen:
            self._seen |= {"keys": np.full(1 << 20, -1), "answers": np.zeros(1 << 20, bool)}
        keys, answers = self._seen["keys"], self._seen["answers"]
        pair = left * self.size + right
        slot = ((pair.astype(np.uint64) * _GROW) >> np.uint64(44)).astype(np.int64)
        out = answers[slot]
        new = np.flatnonzero(keys[slot] != pair)
        if len(new):
            out[new] = self._compare(left[new], right[new])
            keys[slot[new]], answers[slot[new]] = pair[new], out[new]
            # Two new pairs may share a slot: the last key stands with its own answer.
            answers[slot[new]] = np.where(keys[slot[new]] == pair[new], out[new], answers[slot[new]])
        return out

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undoes the merges of both pieces, the latest first, and looks for an earlier one across them."""
        apart = np.ones(len(a), bool)
        rows = np.arange(len(a))
        never = np.iinfo(np.int64).max
        until_a, until_b = np.full(len(a), never), np.full(len(a), never)
        while len(rows):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            when = np.where(self.pair_keys[at] == key, self.rank[self.pair_pieces[at]], never)
            crossed = (when < until_a) & (when <= until_b)
            apart[rows[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~crossed & ((ra >= 0) | (rb >= 0))
            rows, a, b, ra, rb, until_a, until_b = (x[go] for x in (rows, a, b, ra, rb, until_a, until_b))
            undo_a = ra > rb
            until_a, until_b = np.where(undo_a, ra, until_a), np.where(undo_a, until_b, rb)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def segment(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words, given as characters one after the other, and the number of ids of each.

        A character outside the vocabulary has the id ``size`` plus its code point.
        """
        begins = np.cumsum(lengths) - lengths
        place = _spans(np.zeros(len(lengths), np.int64), lengths)
        room = np.repeat(lengths, lengths) - place
        node = np.arange(len(chars)) + np.repeat(np.arange(len(lengths)), lengths)
        codes = _char_codes(chars)
        at, keys = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        found = []
        for size, (sorted_keys, pieces) in enumerate(self.beginnings, 1):
            keep = room[at] >= size
            at, keys = at[keep], keys[keep]
            keys = keys * _GROW + codes[at + size - 1]
            spot = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
            hit = sorted_keys[spot] == keys
            if size == 1:
                lone = at[~hit | (pieces[spot] < 0)]
                found.append((lone, np.ones(len(lone), np.int64), self.size + chars[lone].astype(np.int64)))
            at, keys, spot = at[hit], keys[hit], pieces[spot[hit]]
            real = spot >= 0
            found.append((at[real], np.full(int(real.sum()), size), spot[real]))
        at, size, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        short = np.uint16 if lengths.max(initial=0) < 1 << 16 else np.int64  # 16 bits sort in linear time
        order = np.argsort(place[at].astype(short), kind="stable")
        at, size, piece = at[order], size[order], piece[order]
        cuts = np.searchsorted(place[at], np.arange(int(lengths.max(initial=0)) + 1))

        n_nodes = len(chars) + len(lengths)
        last, back = np.full(n_nodes, _NO_PIECE), np.zeros(n_nodes, np.int64)
        best = np.full(n_nodes, -np.inf)
        best[begins + np.arange(len(lengths))] = 0
        known = np.append(self.scores, self.scores.min() - 10)  # characters outside the vocabulary
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            start, new, step = node[at[low:high]], piece[low:high], size[low:high]
            if self.unigram:
                score = best[start] + known[np.minimum(new, self.size)]
                better = score > best[start + step]
            else:
                before = last[start]
                score = np.zeros(len(new))
                better = (before >= 0) | (low == 0)
                test = np.flatnonzero((before >= 0) & (before < self.size) & (new < self.size))
                better[test] = self.stay_apart(before[test], new[test])
            end = (start + step)[better]
            last[end], back[end], best[end] = new[better], step[better], score[better]

        on_path = np.zeros(n_nodes, bool)
        spot = begins + np.arange(len(lengths)) + lengths
        first = begins + np.arange(len(lengths))
        while len(spot):
            on_path[spot] = True
            spot = spot - back[spot]
            more = spot > first
            spot, first = spot[more], first[more]
        total = np.concatenate([[0], np.cumsum(on_path)])
        edge = begins + np.arange(len(lengths))
        return last[on_path], total[edge + lengths + 1] - total[edge]

    def spell_out(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replaces characters outside the vocabulary by byte pieces; also gives how many ids each became."""
        count = np.ones(len(ids), np.int64)
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids, count
        if self.byte_ids is None:
            return np.where(ids >= self.size, self.unknown, ids), count
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in ids[odd] - self.size]
        count[odd] = [len(b) for b in raw]
        out = np.repeat(ids, count)
        out[out >= self.size] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out, count

    def _word_ids(self, words: np.ndarray, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of different words, given by sorted hashes and places: all ids, and where each word's begin and how many they are.

        Words of earlier calls are remembered, up to ``REMEMBERED`` of them.
        """
        if len(self._words.get("keys", ())) > REMEMBERED or not self._words:
            empty = np.zeros(0, np.int64)
            self._words |= {"keys": np.zeros(0, np.uint64), "begins": empty, "counts": empty, "ids": empty}
        known = self._words
        spot = np.searchsorted(known["keys"], words)
        new = np.ones(len(words), bool)
        inside = spot < len(known["keys"])
        new[inside] = known["keys"][spot[inside]] != words[inside]
        ids, counts = self.segment(chars[_spans(starts[new], lengths[new])], lengths[new])
        ids, spread = self.spell_out(ids)
        ends = np.concatenate([[0], np.cumsum(spread)])[np.cumsum(counts)]
        counts = np.diff(np.append(0, ends))
        begins = ends - counts + len(known["ids"])
        for name, values in (("keys", words[new]), ("begins", begins), ("counts", counts)):
            known[name] = np.insert(known[name], spot[new], values)
        known["ids"] = np.concatenate([known["ids"], ids])
        at = np.searchsorted(known["keys"], words)
        return known["ids"], known["begins"][at], known["counts"][at]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the offsets of the texts in them."""
        text_chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        chars = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        filled = np.flatnonzero(np.diff(text_chars))
        chars = np.insert(np.where(chars == 32, np.uint32(SPACE), chars), text_chars[filled], np.uint32(SPACE))
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        text_at = text_chars[filled] + np.arange(len(filled))
        space = chars == SPACE
        opens = space & ~np.concatenate([[False], space[:-1]])
        opens[text_at] = True
        starts = np.flatnonzero(opens)
        lengths = np.diff(np.append(starts, len(chars)))
        place = np.arange(len(chars)) - np.repeat(starts, lengths)
        hashes = mix(np.add.reduceat(_char_codes(chars) * place_codes(place), starts) + lengths.astype(np.uint64))
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        ids, begins, counts = self._word_ids(words, chars, starts[first], lengths[first])
        word_ids = counts[which]
        out = ids[_spans(begins[which], word_ids)]
        sizes = np.zeros(len(offsets), np.int64)
        sizes[filled + 1] = np.add.reduceat(word_ids, np.searchsorted(starts, text_at))
        return out.astype(np.int32), np.cumsum(sizes)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts given as ids, and the offsets of the texts in them."""
        lengths = np.diff(self.spelled_at)[ids]
        total = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        data = self.spelled[_spans(self.spelled_at[ids], lengths)]
        filled = np.flatnonzero(np.diff(total))
        first = total[filled]
        first = first[data[first] == 32]  # the space put before the first word
        dropped = np.zeros(len(total), np.int64)
        dropped[1:] = np.isin(total[:-1], first) & (np.diff(total) > 0)
        return np.delete(data, first), total - np.cumsum(dropped)


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Documents with ``token_ids``, their number, and whether decoding gives back the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        ids, at = shared.value.encode(data, offsets)
        back, back_at = shared.value.decode(ids, at)
        same = np.diff(back_at) == np.diff(offsets)
        if same.all():
            wrong = np.concatenate([[0], np.cumsum(back != data)])[offsets]
            same = np.diff(wrong) == 0
        else:
            for i in np.flatnonzero(same):
                same[i] = np.array_equal(back[back_at[i] : back_at[i + 1]], data[offsets[i] : offsets[i + 1]])
        return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)), np.diff(at), same]

    return map_texts(docs, text_col, "token_ids array<int>, n_tokens bigint, restored boolean", work, keep_text)


def decode_ids(rows: DataFrame, model: PieceModel, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Rows with the text that their ids stand for; null ids give a null text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kept = rows.drop(text_col)
    schema = StructType([*kept.schema, StructField(text_col, StringType())])
    place = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(place)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = np.nan_to_num(np.array([len(x) if x.is_valid else 0 for x in lists], float)).astype(np.int64)
            data, at = shared.value.decode(ids, np.concatenate([[0], np.cumsum(sizes)]))
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") if x.is_valid else None for a, b, x in zip(at[:-1], at[1:], lists, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)


def _beginnings(words: dict[str, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for size in range(1, max(map(len, words), default=1) + 1):
        starts = {name[:size] for name in words if len(name) >= size}
        keys = np.zeros(len(starts), np.uint64)
        table = np.array([[ord(c) for c in s] for s in starts], np.uint32).reshape(len(starts), size)
        for k in range(size):
            keys = keys * _GROW + _char_codes(table[:, k])
        order = np.argsort(keys)
        out.append((keys[order], np.array([words.get(s, _NO_PIECE) for s in starts])[order]))
    return out


def _last_merge(name: str, words: dict[str, int], scores: np.ndarray) -> tuple[int, int] | None:
    """The two pieces whose merge makes a piece, or null if merging its characters ends elsewhere."""
    parts = [*name]
    while len(parts) > 2:
        options = [(-scores[words[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in words]
        if not options:
            return None
        i = min(options)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (words[parts[0]], words[parts[1]]) if len(parts) == 2 and all(p in words for p in parts) else None
