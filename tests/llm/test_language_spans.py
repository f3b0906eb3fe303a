"""Languages of invented texts, and the path through word scores against all paths."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np

from dayledger.llm import language_spans
from dayledger.llm.language_spans import best_path, identify, learn

DOCS = "doc_id bigint, text string, lang string, score string, spans string"
# Syllables of invented languages; the last one is written in another script.
SYLLABLES = {"aa": ["ka", "to", "mi", "é"], "bb": ["sch", "ung", "er", "É"], "cc": ["ción", "os", "la", "que"], "dd": ["да", "не", "ть", "ий"]}


def text_in(lang: str, words: int, draw: random.Random) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def made_up() -> list[tuple]:
    draw = random.Random(8)
    return [(i, text_in(lang := "aabbccdd"[i % 4 * 2 :][:2], 30, draw), lang, "own", "own") for i in range(240)]


def test_held_out_documents_and_odd_texts(spark):
    rows = made_up()
    draw = random.Random(1)
    odd = [None, "", "12 + 3!", "汉字", "ሰላም", text_in("cc", 200_000, draw), "x" * 100_000]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    result = identify(docs, learn(docs))
    assert result.columns == ["doc_id", "text", "lang", "lang_pred", "score", "spans", "held_out"]
    out = {r.doc_id: r for r in result.collect()}
    assert len(out) == len(rows)
    for doc_id, _, lang, *_ in rows[:240]:
        assert out[doc_id].lang_pred == lang and out[doc_id].score == 1
        assert out[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    assert [out[1000 + i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(out[1000 + i].score == 0 and out[1000 + i].spans == [] for i in range(3))
    assert {out[1003].lang_pred, out[1004].lang_pred, out[1006].lang_pred} <= {*SYLLABLES} and out[1005].lang_pred == "cc"


def test_spans_of_a_mixed_text(spark):
    docs = spark.createDataFrame(made_up(), DOCS)
    draw = random.Random(2)
    parts = [text_in(lang, 40, draw) for lang in ("aa", "dd", "bb")]
    row = identify(spark.createDataFrame([(1, " ".join(parts), None, None, None)], DOCS), learn(docs)).first()
    assert [s.lang for s in row.spans] == ["aa", "dd", "bb"]
    assert [row.text[s.start - 1 : s.start - 1 + s.length] for s in row.spans] == parts


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    docs = spark.createDataFrame(made_up(), DOCS)
    languages = learn(docs)
    text = np.frombuffer((text_in("aa", 500, random.Random(4)) + " конец").encode(), np.uint8)
    whole = language_spans.scored_words(languages, text, np.array([0, len(text)]))
    monkeypatch.setattr(language_spans, "CHUNK_BYTES", 100)
    pieces = language_spans.scored_words(languages, text, np.array([0, len(text)]))
    assert all(np.array_equal(a, b) for a, b in zip(whole[:4], pieces[:4], strict=True)) and np.allclose(whole.found, pieces.found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, None, None)], DOCS)
    assert [(r.lang_pred, r.score) for r in identify(docs, learn(docs)).collect()] == [("und", 0)]
    assert identify(docs.where("doc_id = 0"), learn(docs)).collect() == []


def test_path_against_all_paths():
    draw = np.random.default_rng(6)
    lengths = draw.integers(0, 9, 60)
    text = np.repeat(np.arange(60), lengths)
    # Some words are clear, so that settled runs occur at the start, in the middle and at the end.
    scores = -draw.random((len(text), 3)) * np.where(draw.random((len(text), 1)) < 0.5, 1, 6)
    scores -= scores.max(axis=1, keepdims=True)
    path = best_path(scores, text, switch=1.0)

    def value(labels, rows) -> float:
        return sum(row[k] for row, k in zip(rows, labels, strict=True)) - sum(a != b for a, b in itertools.pairwise(labels))

    for n in {*text.tolist()}:
        rows = scores[text == n]
        assert np.isclose(value(path[text == n], rows), max(value(p, rows) for p in itertools.product(range(3), repeat=len(rows))))
