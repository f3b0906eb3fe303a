"""Each operator against a brute-force version or an exact round trip, on rows made up for the test."""

from __future__ import annotations

import hashlib
import ipaddress
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from dayledger.llm import embedding_dedup, line_crf, ngram_classifier, repeat_removal, source_mixing, training_shards
from dayledger.llm.line_window_dedup import remove_repeated_passages
from dayledger.llm.minhash_dedup import near_duplicates, without_near_duplicates
from dayledger.llm.sentencepiece_viterbi import PieceModel, decode_ids, encode_texts
from dayledger.llm.surrogates import replace_entities
from dayledger.llm.text_arrays import utf8

DOCS = "doc_id bigint, text string, source string, n_words string, _text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_docs() -> list[tuple]:
    """Texts with copies, near copies, shared passages, and odd rows: null, empty, one word, very long."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    texts = ["\n".join(" ".join(draw.choices(words, k=12)) for _ in range(draw.randint(1, 12))) for _ in range(60)]
    passage = "\n".join(" ".join(draw.choices(words, k=14)) for _ in range(5))
    texts += texts[:8] + [t.replace(" ", "  ", 1) for t in texts[8:12]]
    for text in texts[12:22]:
        near = text.split(" ")
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    texts += [f"{t}\n{passage}\n{t[::-1]}" for t in texts[22:30]]
    texts += [None, "", " \n ", "one", "One", "two words", "same " * 300, "x" * 5000, " ".join(draw.choices(words, k=30_000))]
    rows = [(i, t, [None, "b", "a", "ä"][i % 4], "own", "own") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[60], (None, "text without an id", None, None, None), (5, "another text of document five", "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(3)


def test_every_operator_takes_an_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    field = line_crf.train(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    weights = ngram_classifier.train(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    for result in (
        remove_repeated_passages(none),
        near_duplicates(none),
        replace_entities(none, "key"),
        repeat_removal.remove_repeats(none),
        source_mixing.mix_sources(none),
        line_crf.judge(none, field),
        ngram_classifier.score(none, weights),
        encode_texts(none, model),
        embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")),
    ):
        assert result.collect() == []


def test_passages(docs):
    rows = made_up_docs()
    seen: dict = {}
    for key in sorted({(r[0] if r[0] is not None else -1, r[1] or "") for r in rows}):
        lines = key[1].split("\n")
        for i in range(len(lines) - 2):
            if "".join(lines[i : i + 3]).strip(" "):
                seen.setdefault(tuple(lines[i : i + 3]), []).append((*key, i))
    # Of two texts under one id the first by hash counts, so such ids are left out of the comparison.
    want = Counter()
    for doc_id, text, *_ in rows:
        if doc_id == 5:
            continue
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - 2):
            spots = seen.get(tuple(lines[i : i + 3]), [])
            if spots and spots[0] != (doc_id if doc_id is not None else -1, text or "", i):
                gone |= {i, i + 1, i + 2}
        want[doc_id, None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)] += 1
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed_lines"]
    assert Counter((r.doc_id, r.text, r.n_removed_lines) for r in result.collect() if r.doc_id != 5) == want


def test_passages_between_blank_lines_stay(spark):
    texts = ["\nTitle\nBody\n", "\n\nAlone\n", "\nAlone too\n\n", "first\n\nTwo\nlines\n\nlast", "\n\n\n\n", " \nHead\nline", "\nHead\nline"]
    rows = remove_repeated_passages(spark.createDataFrame([*enumerate([*texts, texts[0]])], "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {**dict(enumerate(texts)), len(texts): ""}


def test_blank_lines_of_other_white_space_stay(spark):
    blank = "\r\n\r\n\r\n\t\r\n\v\n \r\n" * 2
    rows = remove_repeated_passages(spark.createDataFrame([(1, f"one{blank}two"), (2, f"three{blank}four")], "doc_id int, text string")).collect()
    assert {r.doc_id: r.n_removed_lines for r in rows} == {1: 0, 2: 0}


def test_near_copies_of_rows_that_repeat(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join([*words[:200], "changed", *words[201:]])]
    rows = spark.createDataFrame([(i % 2, texts[i % 2]) for i in range(2000)], "doc_id bigint, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()} == {(0, 0), (1, 0)}


def test_surrogates_in_very_long_mentions(spark):
    # Made-up address, token and name, each with very many parts.
    texts = ["a@" + "bb." * 20_000 + "com", "token = " + ".".join(["0123456789abcdef"] * 3000), "Mr A" + "nn-A" * 5000, "Write to ann@mail.test."]
    new = replaced(spark, *texts)
    assert all(a[:40] != b[:40] for a, b in zip(texts, new, strict=True))
    assert new[1].count(".") == 2999 and new[3].endswith(".example.")


def test_surrogates(spark):
    # Made-up personal data.
    text = 'Mail to ann.b@mail.test or +1 (555) 010-7788, 10.0.0.7, card 4111111111111111, order 4111111111111112. token = "0123456789abcdef0123" Mrs Anna Holm'
    rows = replace_entities(spark.createDataFrame([(1, text), (2, f"again {text}"), (3, "nothing 12"), (4, None)], "doc_id int, text string"), "key")
    out = {r.doc_id: r for r in rows.collect()}
    assert out[3].text == "nothing 12" and out[4].text is None and out[1].n_entities == 6
    assert out[2].text == f"again {out[1].text}"
    for secret in ("ann.b", "010-7788", "10.0.0.7", "4111111111111111", "0123456789abcdef", "Anna", "Holm"):
        assert secret not in out[1].text
    assert "order 4111111111111112" in out[1].text
    assert re.search(r'\+1 \(\d{3}\) \d{3}-\d{4}, \d+(\.\d+){3}, card 4\d{15}, .* token = "[0-9a-f]{20}" Mrs [A-Z][a-z]+a [A-Z][a-z]+a$', out[1].text)


def test_surrogates_stay_distinct_when_draws_collide(spark):
    addresses = [f"10.0.{i // 250}.{i % 250}" for i in range(3000)] + ["1.2.3.4"]
    texts = [(i, f"from {a} and {a}") for i, a in enumerate(addresses)]
    new = [r.text.split(" ") for r in replace_entities(spark.createDataFrame(texts, "doc_id int, text string"), "key").collect()]
    assert all(t[1] == t[3] for t in new)
    assert len({t[1] for t in new}) == len(addresses) and not {t[1] for t in new} & {*addresses}


def replaced(spark, *texts: str) -> list[str]:
    rows = replace_entities(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), "key").collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_cards_beside_other_numbers(spark):
    # Made-up payments with the card numbers that issuers publish for tests.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 12/26", f"{card} 250 EUR", f"23 {card} 123", f"{card} 5500 0000 0000 0004", "3782 822463 10005 09/27", f"{card} 10.0.0.7"]
    new = replaced(spark, *texts, "4111 1111 1111 1112 12/26")
    for text, kept in zip(new, (r"4.{18} 12/26", r"4.{18} 250 EUR", r"23 4.{18} 123", r"4.{18} 5.{18}", r"3.{16} 09/27", r"4.{18} [\d.]+"), strict=False):
        assert re.fullmatch(kept, text) and not re.search("1111 1111|0000 0000|822463|10.0.0.7", text), text
    assert new[-1] == "4111 1111 1111 1112 12/26"


def test_addresses_in_letters_without_case(spark):
    # Made-up addresses.
    texts = ["李明@qq.com", "李明@例子.公司", "李明@例子.中国", "محمد@mail.test", "דוד@mail.test", "हिन्दी@mail.test", "สมชาย@mail.test"]
    new = replaced(spark, *texts)
    assert len({*new}) == len(texts) and all(t.endswith(".example") for t in new)
    for old, text in zip(texts, new, strict=True):
        assert old.split("@")[0] not in text


def test_surrogates_do_not_run_out(spark):
    # Made-up addresses: all 676 of one letter on each side, under two endings.
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f"{a}@{b}.{end}" for a in letters for b in letters for end in ("com", "org")]
    assert len({*replaced(spark, *texts)}) == len(texts)


@pytest.mark.parametrize(
    ("text", "left"),
    [
        # Made-up personal data and secrets.
        ("call +44 20 7946 0958 now", r"call \+44 \d\d \d{4} \d{4} now"),
        ("call +49 30 1234567.", r"call \+49 \d\d \d{7}\."),
        ("call 020 7946 0958", r"call \d{3} \d{4} \d{4}"),
        ("flat SW12 020 7946 0958", r"flat SW12 \d{3} \d{4} \d{4}"),
        ("password: hunter22.", r"password: [a-z]{6}\d\d\."),
        ('"db_password": "pass phrase 7"', r'"db_password": "[a-z]{4} [a-z]{6} \d"'),
        ("Password:\nEnter it. Password: ____", r"Password:\nEnter it\. Password: ____"),
        ("Mr McDonald left", "Mr [A-Z][a-z]+n left"),
        ("Mrs Anna-Maria Schmidt left", "Mrs [A-Z][a-z]+na [A-Z][a-z]+na left"),
        ("Mr John Paul Jones left", "Mr( [A-Z][a-z]+n){3} left"),
        ("Mrs O'Brien's car", "Mrs [A-Z][a-z]+na's car"),
        ("Mr Smith Mrs Jones", "Mr [A-Z][a-z]+n Mrs [A-Z][a-z]+na"),
    ],
)
def test_whole_entities_are_found(spark, text, left):
    (new,) = replaced(spark, text)
    assert re.fullmatch(left, new), new
    assert not re.search("7946 0958|1234567|hunter22|phrase|Donald|Anna|Maria|Schmidt|John|Paul|Jones|Brien", new)


def test_later_mentions_of_a_name(spark):
    # Made-up persons.
    (new,) = replaced(spark, "Mr John Smith said hi. Smith left, John's dog too. Smithson and smith stay. Mrs Ann Lee; Lee-Ann")
    john, smith, ann, lee = re.match(r"Mr (\w+) (\w+) said.* Mrs (\w+) (\w+);", new).groups()
    assert new == f"Mr {john} {smith} said hi. {smith} left, {john}'s dog too. Smithson and smith stay. Mrs {ann} {lee}; Lee-Ann"
    assert not {john, smith, ann, lee} & {"John", "Smith", "Ann", "Lee"}


def test_accounts_and_addresses(spark):
    # Published example numbers, and made-up ones that fail their check.
    found = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606", "078-05-1120",
             "2001:db8:85a3:0:0:8a2e:370:7334", "fe80::1ff:fe23:4567:890a"]
    left = ["DE89 3704 0044 0532 0132 00", "DE89 3704 1144 1532 1101 00", "000-05-1120", "12:30:45", "std::vector", "a::b", "\ufdd0 \ufdd1\ufdd2 \ufdd1\ufdd3\ufdd1"]
    new = replaced(spark, *(f"see {t}, then" for t in found), *(f"see {t}, then" for t in left))
    assert new[len(found):] == [f"see {t}, then" for t in left]
    for old, text in zip(found, new, strict=False):
        text = text.removeprefix("see ").removesuffix(", then")
        assert text != old and [c.isalnum() for c in text] == [c.isalnum() for c in old]
        if old[:2].isupper():
            plain = text.replace(" ", "")
            assert text[:2] == old[:2] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        if ":" in old:
            ipaddress.IPv6Address(text)


def test_thousands_of_cards_in_one_text(spark):
    # Made-up cards.
    def card(i: int) -> str:
        digits = f"4{i:014d}"
        total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(digits))
        return f"{digits}{-total % 10}"

    cards = [card(i * 7919) for i in range(16_000)]
    started = time.monotonic()
    new = replaced(spark, " ".join(cards), "\n".join(cards))
    assert time.monotonic() - started < 60
    assert new[0].split(" ") == new[1].split("\n") and not {*new[0].split(" ")} & {*cards} and len({*new[0].split(" ")}) == len(cards)


def test_repeated_strings(docs, monkeypatch):
    rows = [(r[0], (r[1] or "").encode()) for r in made_up_docs()]
    count = Counter(b[k : k + 200] for _, b in rows for k in range(len(b) - 199))
    want = Counter()
    for doc_id, raw in rows:
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 199):
            if count[raw[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        want[doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept] += 1
    for limit in (repeat_removal.GROUP_RUNS, 1):
        monkeypatch.setattr(repeat_removal, "GROUP_RUNS", limit)
        assert Counter((*r[:5], bytes(r[5])) for r in repeat_removal.remove_repeats(docs).collect()) == want


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for doc_id, text, *_ in made_up_docs():
        words = WORD.findall((text or "").translate(lower))
        sets.append((doc_id, {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(sets, group, strict=True) if h == g and d is not None), default=None) for g in group}
    want = Counter((d, len(s), lowest[g]) for (d, s), g in zip(sets, group, strict=True))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, size).collect()) == want
    assert without_near_duplicates(docs, size).count() == len({*group})


@pytest.mark.parametrize(("cells", "block"), [(1, 1024), (12, 1024), (12, 3)])
def test_near_vectors(spark, monkeypatch, cells, block):
    monkeypatch.setattr(embedding_dedup, "MIN_CELLS", cells)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:10] + 0.04 * draw.normal(size=(10, 16)), base[:10] * 3, base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 30 else i % 10 % 2) for i, v in enumerate(vectors)]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, [None] + [1.0] * 15, 1), (93, [float("nan")] * 16, 1), (94, rows[0][1], None), (95, [1.0, 2.0], 1), (0, rows[0][1], 0)]
    usable = [(i, np.array(v, float) / np.linalg.norm(v), k) for i, v, k in rows if k is not None and i not in (90, 91, 92, 93)]
    links = {n: [m for m, (_, b, q) in enumerate(usable) if m != n and q == k and len(a) == len(b) and a @ b >= 0.98] for n, (_, a, k) in enumerate(usable)}
    low = [i for i, *_ in usable]
    for _ in usable:
        low = [min([low[n], *(low[m] for m in links[n])]) for n in links]
    want = Counter((i, len(links[n]), low[n]) for n, (i, *_) in enumerate(usable)) + Counter((i, 0, i) for i in (90, 91, 92, 93, 94))
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.near_vectors(table).collect()) == want


def test_no_link_is_lost_between_cells():
    draw = np.random.default_rng(2)
    near = draw.normal(size=(300, 8))
    both = np.concatenate([near, near + 0.05 * draw.normal(size=near.shape)])
    unit = both / np.linalg.norm(both, axis=1, keepdims=True)
    rows, cells, home = embedding_dedup.cells_of(unit, embedding_dedup.spherical_kmeans(unit, 12), 0.98)
    own, present = dict(zip(rows[home], cells[home], strict=True)), {*zip(rows.tolist(), cells.tolist(), strict=True)}
    for a, b in np.argwhere(unit @ unit.T >= 0.98).tolist():
        assert (b, own[a]) in present


def test_mix(docs):
    mixed = source_mixing.mix_sources(docs).collect()
    size = {d: len(WORD.findall(t or "")) for d, t, *_ in made_up_docs() if d not in (5, None)}
    assert all(r["size"] == size[r.doc_id] for r in mixed if r.doc_id in size)
    by_source: dict = {}
    for r in mixed:
        assert r.taken == r["size"] * len(r.positions) <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions)
        by_source.setdefault(r.source, []).append(r)
    weights = dict(zip(["a", "b", "ä", None], (5, 2, 1, 5), strict=True))
    targets = {s: rows[0].target for s, rows in by_source.items()}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in mixed))
    free = {round(targets[s] / weights[s], 3) for s, rows in by_source.items() if targets[s] < 3 * rows[0].source_size}
    assert len(free) <= 1
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r["size"] for r in rows) / 2
    ordered = [r.position for r in source_mixing.training_order(source_mixing.mix_sources(docs)).collect()]
    assert ordered == sorted(ordered) and len(ordered) == sum(len(r.positions) for r in mixed)


def test_token_ids_match_the_model_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, reference = PieceModel.load(path), SentencePieceProcessor(model_file=path)
    encoded = encode_texts(docs, model)
    for r in encoded.collect():
        assert r.token_ids == reference.encode(r.text or "") and r.restored
    back = decode_ids(encoded.withColumnRenamed("text", "original"), model).collect()
    assert all(r.text == (r.original or "") for r in back)


def test_unigram_model_takes_the_highest_score(tmp_path):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    draw = random.Random(3)
    for piece in model.pieces:
        if piece.type == 1:
            piece.score = -draw.uniform(5, 15)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    texts = [" ".join(draw.choices(["the", "testing", "words", "segmented", "été", "a"], k=9)) for _ in range(50)]
    import pyarrow as pa

    ids, at = PieceModel.load(str(path)).encode(*utf8(pa.array(texts)))
    reference = SentencePieceProcessor(model_file=str(path))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == reference.encode(texts)


def test_training_shards(docs, tmp_path):
    for total in (1, 2, 7, 1000):
        assert sorted(training_shards.slots(np.arange(total), total, 3)) == list(range(total))
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    folder = str(tmp_path / "shards")
    index = training_shards.write_shards(docs, model, 2, folder, key=1, length=64, per_shard=50).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    assert sorted(os.listdir(folder)) == [f"{i:08d}.tokens" for i in range(-(-len(index) // 50))]
    stored = Counter()
    for tokens in training_shards.read_slots(folder, 0, len(index), model, length=64, per_shard=50):
        stored.update(tokens.tolist())
    want = Counter(t for r in encode_texts(docs, model).collect() for t in r.token_ids)
    stored.pop(2)
    assert stored == want


def test_quality_counts(docs):
    field = line_crf.Field(np.eye(10)[0], np.zeros((2, 2)))
    result = line_crf.judge(docs.drop("n_words"), field).collect()
    for r in result:
        words = WORD.findall(r.text or "")
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len({*lines}), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words)) and r.kept != r.base_failed


def test_models_tell_held_out_documents_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    scored = ngram_classifier.score(docs, ngram_classifier.train(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.97
    judged = line_crf.judge(docs, line_crf.train(docs, labels)).join(labels, "doc_id").where("NOT base_failed").collect()
    assert np.mean([r.kept == r.quality for r in judged]) > 0.97


def test_decoding_finds_the_best_labels():
    draw = np.random.default_rng(4)
    field = line_crf.Field(draw.normal(size=3), draw.normal(size=(2, 2)))
    text = np.repeat([0, 1, 3], [6, 1, 5])
    features = draw.normal(size=(12, 3))
    labels = line_crf.decode(field, features, text, 4)
    for part in ([*range(6)], [6], [*range(7, 12)]):
        def value(bits: int) -> float:
            y = [bits >> k & 1 for k in range(len(part))]
            return sum(features[i] @ field.weights * v for i, v in zip(part, y, strict=True)) + sum(field.pairs[a, b] for a, b in zip(y, y[1:], strict=False))
        best = max(range(1 << len(part)), key=value)
        assert labels[part].tolist() == [best >> k & 1 for k in range(len(part))]
