"""The corpus operators on small made-up documents, against plain Python versions of each rule."""

from __future__ import annotations

import collections
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cinelake.llm import exchange as ex
from cinelake.llm import (
    interpolation,
    language_labels,
    near_dedup,
    nearest,
    packing,
    pair_index_bpe,
    passage_quality,
    substring_dedup,
    surrogates,
    text_rules,
)

SCHEMA = "doc_id long, text string, score double, chunk string, n_words long, redrawn int, `a.b` int"


def _words(seed: int, n: int, stem: str = "w") -> list[str]:
    draw = random.Random(seed)
    return [f"{stem}{draw.randrange(400)}" for _ in range(n)]


def _texts() -> dict[int, str | None]:
    base = _words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    return {
        1: " ".join(base),
        2: " ".join(base),
        3: " ".join(near).upper(),
        4: None,
        5: "",
        6: " \n\t ",
        7: "one two",
        8: "ONE\ttwo",
        9: " ".join([*_words(2, 80), *base[20:90], *_words(3, 30)]),
        10: "\n".join(["same line here"] * 12),
        11: " ".join(_words(4, 60_000)),
        12: "é́ ß x 日本語 <|endoftext|> don't",
    }


def _frame(spark, texts):
    # Further columns bear names that the operators use themselves.
    rows = [(i, t, 0.5, "x", 7, 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return _frame(spark, _texts())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(params=["one step", "several steps"])
def steps(request, monkeypatch):
    """Keys that all documents share are exchanged at once, or over several steps as in a large corpus."""
    if request.param == "several steps":
        monkeypatch.setattr(ex, "SLICE_BYTES", 20_000)
        monkeypatch.setattr(ex, "STEP_BITS", 2)
        assert len(ex.slice_bits(500_000)) == 3


def test_interpolated_scores(docs, empty, steps, monkeypatch):
    # One row occurs twice.
    docs = docs.union(docs.where("doc_id = 9"))
    cells, weights = [], np.array([[0.5 + b / 100, 0.3 - b / 100, 0.2] for b in range(interpolation.BUCKETS)])
    monkeypatch.setattr(interpolation, "fit_weights", lambda held_out: cells.extend(held_out) or weights)
    rows = interpolation.interpolated_scores(docs, F.col("doc_id") % 5 != 0, chunk_bytes=100_000).collect()
    tokens = {i: [*(w.lower() for w in _split(t)), None] for i, t in _texts().items()}
    learned = [tokens[i] for i in [*tokens, 9] if i % 5]
    seen = collections.Counter(w for ws in learned for w in ws)
    pairs = collections.Counter(p for ws in learned for p in zip([None, *ws], ws, strict=False))
    total, even = sum(seen.values()), 1 / (len(seen) + 1)
    assert len(rows) == len(tokens) + 1
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base)
        score = 0
        for before, w in zip([None, *words], words, strict=False):
            a, b, c = weights[min(math.ceil(math.log2(seen[before] + 1)), interpolation.BUCKETS - 1)]
            score += math.log10(a * pairs[before, w] / max(seen[before], 1) + b * seen[w] / total + c * even)
        assert r["score"] == pytest.approx(score)
    tuning = docs.where((F.col("doc_id") % 5 != 0) & (ex.dealt("doc_id", interpolation.TUNING_SHARE, seed=1) == 0))
    assert sum(c[3] for c in cells) == sum(len(tokens[r["doc_id"]]) for r in tuning.collect())
    assert interpolation.interpolated_scores(empty, F.lit(True)).count() == 0
    assert interpolation.interpolated_scores(docs, F.lit(None).cast("boolean")).count() == len(tokens) + 1


def test_weights_follow_the_better_estimate():
    weights = interpolation.fit_weights([(3, 40, 0, 1000), (5, -999, 20, 1000)])
    assert weights[3].argmax() == 0 and weights[5].argmax() == 1
    assert np.allclose(weights.sum(1), 1) and (weights > 0).all()


def test_repeated_passages(docs, empty, steps):
    n = 50
    texts = {i: _split(t) for i, t in _texts().items()}
    first = {}
    for i, ws in sorted(texts.items()):
        for at in range(len(ws) - n + 1):
            first.setdefault(tuple(ws[at : at + n]), i)
    rows = substring_dedup.remove_repeated_passages(docs, chunk_bytes=50_000)
    assert rows.columns == [*(c for c in docs.columns if c != "n_words"), "n_words", "n_removed"]
    for r in rows.collect():
        words = texts[r["doc_id"]]
        keep = [True] * len(words)
        for at in range(len(words) - n + 1):
            if first[tuple(words[at : at + n])] < r["doc_id"]:
                keep[at : at + n] = [False] * n
        assert _split(r["text"]) == [w for w, k in zip(words, keep, strict=True) if k]
        assert (r["n_words"], r["n_removed"]) == (len(words), keep.count(False))
        assert r["chunk"] == "x" and (r["text"] is None) == (r["doc_id"] == 4)
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_near_duplicates(spark, docs, empty):
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == {i: {2: 1, 3: 1, 8: 7}.get(i, i) for i in _texts()}
    assert near_dedup.near_duplicate_groups(empty).count() == 0

    # A family of copies with more and more changes: some link only through others.
    base = _words(5, 150)
    texts = {}
    for i in range(60):
        changed = list(base)
        for at in random.Random(i).sample(range(150), i % 12):
            changed[at] = f"new{i}x{at}"
        texts[i] = " ".join(changed)
    sets = {i: {tuple(t.split()[a : a + 3]) for a in range(148)} for i, t in texts.items()}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    rows = near_dedup.near_duplicate_groups(_frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["component_id"], r["kept"]) for r in rows} == {i: (c, i == c) for i, c in least.items()}


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark):
    base = [f"w{i}" for i in range(200)]
    texts = {1: " ".join(base), 2: " ".join([*base, *(f"more{i}" for i in range(40))]), 3: " ".join([*base, *(f"much{i}" for i in range(80))])}
    assert {r["doc_id"] for r in corpus_pipeline.one_of_each(spark, _frame(spark, texts).select("doc_id", "text"), "").collect()} == {1, 3}
    assert near_dedup.band_shape(85) == (32, 6) and near_dedup.band_shape(80) == (38, 5)


def test_text_rules(docs, empty):
    rows = {r["doc_id"]: r for r in text_rules.resembling_trusted(docs, docs.where("doc_id = 1")).collect()}
    assert rows[4]["n_words"] == 0 and rows[4]["base_failed"] and not rows[4]["kept"]
    assert (rows[10]["n_dup_lines"], rows[10]["n_repeat_words"], rows[10]["base_failed"]) == (11, 36, True)
    assert rows[12]["n_symbols"] == 4 and rows[12]["word_chars"] == len("".join(_texts()[12].split(" ")))
    assert rows[1]["kept"] and rows[1]["likelihood_ratio"] > rows[11]["likelihood_ratio"]
    assert text_rules.resembling_trusted(empty, docs).count() == 0


def test_text_rules_learn_from_all_trusted_documents(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('w', id, ' x', id) as text")
    ratios = text_rules.resembling_trusted(docs, docs).agg(F.max(F.abs("likelihood_ratio"))).first()[0]
    assert ratios < 1e-3  # the trusted documents are the whole corpus


def test_quality_follows_the_faulty_passage(spark, empty):
    # Made-up documents: the bad ones hold one passage of symbols among good ones.
    texts = {i: " ".join(_words(i, 200) + (["$$$ ### &&&"] * 40 if i % 4 == 0 else []) + _words(-i, 100)) for i in range(1, 161)}
    docs = _frame(spark, texts | {900: None, 901: ""})
    labels = docs.where("doc_id < 120").selectExpr("doc_id", "int(doc_id % 4 != 0) as label")
    model = passage_quality.trained_model(docs, labels)
    rows = {r["doc_id"]: r["score"] for r in passage_quality.quality_scores(docs, model).collect()}
    assert all((rows[i] >= 0.5) == (i % 4 != 0) for i in range(120, 161))
    assert rows[900] == pytest.approx(rows[901]) and all(0 <= s <= 1 for s in rows.values())
    assert passage_quality.quality_scores(empty, passage_quality.trained_model(empty, labels)).count() == 0


def test_languages(spark, empty):
    stems = {"aa": "kra", "bb": "olm"}
    rows = [(i, " ".join(_words(i, 60, stems[x])), x) for i, x in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, "aa"), (101, "12 34 !!", "bb"), (102, " ".join(_words(7, 90, "kra") + _words(8, 30, "olm")), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_labels.text_languages(docs, F.col("doc_id") < 60).collect()}
    assert all(found[i]["lang_pred"] == x for i, _, x in rows[60:])
    assert [found[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "aa"]
    assert found[102]["shares"]["bb"] == pytest.approx(0.25, abs=0.1)
    none = language_labels.text_languages(empty.withColumn("lang", F.lit("aa")), F.lit(True))
    assert none.count() == 0


def test_rare_languages_and_long_texts_are_learned(spark):
    # Made-up languages: one has 3 documents among 303, and all texts are longer than what is learned of each.
    stems = {i: "olm" if i % 101 == 0 else "kra" for i in range(303)}
    rows = [(i, " ".join(_words(i, 4_000, x)), x, "x", 1.0) for i, x in stems.items()]
    docs = spark.createDataFrame([*rows, rows[0], (900, " ".join(_words(9, 50, "olm")), None, "x", 1.0)], "doc_id long, text string, lang string, lang_pred string, score double")
    found = language_labels.text_languages(docs, F.lit(True), sample_rows=20).collect()
    assert len(found) == 305 and all(r["lang_pred"] == stems.get(r["doc_id"], "olm") for r in found)


def test_quality_learns_from_passages_all_over_a_long_text():
    x = np.arange(1000).reshape(-1, 1)
    spread = passage_quality._spread(x).ravel()
    assert len(spread) == passage_quality.LEARNED_PASSAGES and spread[0] == 0 and spread[-1] > 990
    assert set(np.diff(spread)) == {7, 8} and len(passage_quality._spread(x[:100])) == 100


def test_languages_of_texts_without_spaces():
    # Made-up sentences: the languages differ only in the middle of long runs of characters.
    draw, stems = random.Random(1), ["日月火水木", "人口手足目"]
    texts = ["語" * 4 + "".join(draw.choice(stems[i % 2]) for _ in range(80)) + "語" * 4 for i in range(1600)]
    model = language_labels.WordLabeller(["aa", "bb"]).fit(texts[:1500], ["aa", "bb"] * 750)
    assert (model.shares(pa.array(texts[1500:])).argmax(1) == [0, 1] * 50).all()
    # A long run weighs as much as its length, not as one word.
    assert model.shares(pa.array([f"{texts[1500]} {texts[1501][12:18]}"]))[0, 0] > 0.7


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(0)
    evidence, transitions = draw.normal(size=(1, 4, 2)), draw.normal(size=(2, 2))
    got, switches = language_labels.marginals(evidence, transitions, np.array([4]))
    weight, total, pairs = np.zeros((4, 2)), 0.0, np.zeros((2, 2))
    for path in np.ndindex(2, 2, 2, 2):
        p = math.exp(sum(evidence[0, t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += p
        for t, y in enumerate(path):
            weight[t, y] += p
        for a, b in zip(path, path[1:], strict=False):
            pairs[a, b] += p
    assert np.allclose(got[0], weight / total) and np.allclose(switches, pairs / total)


def test_encoding_equals_the_library(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    packed = {r["doc_id"]: bytes(r["ids"]) for r in pair_index_bpe.encoded(docs, path, packed=True).collect()}
    for r in pair_index_bpe.encoded(docs, path).collect():
        assert packed[r["doc_id"]] == np.array(r["ids"], "<u4").tobytes()
        ids = library.encode(_texts()[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert pair_index_bpe.encoded(empty, path).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.packed(docs, path).collect():
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        texts[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in _texts().items():
        assert sum((ids for _, ids in sorted(texts[i])), []) == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.packed(empty, path).count() == 0


def test_packing_cuts_only_what_fits_nowhere():
    draw = random.Random(5)
    sizes = [draw.choice([draw.randrange(1, 60), draw.randrange(300, 1000)]) for _ in range(400)]
    room, pieces = collections.defaultdict(lambda: 1000), packing.pack(sizes, 1000)
    opened = {p[3] for p in pieces}
    for doc, start, length, sequence, offset in pieces:
        assert offset == 1000 - room[sequence]
        if start + length < sizes[doc]:
            assert max(room[s] for s in opened) < sizes[doc] - start
        room[sequence] -= length
    assert sum(p[2] for p in pieces) == sum(sizes) and min(room.values()) >= 0


def test_nearest_vectors(spark):
    draw = random.Random(3)
    vectors = {i: [draw.randrange(-3, 4) / 4 for _ in range(6)] for i in range(120)}  # many ties
    odd = {200: None, 210: [1.0, None, 0.0, 0.0, 0.0, 0.0], 220: [float("nan")] * 6, 230: [1.0, 2.0], 240: []}
    frame = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>")
    rows = nearest.top_matches(frame, F.col("vec_id") % 10 == 0).collect()
    want = set()
    for q in range(0, 120, 10):
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in rows} == want
    assert nearest.top_matches(frame.where("false"), F.lit(True)).count() == 0


def test_surrogates(spark, empty):
    # All people, addresses and numbers are made up for this test.
    texts = {
        1: "Mr. Robert Smith wrote from Bob.77@Mail.example.com, phone +1 (017) 555-7713.",
        2: "BOB.77@MAIL.EXAMPLE.COM called +1-017-555-7713 about card 4111 1111 1111 1111",
        3: 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" at 10.20.30.40; Frau Anna Smith; Иван Петров',
        4: None,
        5: "Version 2.0 of 3 January 2024 has 1234 pages.",
    }
    rows = surrogates.with_surrogates(_frame(spark, texts), "key").collect()
    new = {r["doc_id"]: r["text"] for r in rows}
    assert new[4] is None and new[5] == texts[5]
    for i in (1, 2, 3):
        assert all(texts[i][a:b] not in new[i] for a, b, _, _ in surrogates.find_entities(texts[i]))
    entities = [{kind: value for _, _, kind, value in surrogates.find_entities(new[i])} for i in (1, 2)]
    assert entities[0]["email"] == entities[1]["email"] and entities[0]["phone"] == entities[1]["phone"]
    assert surrogates.surrogate("card", "4111111111111111", "key")[0] == "4"
    given = new[1].split()[1]
    assert given in surrogates.GIVEN_NAMES["latin", "male"] and given != "Robert"
    assert surrogates.with_surrogates(empty, "key").count() == 0


def _replaced(text: str) -> str:
    return surrogates.replace_entities(text, lambda kind, entity: surrogates.surrogate(kind, entity, "key"))[0]


def test_every_mention_of_a_name_is_replaced():
    # All people are made up for this test.
    new = _replaced("Schmidt? Anna Schmidt called. Schmidt said: Anna is here, SCHMIDT too, not Schmidtberg.").replace("?", "").replace(".", "").replace(",", "").split()
    assert new[0] == new[2] == new[4] == new[9].capitalize() != "Schmidt" and new[1] == new[6] != "Anna" and new[-1] == "Schmidtberg"
    for text in (
        "Dr. Maria Anna Schmidt",
        "Frau Dr. Schmidt",
        "Herr Klaus von der Schmidt",
        "Robert J. Schmidt",
        "Mrs. Weber-Schmidt and Weber",
        "Anna-Lena Schmidt",
    ):
        assert not {"Maria", "Anna", "Lena", "Klaus", "Robert", "Weber", "Schmidt"} & set(_replaced(text).replace("-", " ").split()), text
    assert _replaced("Frau Dr. Schmidt").startswith("Frau Dr. ")


@pytest.mark.parametrize(
    "phone",
    [
        "555 123 4567",
        "555.123.4567",
        "(555) 123-4567",
        "+1 555 123 4567",
        "+44 20 7946 0958",
        "+44 (0)20 7946 0958",
        "+33 1 23 45 67 89",
        "+49 30 1234567",
        "+49 171 123 45 67",
        "+358 9 1234 5678",
        "+47 22 12 34 56",
        "0044 20 7946 0958",
        "020 7946 0958",
        "01 23 45 67 89",
        "01.23.45.67.89",
        "030/1234567",
        "(030) 123 45 67",
        "Tel.: 912 345 678",
    ],
)
def test_phone_numbers_of_several_countries(phone):
    # The numbers are made up for this test.
    text = f"Call {phone}, or write."
    new = _replaced(text)
    (begin, end, kind, _), *more = surrogates.find_entities(text)
    assert (kind, more, text[begin:end]) == ("phone", [], phone.removeprefix("Tel.: "))
    assert new != text and [c if not c.isdigit() else "0" for c in new] == [c if not c.isdigit() else "0" for c in text]
    assert sum(a != b for a, b in zip(new, text, strict=True)) >= 4


def test_secrets_in_texts_without_digits():
    # The credentials are made up for this test.
    for secret, text in (
        ("correct-horse-battery", 'password = "correct-horse-battery"'),
        ("open-sesame", "API key: open-sesame"),
        ("sk-abcdefghijklmnopqrst", "use sk-abcdefghijklmnopqrst here"),
    ):
        assert secret in text and secret not in _replaced(text)


def test_other_numbers_are_no_phones():
    text = "On 01.02.2024 10:30 and 2024-01-02, 912 345 678 people paid 1.234.567,89 for 0.125 of 1234 5678."
    assert _replaced(text) == text
    assert _replaced("+33 1 23 45 67 89 12 rue").endswith(" 12 rue")


def test_colliding_surrogates_draw_again(spark):
    # 300 made-up addresses in a space of 64,516 with real ones among the possible values.
    texts = {i: f"host 10.0.{i % 250 + 1}.{i // 250 + 1} up" for i in range(300)}
    rows = surrogates.with_surrogates(_frame(spark, texts), "key").collect()
    new = {r["text"] for r in rows}
    assert len(new) == 300 and not new & set(texts.values())


def test_drawing_ends_on_masks_and_full_spaces(spark):
    # Credentials and addresses are made up for this test.  All one-letter names of a domain
    # are taken, so that their surrogates must grow.
    texts = {1: "password: ********", 2: "api key: ..........", 3: "İzmir@example.com ŞİŞLİ@EXAMPLE.COM", 4: "password: ²²²²²²²²"}
    texts |= {100 + i: f"a{i}@x.com" for i in range(10)} | {200 + i: f"{chr(97 + i)}@x.com" for i in range(26)}
    rows = surrogates.with_surrogates(_frame(spark, texts), "key").collect()
    new = {r["doc_id"]: r["text"] for r in rows}
    assert new[1] == texts[1] and new[2] == texts[2] and new[3] != texts[3] and new[4] != texts[4]
    addresses = {t for i, t in new.items() if i >= 100}
    assert len(addresses) == 36 and not addresses & set(texts.values())
    for kind, value in (("phone", "123456"), ("ssn", "123-45-6789"), ("ip", "1.2.3.4"), ("surname", "Smith"), ("card", "4111111111111111")):
        later = [surrogates.surrogate(kind, value, "key", attempt) for attempt in range(40)]
        assert len(set(later)) > 30 and len(later[-1]) > len(value)


def test_titles_tell_the_gender_of_unlisted_given_names():
    # All people are made up for this test.
    for text, kind in (("Frau Zofia Nowak", "female"), ("Mr Tarek Haddad", "male"), ("Госпожа Зульфия Ахметова", "female")):
        found = surrogates.find_entities(text)
        assert [e[2] for e in found] == [kind, "surname"]
        new = _replaced(text).split()
        assert new[0] == text.split()[0] and not set(new[1:]) & set(text.split())
        assert new[1].endswith(tuple(surrogates.GIVEN_ENDINGS[surrogates._script(new[1]), kind]))
    for names in surrogates.GIVEN_NAMES.values():
        new = [surrogates.surrogate("given", n, "key") for n in names]
        assert sorted(new) == sorted(names) and all(a != b for a, b in zip(new, names, strict=True))
    assert not {"John", "Miller", "Kate", "Brown", "Zed", "Quill"} & set(_replaced("John Miller met Kate Brown. My name is Zed Quill.").replace(".", "").split())


def test_counts_beyond_32_bits_travel_whole():
    counts = np.array([0, 1, 5_000_000_000], np.int64)
    assert ex.unpack_numbers(ex.pack_numbers(counts)).tolist() == counts.tolist()


def test_no_chunk_sends_more_blocks_in_a_larger_corpus():
    for size in (1 << 30, 1 << 40, 1 << 47):
        bits = ex.slice_bits(size)
        assert size >> bits[-1] <= ex.SLICE_BYTES and len(bits) <= 3
        assert all(b - a <= ex.STEP_BITS for a, b in zip([0, *bits], bits, strict=False))
