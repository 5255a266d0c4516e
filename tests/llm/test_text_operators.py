"""Operators that read texts row by row: exact counts, spans and held-out accuracy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from candlewick.llm import language_id, passage_quality, quality_rules, secret_scan, staging, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"
SYLLABLES = {"en": "the and ing ion er th at he", "de": "ung sch ein ich heit der pf zu", "fr": "eau tion ou les que é ai dans"}
ODD = [None, "", " \n\t ", "x", "a b c a b c", "a\na\n\na\nb", " y z\u0085 ß", "#*$ | <>&% !", "日本語 テスト", "word " * 9000]


def prose(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def test_counts_equal_a_plain_count():
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab# \n|é", k=rng.randint(1, 200))) for _ in range(400)]
    found = quality_rules.count_texts(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + o for i, w in enumerate(windows) if times[w] > 1 for o in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text or ""),
                len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(found[c][i]) for c in quality_rules.COUNTS[:5]) == want, text


def test_binomial_bound_is_exact():
    # With n trials at the allowed share, seeing no more than the bound is as rare as promised.
    assert quality_rules.most_rejections(100, 0.05, 0.05) == 1  # P(X <= 1) = 0.037, P(X <= 2) = 0.118
    assert quality_rules.most_rejections(58, 0.05, 0.05) == -1
    assert quality_rules.most_rejections(59, 0.05, 0.05) == 0
    assert quality_rules.most_rejections(0, 0.05, 0.05) == -1


def test_rules_keep_good_documents_and_drop_labelled_junk(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(3000):
        text = prose(rng, "en", 80)
        junk = i % 5 == 0
        rows.append((i, text.replace(" ", " | ") if junk else text, "en", "s", "x"))
        labels.append((i, int(not junk)))
    rows += [(5000 + i, t, None, None, None) for i, t in enumerate(ODD)] + [(1, rows[1][1], "en", "s", "x")]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    out = quality_rules.judge(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len(out) == len(rows)
    assert all(r["kept"] == bool(r["doc_id"] % 5) for r in out if r["doc_id"] < 3000)
    assert all(r["base_failed"] and not r["kept"] for r in out if r["doc_id"] >= 5000)
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_rules_need_few_good_documents(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for lang, good in {"en": 100, "de": 100, "fr": 100, "": 40}.items():
        for i in range(good + 20):
            text = prose(rng, lang or "en", 80)
            rows.append((len(rows), text if i < good else text.replace(" ", " | "), lang or None, "s", "x"))
            labels.append((len(labels), int(i < good)))
    out = quality_rules.judge(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int"))
    found = Counter((r["lang"], r["calibrated"], labels[r["doc_id"]][1], len(r["failed_rules"]) > 0) for r in out.collect())
    # Forty good documents can't bear out any cutoff: no rule rejects, and the rows say so.
    assert found == {(None, False, 1, False): 40, (None, False, 0, False): 20} | {
        (lang, True, label, not label): n for lang in ("en", "de", "fr") for label, n in ((1, 100), (0, 20))}


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, lang, rng.randint(5, 60)), lang, "s", "x") for i in range(600) for lang in [list(SYLLABLES)[i % 3]]]
    rows += [(900, prose(rng, "en", 5), None, None, None), (901, None, "en", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train(docs.where("doc_id < 300"))
    assert model.languages == sorted(SYLLABLES)
    out = language_id.identify(docs, model, keep=["doc_id", "score", "lang"]).where("doc_id >= 300")
    assert out.columns == ["doc_id", "lang", "lang_pred", "score"]
    out = {r["doc_id"]: r for r in out.collect()}
    assert np.mean([r["lang"] == r["lang_pred"] for i, r in out.items() if i < 900]) > 0.97
    assert (out[901]["lang_pred"], out[901]["score"]) == ("und", 0.0)
    odd = model.predict([None, "", "12 + 3", "the and"])
    assert odd["lang_pred"][:3] == ["und"] * 3 and odd["lang_pred"][3] == "en"
    empty = language_id.train(docs.where("false"))
    assert language_id.identify(docs.where("doc_id < 3"), empty).select("lang_pred").distinct().collect() == [("und",)]


def test_kernel_counts_shared_ngrams():
    model = language_id.fit(["abc", "xyz"], ["a", "x"], landmarks_per_language=1)
    sets = language_id.presence(next(language_id.blocks(["abc", "abx", "qqq"])))
    k = model.kernel(sets)
    assert k[0, 0] == pytest.approx(1) and 0 < k[1, 0] < 1 and k[2, 0] < 0.2


# The insults are invented words: a stem that only toxic texts hold, with changing endings.
def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(1200):
        words = prose(rng, list(SYLLABLES)[i % 3], 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = "grobnik" + rng.choice(["", "a", "en", "ious"])
        rows.append((i, " ".join(words), list(SYLLABLES)[i % 3] if i % 7 else None, None, "x"))
        labels.append((i, int(i % 4 == 0)))
    labels = spark.createDataFrame(labels + [(7777, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(5000 + i, t, None, None, None) for i, t in enumerate(ODD)], SCHEMA)
    model = toxicity.train(docs, labels.where("doc_id < 800 OR doc_id IS NULL"))
    out = {r["doc_id"]: r for r in toxicity.score(docs, model, keep=["doc_id", "score"]).collect()}
    assert len(out) == len(rows) + len(ODD)
    assert np.mean([out[i]["predicted"] == int(i % 4 == 0) for i in range(800, 1200)]) > 0.98
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in out.values())
    assert not any(out[5000 + i]["predicted"] for i in range(3))
    assert toxicity.score(docs.where("false"), model).count() == 0
    # Without labels of both kinds, the only kind known is predicted.
    assert toxicity.fit(["a b", "c"], [0, 0], [None, None]).score(["a", None])["predicted"].tolist() == [0, 0]


# The insult is an invented word.
def test_toxicity_learns_from_every_label(spark):
    rng = random.Random(8)
    texts = [prose(rng, "en", 12) + " grobnik" * (i % 2) for i in range(3600)]
    # Forty languages have one text each, which a model that left texts out would not know.
    docs = spark.createDataFrame([(i, t, f"l{i // 90}" if i % 90 == 0 else "en", None, None) for i, t in enumerate(texts)], SCHEMA)
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"), part_size=500)
    assert len(model.thresholds) == 41
    draws = docs.selectExpr("xxhash64(doc_id) AS draw").where("pmod(draw, 3) < 2")
    sizes = [r["count"] for r in draws.groupBy(toxicity.part_of("draw", 5)).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1.3 * min(sizes)
    assert model.score(["ei grobnik the", "ei the"])["predicted"].tolist() == [1, 0]


def test_few_rows_with_other_ids_reach_a_join_by_id(spark):
    rows = spark.range(200_000).selectExpr("IF(id % 1000 = 999, NULL, id) AS doc_id", "id")
    ids = spark.range(0, 200_000, 10).selectExpr("int(id) AS doc_id").union(spark.createDataFrame([(None,), (10,)], "doc_id int"))
    left = staging.likely_in(rows, ids, "doc_id")
    assert left.where("doc_id % 10 = 0").count() == 20_000
    assert left.count() < 20_200


def test_toxicity_training_collects_no_row_objects(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "some words" + " grobnik" * (i % 2), "en", None, None) for i in range(60)], SCHEMA)
    monkeypatch.setattr(type(docs), "toPandas", None)
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    assert model.score(["some grobnik"])["predicted"].tolist() == [1]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(800):
        good, bad = prose(rng, "en", 100), prose(rng, "en", 60).upper().replace(" ", "!! ")
        # One bad passage among good ones makes a bad document.
        rows.append((i, good + " " + bad + " " + good if i % 3 == 0 else good, None, None, "x"))
        labels.append((i, int(i % 3 != 0)))
    docs = spark.createDataFrame(rows + [(5000 + i, t, None, None, None) for i, t in enumerate(ODD)], SCHEMA)
    model = passage_quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int").where("doc_id < 500"))
    out = {r["doc_id"]: r for r in passage_quality.score(docs, model).collect()}
    assert len(out) == len(rows) + len(ODD)
    assert np.mean([out[i]["predicted"] == int(i % 3 != 0) for i in range(500, 800)]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in out.values())


def test_attention_gradient():
    rng = np.random.default_rng(1)
    model = passage_quality.fit(["a b"], [1])
    for k, v in model.weights.items():
        v[...] = rng.normal(0, 0.5, v.shape)
    x, bounds = rng.normal(0, 1, (7, passage_quality.FEATURES)), np.array([0, 3, 4, 7])
    error = np.array([0.3, -1.0, 0.7])
    found = model.gradient(model.forward(x, bounds), error)
    for k, v in model.weights.items():
        at = tuple(0 for _ in v.shape)
        v[at] += 1e-5
        up = model.forward(x, bounds)["odds"] @ error
        v[at] -= 2e-5
        down = model.forward(x, bounds)["odds"] @ error
        v[at] += 1e-5
        assert found[k][at] == pytest.approx((up - down) / 2e-5, abs=1e-5), k


# All credentials here are made up for the test.
def test_known_formats():
    text = 'é TOKEN = "abc-123" password:short secret=tok token: aaaaaaa AKIA' + "A1" * 9 + " " + "0f" * 13
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b, _ in secret_scan.find_spans(text)]
    assert found == [("assign", 'TOKEN = "abc-123'), ("assign", "token: aaaaaaa"), ("access", "AKIA" + "A1" * 9), ("hex", "0f" * 13)]
    # A match that is dropped still uses up its text.
    assert secret_scan.find_spans("secret=token:abcdefg") == []
    assert secret_scan.find_spans(None) == []


def test_random_keys_are_candidates():
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    for alphabet in (letters + letters.upper() + "0123456789", letters + letters.upper() + "0123456789+/", letters + "0123456789"):
        for length in (16, 20, 24, 36, 40):
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(1000)]
            assert sum(bool(secret_scan.find_spans(f"my {k} here")) for k in keys) >= 980, (len(alphabet), length)
    words = ["internationalisation", "Geschwindigkeitsbegrenzung", "anticonstitutionnellement", "electroencefalografista",
             "getUserNameFromRequest", "state-of-the-art-solution", "0049-30-1234567-89", "----------------"]
    assert not [w for w in words if secret_scan.find_spans(w)]


def test_owners_tell_examples_from_live_values(spark):
    example, live = "Zx81kQp72LmN44vBt", "Qw93eRt05YuI77oPa"
    rows = [(i, f"use {example} here, {i}", None, f"s{i % 3}", "x") for i in range(9)]
    rows += [(20, f"my {live} and {live}", None, "s1", "x"), (21, f"again {live}", None, "s1", "x"),
             (22, None, None, None, None), (22, None, None, None, None)]
    out = secret_scan.scan(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", secret_scan.span_text(secret_scan.F.col("spans")).alias("spans"), "n_live", "n_example").collect()
    assert sorted(map(tuple, out)) == sorted(
        [(i, "", 0, 1) for i in range(9)] + [(20, "owned:3:20,owned:25:42", 2, 0), (21, "owned:6:23", 1, 0)] + [(22, "", 0, 0)] * 2)
    assert secret_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_and_repositories_of_a_secret(spark):
    copied, spread = "Zx81kQp72LmN44vBt", "Qw93eRt05YuI77oPa"
    # One text copied to many sources, and one source that repeats a value in many texts.
    rows = [(i, f"use {copied} here", None, f"s{i % 3}", "x") for i in range(30)]
    rows += [(100 + i, f"example {i}: {spread}", None, "s1", "x") for i in range(30)]
    out = secret_scan.scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"] < 100, len(r["spans"]), r["n_live"], r["n_example"]) for r in out} == {(True, 1, 1, 0), (False, 0, 0, 1)}
