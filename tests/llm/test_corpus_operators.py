"""Operators that compare, order or rewrite a whole corpus, against brute force."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from candlewick.llm import components, mixing, near_texts, near_vectors, packing, pseudonyms

SCHEMA = "doc_id long, text string, source string, mix_slot string, n_pseudonyms string"


def classes_of(nodes, linked):
    """The smallest node reachable from each."""
    low = {n: n for n in nodes}
    while True:
        before = dict(low)
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    edges += [(500, i) for i in range(501, 560)]
    found = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a != b]
    assert found == classes_of({x for e in real for x in e}, real)
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_texts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK", 8)  # so that a family spans several tiles
    rng = random.Random(2)
    words = [f"w{i}" for i in range(4000)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(60, 150))
        for _ in range(rng.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += ["short text", "short text", "", None, None, " \n", "short  text"]
    rng.shuffle(rows)
    docs = [(i, t, "s", "x", "x") for i, t in enumerate(rows)]
    found = near_texts.near_duplicates(spark.createDataFrame(docs + [docs[3], (None, rows[3], None, None, None)], SCHEMA)).collect()

    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingles(t) for t in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
              and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    want = classes_of(range(len(rows)), linked)
    assert len(found) == len(docs) + 2
    for r in found:
        if r["doc_id"] is None:
            assert r["class_id"] is None and r["kept"]
        else:
            assert (r["class_id"], r["kept"]) == (want[r["doc_id"]], want[r["doc_id"]] == r["doc_id"])
    assert near_texts.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_class_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (2, text("b")), (None, text("c")), (None, text("c")),
            (3, text("d")), (3, text("e")), (0, text("e") + " more"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["text"] or "-")[0] for r in kept) == ["-", "-", "a", "b", "c", "d", "e"]


@pytest.mark.parametrize("power", [0.0, 1.0])
def test_signatures_estimate_probability_jaccard(power):
    a = {i: 1 + i % 3 for i in range(60)}
    b = {i: 1 + i % 2 for i in range(20, 90)}
    weight = lambda d, s: d.get(s, 0) ** power if s in d else 0.0
    want = sum(1 / sum(max(weight(a, e) / weight(a, d), weight(b, e) / weight(b, d)) for e in a | b) for d in a.keys() & b.keys())
    agree = []
    for seed in range(60):
        items = [(s + 1000 * seed, owner) for owner, d in enumerate((a, b)) for s, n in d.items() for _ in range(n)]
        shingle, owner = near_texts.mix(np.array([x for x, _ in items], np.uint64)), np.array([o for _, o in items])
        x, y = near_texts.signatures(shingle, owner, 2, power)
        agree.append((x == y).mean())
    assert np.mean(agree) == pytest.approx(want, abs=0.02)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 40)
    rng = np.random.default_rng(3)
    base = rng.normal(0, 1, (30, 16))
    x = base[rng.integers(0, 30, 300)] + rng.normal(0, 1, (300, 16)) * rng.choice([0.0, 0.1, 0.25, 0.4], (300, 1))
    x = x.astype(np.float32)
    label = [int(i) for i in rng.integers(0, 3, 300)]
    rows = [(i, v.tolist(), k, "x") for i, (v, k) in enumerate(zip(x, label, strict=True))]
    odd = [(300, None, 1, "x"), (301, [0.0] * 16, 1, None), (302, [float("nan")] + [1.0] * 15, 1, None), (303, [None] + [1.0] * 15, 1, None),
           (304, x[0].tolist(), None, None), (305, [], 1, None), (306, [1.0, 2.0], 1, None), (307, [float("inf")] * 16, 1, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, kept string")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicates(table).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(label)[:, None] == np.array(label)) & ~np.eye(300, dtype=bool)
    want = classes_of(range(300), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    assert len(found) == 308 and near.sum() > 300
    for i in range(308):
        links, low = (int(near[i].sum()), want[i]) if i < 300 else (0, i)
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links, low, low == i), i
    assert near_vectors.near_duplicates(table.where("false")).count() == 0


def test_quantisation_bound_holds():
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 1, (200, 24)), rng.normal(0, 1, (150, 24))
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    for threshold in (0.0, 0.2, 0.5):
        assert (near_vectors.linked_pairs(a, b, threshold) == (a @ b.T >= threshold)).all()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokenizer_equals_the_tokenizer(vocabulary):
    rng = random.Random(5)
    plain = Tokenizer.from_file(vocabulary)
    texts = ["it's 'stuff .\"'s", "<|endoftext|> a", None, "", "é a b\u0085", "²½12a3 日本 한글"]
    texts += ["".join(rng.choices("aA's.tľİ́ é1²\n-\"’ l", k=rng.randint(1, 40))) for _ in range(3000)]
    for text, ids in zip(texts, packing.WordTokenizer(vocabulary).encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_packing_round_trip(spark, vocabulary):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "of", "stone", "river,"], k=rng.randint(0, 200))) for _ in range(400)]
    rows = [(i, t or None, "s", "x", "x") for i, t in enumerate(texts)]
    out = packing.pack(spark.createDataFrame(rows, SCHEMA), vocabulary, capacity=128, with_ids=True).collect()
    plain = Tokenizer.from_file(vocabulary)
    pieces, bins = defaultdict(dict), defaultdict(list)
    for r in out:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 128 and zlib.crc32(r["ids"]) == r["ids_crc32"] and r["start"] == 128 * r["piece"]
        pieces[r["doc_id"]][r["piece"]] = ids
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        assert sum((pieces[i][k] for k in sorted(pieces[i])), []) == plain.encode(text, add_special_tokens=False).ids + [0]
    for own in bins.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 128
    plain_bins = []  # first fit, longest first
    for length in sorted((r["length"] for r in out), reverse=True):
        at = next((i for i, n in enumerate(plain_bins) if n + length <= 128), None)
        plain_bins.append(length) if at is None else plain_bins.__setitem__(at, plain_bins[at] + length)
    assert len(bins) <= len(plain_bins)
    assert packing.pack(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_sequences_follow_the_mix(spark):
    rows = [(i, "the " * 1000, "small" if i % 10 == 0 else "large", 0) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    out = corpus_pipeline.pack_sequences(spark, docs.repartition(5), "").collect()
    assert len(out) == 1000 and {r["sequence_id"] for r in out} == set(range(500))
    # Sources weigh 3 to 1, by the root of their sizes, and alternate in blocks of 16 documents.
    for n in (64, 128, 160):
        small = sum(r["doc_id"] % 10 == 0 for r in out if r["sequence_id"] < n)
        assert abs(small - 2 * n / 4) <= 16, n


def test_fullest_combination_is_optimal():
    rng = random.Random(7)
    for _ in range(300):
        counts = dict(Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 7))))
        taken = packing.fullest(counts, 30)
        items = sorted(Counter(counts).elements())
        longest = items.pop()
        best = max(s for mask in range(1 << len(items)) if (s := longest + sum(x for i, x in enumerate(items) if mask >> i & 1)) <= 30)
        assert sum(k * n for k, n in taken.items()) == best
        assert all(n <= counts[k] for k, n in taken.items()) and longest in taken


def test_mix_stays_within_a_block_of_each_share(spark):
    sizes, weights = {"a": 900, "b": 900, "c": 900, "": 300}, {"a": 0.5, "b": 0.3, "c": 0.15, "": 0.05}
    rows = [(None if i == 5 and s == "b" else i, "t", s or None, "x", "x") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_sources(docs, weights, block_size=4, period=100, chunks=7)
    assert sorted(out.columns) == sorted(SCHEMA.replace(" long", "").replace(" string", "").split(", ") + ["mix_offset"])
    order = [r["source"] or "" for r in out.orderBy("mix_slot", "mix_offset").collect()]
    assert Counter(order) == Counter(sizes)
    seen = Counter()
    for n, source in enumerate(order[:1600], 1):  # until the first source runs out
        seen[source] += 1
        if n % 4 == 0:
            assert all(abs(seen[s] - w * n) < 4 for s, w in weights.items()), n
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixing.mix_sources(docs, size=F.lit(3)).count() == len(rows)


def test_mix_keeps_exact_weights(spark):
    rows = [(i, "t", "large" if i < 300 else f"s{i}", "x", "x") for i in range(600)]
    weights = {s: 0.5 if s == "large" else 0.5 / 300 for _, _, s, _, _ in rows}
    out = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights, block_size=1, period=100)
    order = np.cumsum([r["source"] == "large" for r in out.orderBy("mix_slot", "mix_offset").collect()])
    assert len(order) == 600 and (abs(order - np.arange(1, 601) / 2) < 1).all()
    # A whole period of the schedule fills all its slots.
    share = [1 / 7, 2 / 7, 4 / 7 - 1e-4, 1e-4]
    whole = mixing.whole_weights(dict.fromkeys("abcd", 1), dict(zip("abcd", share)), 0.5, 100)
    slots = mixing.schedule(whole, whole)
    assert sorted(np.concatenate(slots)) == list(range(sum(whole)))
    for own, w in zip(slots, whole, strict=True):
        k, w = np.arange(len(own)), w / sum(whole)
        assert (abs(k - w * own) < 1).all() and (abs(k + 1 - w * (own + 1)) < 1).all()


def test_mix_repeats_its_schedule(spark):
    sizes, weights = {"a": 1000, "b": 600, "c": 400}, {"a": 0.5, "b": 0.3, "c": 0.2}
    docs = spark.createDataFrame([(i, "t", s, "x", "x") for s, n in sizes.items() for i in range(n)], SCHEMA)
    out = mixing.mix_sources(docs, weights, block_size=2, chunks=5, parts=10).orderBy("mix_slot", "mix_offset").collect()
    assert len({r["mix_slot"] for r in out}) == max(r["mix_slot"] for r in out) + 1 == 1000
    seen = Counter()
    for n, r in enumerate(out, 1):  # a hundred periods of ten slots
        seen[r["source"]] += 1
        assert n % 2 or all(abs(seen[s] - w * n) < 2 for s, w in weights.items()), n


# Numbers, names and addresses are made up for the test.
@pytest.mark.parametrize("value,form", [
    ("123-45-6789", r"\d{3}-\d\d-\d{4}"), ("01 42 68 53 00", r"01( \d\d){4}"), ("912 345 678", r"9\d\d \d{3} \d{3}"),
    ("912 34 56 78", r"9\d\d( \d\d){3}"), ("01.02.90", r"\d\d\.\d\d\.\d\d"), ("2001:db8::ff00:42:8329", r"\w{4}:\w{3}::\w{4}:\w\w:\w{4}"),
    ("2001:0db8:0000:0000:0000:ff00:0042:8329", r"(\w{4}:){7}\w{4}"), ("müller@mail.example.com", r"u\w+@d\w+\.invalid"),
    ("(482) 555-7951", r"\(\d{3}\) \d{3}-\d{4}")])
def test_more_forms_get_pseudonyms(spark, value, form):
    docs = spark.createDataFrame([(1, f"a {value}, b"), (2, f"({value})")], "doc_id long, text string")
    first, second = (r["text"] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect())
    new = first[2:-3]
    assert re.fullmatch(form, new) and new != value and second == f"({new})"


def test_other_numbers_stay(spark):
    texts = ["1700000000", "1700000000000", "order 4825557951", "12:30:45", "std::abs a::b", "31.02.90", "000-12-3456", "123-00-4567",
             "1.912 345 678", "version 10.20.30.40.50", "3,912 345 678"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()] == texts


def test_permutation_equals_a_plain_feistel_network(spark):
    def plain(a, b, sizes, key):
        for i in range(pseudonyms.ROUNDS):
            digest = hashlib.sha256("|".join(map(str, (key, *sizes, i, b))).encode()).hexdigest()
            a, b = b, (a + int(digest[:15], 16)) % sizes[i % 2]
        return a, b

    for sizes in ((7, 11), (10, 10), (1, 5)):
        pairs = [(a, b) for a in range(sizes[0]) for b in range(sizes[1])]
        df = spark.createDataFrame(pairs, "a long, b long")
        size = [F.lit(n).cast("long") for n in sizes]
        found = [tuple(r[0]) for r in df.select(pseudonyms.permute(F.col("a"), F.col("b"), *size, "key")).collect()]
        assert found == [plain(*p, sizes, "key") for p in pairs] and sorted(found) == pairs


def test_pseudonyms(spark):
    card = "4250671878122065"
    rows = [(1, f"{card} call +1 (482) 555-7951, 67.190.110.215 or a.b@mail.example.com."), (2, f"{card} 4250 6718 7812 2065 12 on 2024-02-29"),
            (3, "4250671878122066 999.1.1.1 2023-02-30 12 345"), (4, None), (5, ""), (6, "A.B@mail.example.com x@mail.example.com")]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], SCHEMA)
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = out[1]["text"]
    found = re.fullmatch(r"(\d{16}) call \+1 \((\d{3})\) (\d{3}-\d{4}), ([\d.]+) or (\w+)@(\w+)\.invalid\.", new)
    assert found and out[1]["n_pseudonyms"] == 4
    assert not any(x in new for x in (card, "555-7951", "67.190.110.215", "mail.example"))
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(found[1]))).first()[0]
    assert all(int(x) < 256 for x in found[4].split("."))
    same = re.fullmatch(r"(\d{16}) (\d{4} \d{4} \d{4} \d{4}) 12 on (\d{4}-\d\d-\d\d)", out[2]["text"])
    assert same[1] == same[2].replace(" ", "") == found[1] and same[3] != "2024-02-29"
    assert (out[3]["text"], out[3]["n_pseudonyms"]) == (rows[2][1], 0)
    assert out[4]["text"] is None and out[5]["text"] == ""
    assert out[6]["text"].split()[0] == f"{found[5]}@{found[6]}.invalid" and out[6]["text"].endswith(f"@{found[6]}.invalid")
    other = pseudonyms.pseudonymise(docs, "another key").where("doc_id = 1").first()["text"]
    assert other != new


# Numbers and dates are made up or the usual examples of their format.
def test_pseudonyms_of_european_formats(spark):
    phones = ["+44 20 7946 0958", "+33 1 42 68 53 00", "+49 30 1234567", "+34 912 345 678", "+33142685300"]
    dates = ["24.12.1990", "12/24/1990", "1990-12-24", "4.2.1990"]
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606", "ES91 2100 0418 4502 0005 1332"]
    values = phones + dates + ibans
    wrong = ["DE88 3704 0044 0532 0130 00", "32.12.1990", "13/13/1990"]
    rows = [(i, f"at {v} AND so on", None, None, "x") for i, v in enumerate(values + wrong)]
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    new = {v: out[i]["text"][3:-10] for i, v in enumerate(values + wrong)}
    for v in values:
        shape = r"\d{1,2}\.\d{1,2}\.\d{4}" if v == "4.2.1990" else re.sub(r"\d", r"\\d", re.sub(r"([+.])", r"\\\1", v))
        assert new[v] != v and re.fullmatch(shape, new[v]), (v, new[v])
    assert all(new[v] == v for v in wrong)
    assert new[phones[1]].replace(" ", "") == new[phones[4]] and new[phones[4]].startswith("+33")
    assert new["24.12.1990"].split(".") == new["1990-12-24"].split("-")[::-1]
    assert int(new["12/24/1990"].split("/")[0]) <= 12 < int(new["12/24/1990"].split("/")[1])
    for v in ibans:
        plain = new[v].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_digits_are_permuted(spark):
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    new = [r[0] for r in values.select(pseudonyms.permute_digits(F.col("d"), "k")).collect()]
    assert sorted(new) == [f"{i:03}" for i in range(1000)]
