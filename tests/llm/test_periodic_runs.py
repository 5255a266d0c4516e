"""Periodic runs against a plain search over all periods."""

import random
import re

import numpy as np

from candlewick.llm import periodic_runs

ODD = [None, "", " \n\t ", "x", "a b c a b c", "ha " * 300, "a b " * 2 + "a b", "y\u0085 " * 8, "日 本 " * 40]


def plain(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)  # the smallest period of a stretch comes first
            start = max(start + 1, end - period + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("abc", k=rng.randint(1, 7))
        words += unit * rng.randint(1, 9) + rng.choices("abcdef", k=rng.randint(0, 4))
    return words[:rng.randint(1, 120)]


def test_equals_a_plain_search():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(3000)]
    for at in range(0, len(texts), 50):
        some = texts[at:at + 50]
        word = np.array([hash(w) % 1000 for t in some for w in t], np.uint64)
        owner = np.repeat(np.arange(len(some)), [len(t) for t in some])
        first = np.cumsum([0] + [len(t) for t in some])
        want = [(s + int(first[i]), n, q) for i, t in enumerate(some) for s, n, q in plain(t)]
        assert periodic_runs.find_runs(word, owner) == want


def test_texts_collapse_to_one_period(spark):
    rng = random.Random(6)
    texts = ODD + [rng.choice([" ", "\n", "  "]).join(random_words(rng)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a " * 7, None)], "doc_id long, text string, runs string")
    out = periodic_runs.collapse_runs(docs).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        words = re.findall(r"[^\x20\x09-\x0D]+", ("a " * 7 if r["doc_id"] is None else texts[r["doc_id"]]) or "")
        want = plain(words)
        drop = {i for s, n, q in want for i in range(s + q, s + n)}
        assert [tuple(x) for x in r["runs"]] == want
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in drop)
    assert periodic_runs.collapse_runs(docs.limit(0), keep=["doc_id", "runs"]).count() == 0
