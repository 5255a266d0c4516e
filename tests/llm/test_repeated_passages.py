"""Removal of repeated passages against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest

from candlewick.llm import repeated_passages

ODD = [None, "", " \n\t ", "x", "a b c a b c", "word " * 300, " y z\u0085 ß", "日本語 テスト " * 40]


def plain(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        drop = {i + o for i in range(len(w) - size + 1) if times[tuple(w[i:i + size])] > 1 for o in range(size)}
        out.append((len(w), len(drop), " ".join(x for i, x in enumerate(w) if i not in drop)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("xyzé")
    passages = [[word() for _ in range(n)] for n in (12, 20, 35, 60)]
    texts = list(ODD)
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 6)):
            parts += rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randint(1, 40))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[:20] + texts[30:33]


@pytest.mark.parametrize("crowded", [1, 500])
def test_equals_a_plain_count(spark, crowded):
    texts = corpus(1)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    kept = repeated_passages.distinct_texts_kept(rows, window=12, gram=4, crowded=crowded)
    found = {r["id"]: r for r in rows.withColumn("key", repeated_passages.text_key("text")).join(kept, "key").collect()}
    for i, (text, want) in enumerate(zip(texts, plain(texts, 12))):
        if text is None:
            assert i not in found
        else:
            assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == want, text


def test_rows_and_other_columns_stay(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"one {passage}", "a"), (1, f"{passage} two\n", None), (None, None, "b"), (4, "kept  as it is", "c")]
    docs = spark.createDataFrame(rows, "key long, text string, kept string")
    out = repeated_passages.remove_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, "one", "a"), (1, "two", None), (None, None, "b"), (4, "kept  as it is", "c")], key=repr)
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0
