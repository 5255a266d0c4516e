"""The columns that the queries derive from the operators' results, against plain versions."""

import hashlib
import re
import zlib

import pytest

from candlewick.llm import language_id, queries


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_secret_spans(spark, data_dir, texts):
    kinds = {"assign": re.compile(r"((?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": 6, "access": 20, "hex": 24}
    rows = queries.document_secrets(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(kinds.items())
                 for m in pattern.finditer(texts[r["doc_id"]] or "") if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[3] == k for s in spans) for k in kinds]
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r["spans"].split(",")) | {""}


def test_predictions_are_held_out_and_bounded(spark, data_dir, texts):
    for query, folds, held, threshold in ((queries.toxic_documents, 4, 2, 0.3), (queries.document_quality, 5, 0, 0.3)):
        rows = query(spark, f"{data_dir}/odd").collect()
        assert {r["doc_id"] for r in rows} == set(texts) and len(rows) == len(texts)
        for r in rows:
            assert r["held_out"] == (fold(r["doc_id"], folds) == held)
            assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= threshold)


def test_languages(spark, data_dir, texts):
    rows = queries.languages(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(texts)
    for r in rows:
        known = any(map(str.isalpha, texts[r["doc_id"]] or ""))
        assert (r["lang_pred"] == "und") != known and 0 <= r["score"] <= 1 and r["held_out"] == (fold(r["doc_id"], 4) == 2)


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [(i, t, lang) for i in range(40) for t, lang in [(f"the thing and other {i}", "en") if i % 2 else (f"der die und sein {i}", "de")]]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "½ ² 12"), (2, "the")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.identify(docs, model).orderBy("doc_id").collect()] == ["und", "en"]
