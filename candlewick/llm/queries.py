"""The operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder that holds ``documents``,
``labels`` and ``embeddings``, and returns one row per document, piece or vector.
"""

from __future__ import annotations

import os
import warnings
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from candlewick.llm import (conversation_repair, language_id, mixing, near_texts, near_vectors, packing, passage_quality, pseudonyms,
                            periodic_runs, quality_rules, repeated_passages, secret_scan, toxicity)
from candlewick.llm.staging import crc_fold, stage
from candlewick.llm.text_arrays import arrow_rows, row_tuples
from candlewick.sources.tables import read_table

#: Setting that holds the key of the pseudonyms; the default is for trials only.
KEY_SETTING = "spark.candlewick.pseudonym.key"


def pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} isn't set: pseudonyms made with the public trial key can be undone by anyone", stacklevel=2)
    return key or "trial key"


def tokenizer_path() -> str:
    """The vocabulary that sequences are packed for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_order(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix of all sources, weighted by the root of their sizes."""
    return mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "source"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; every fourth one is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = crc_fold("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return (language_id.identify(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the embeddings with equal labels, from a cosine of 0.93."""
    return near_vectors.near_duplicates(read_table(spark, root, "embeddings"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; every fourth one is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = crc_fold("doc_id", 4) == 2
    model = toxicity.train(docs, read_table(spark, root, "labels"), rows=~held_out)
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(read_table(spark, root, "documents"), pseudonym_key(spark))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, a digest of their spans, and all spans."""
    found = secret_scan.scan(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("owned"))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(secret_scan.span_text(known), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"), "n_live", "n_example")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of 2048 tokens that hold all documents."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_path())


def text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the documents, from a Jaccard similarity of 0.8."""
    return near_texts.near_duplicates(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs calibrated on the quality labels."""
    judged = quality_rules.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules", "calibrated")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; every fifth one is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = crc_fold("doc_id", 5) == 0
    model = passage_quality.train(docs, read_table(spark, root, "labels"), rows=~held_out)
    return passage_quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the passages of 35 words or more that occur more than once."""
    docs = read_table(spark, root, "documents").select("doc_id", repeated_passages.text_key("text").alias("key"), "text")
    kept = (repeated_passages.distinct_texts_kept(docs)
            .select("key", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
    none = F.lit(0).cast("long")
    return (docs.select("doc_id", "key").join(kept, "key", "left")
            .select("doc_id", F.coalesce("n_words", none).alias("n_words"), F.coalesce("n_removed", none).alias("n_removed"),
                    F.coalesce("kept_sha256", F.sha2(F.lit(""), 256)).alias("kept_sha256")))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of its collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    rows = found.withColumn("__longest", longest)
    length, start, period = (rows["__longest"][c] for c in ("length", "col2", "col3"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"),
                       (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Faults, repair cost and edits of every conversation, with a digest of its repaired turns."""
    repairs = stage(conversation_repair.find_repairs(turns), "conversation-repairs")
    repaired = conversation_repair.apply_repairs(turns, repairs)
    schema = T.StructType([repaired.schema["conversation"], T.StructField("repaired_sha256", T.StringType())])

    def digest(batches):
        # SHA-256 takes its input in order, so the turns of a conversation pass through one task, as a stream.
        for conversation, found in groupby(row_tuples(batches), key=itemgetter(0)):
            total = sha256()
            for i, (_, role, text) in enumerate(found):
                total.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield conversation, total.hexdigest()

    digests = (repaired.repartition("conversation").sortWithinPartitions("conversation", "part", "place")
               .select("conversation", "role", "text").mapInArrow(arrow_rows(digest, to_arrow_schema(schema)), schema))
    return (repairs.join(digests.withColumnRenamed("conversation", "__c"), F.col("conversation").eqNullSafe(F.col("__c")), "left")
            .select(F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                    F.array_join(F.transform("parts", lambda p: p["edits"]), "").alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
