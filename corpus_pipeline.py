"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept, as written and read
again, so that a failed stage starts anew from files. All stages but the last return
the columns of ``documents``, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import mixing, near_texts, packing, pseudonyms, secret_scan, toxicity
from candlewick.llm.queries import pseudonym_key, tokenizer_path
from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

#: Characters of one block of the mix, so that sources get their share of text, not of documents.
BLOCK_CHARS = 64_000


def _beside(docs: DataFrame, new: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs`` only; its own columns ``new`` don't replace any of them."""
    aside = {c: f"__own_{c}" for c in docs.columns if c in new}
    done = work(docs.withColumnsRenamed(aside))
    return done.select(*(done[aside.get(c, c)].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier takes for toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _beside(docs, ["score", "predicted"],
                   lambda rows: toxicity.score(rows, model, keep=rows.columns).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each class of near-duplicates.

    Ids may be missing or repeated, so rows are told apart by a key of their own. It is written
    first, as it could differ when worked out again.
    """
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    dropped = near_texts.near_duplicates(rows, id_col="__row").where("NOT kept").select("__row")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and put pseudonyms in place of personal data."""
    key = pseudonym_key(spark)
    new = _beside(docs, ["n_pseudonyms"], lambda rows: pseudonyms.pseudonymise(rows.withColumn("text", secret_scan.mask_secrets("text")), key))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new


def _mix(docs: DataFrame) -> DataFrame:
    return mixing.mix_sources(docs, size=F.length("text"), block_size=BLOCK_CHARS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each stretch of the mix to a file of its own, so that every file holds all sources by their weights."""
    return _beside(docs, ["mix_slot", "mix_offset"], lambda rows: _mix(rows).repartitionByRange("mix_slot", "mix_offset"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into full sequences that follow the mix of the sources.

    Files keep no order, so the places in the mix are worked out again; they depend on the documents alone.
    """
    return packing.pack(_mix(docs), tokenizer_path(), order_cols=["mix_slot", "mix_offset"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
