"""Intermediate tables and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the work before them to run again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Slots that ids are hashed to; one bit for each makes 8 MB.
ID_SLOTS = 1 << 26


def likely_in(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` without most of those whose id isn't among ``ids``.

    Every row with a known id stays, and few others. A join by id then moves little more
    than the rows it keeps. What is sent to all tasks is a bitmap of the ids' hashes, whose
    size doesn't grow with them.
    """
    slot = lambda: F.pmod(F.xxhash64(id_col), F.lit(ID_SLOTS))
    # Equal ids of different types have different hashes.
    own = ids.select(F.col(id_col).try_cast(rows.schema[id_col].dataType).alias(id_col)).where(F.col(id_col).isNotNull())
    known = (own.groupBy(F.bitmap_bucket_number(slot()).alias("__bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot())).alias("__bits")))
    at = F.bitmap_bit_position(slot())
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return rows.join(F.broadcast(known), (F.bitmap_bucket_number(slot()) == F.col("__bucket"))
                     & (F.getbit(byte, (at % 8).cast("int")) == 1), "left_semi")


def sample_ids(rows: DataFrame, id_col: str, class_cols: list[str], per_class: int) -> DataFrame:
    """At most ``per_class`` ids of each class, the same ones in every run.

    Ids are dealt into ``per_class`` slots by their hash and each slot keeps
    one, so that the sample is drawn while partial aggregates are formed.
    """
    order = F.xxhash64(F.lit("sample"), id_col)
    return (rows.where(F.col(id_col).isNotNull())
            .groupBy(*class_cols, F.pmod(F.xxhash64(id_col), F.lit(per_class)).alias("__slot"))
            .agg(F.min_by(id_col, order).alias(id_col)).drop("__slot"))


def crc_fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
