"""The engine's inputs as jobs use them, read from a folder of tables.

``root`` is the folder holding ``coin_ticks.parquet``, ``fx_ticks.parquet``,
``coin_messages.parquet`` and the other tables. Optional time ranges are
expressed as filters on the scan, so Parquet row-group statistics skip
what is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.compaction import complete_rows
from candlewick.operators.decode import parse_coin_messages, parse_fx_messages
from candlewick.operators.pricing import price_ticks
from candlewick.sources.tables import read_table


def _between(df: DataFrame, col: str, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(col) < F.lit(end).cast("timestamp"))
    return df


def coin_ticks(spark: SparkSession, root: str, start=None, end=None, dedupe: bool = True) -> DataFrame:
    """Valid coin ticks: no null column, each distinct row once.

    ``dedupe=False`` skips the distinct for callers whose own aggregation is
    insensitive to exact repeats (max, min, latest-by).
    """
    df = _between(read_table(spark, root, "coin_ticks"), "cmp_last_updated", start, end)
    return complete_rows(df) if dedupe else df.dropna(how="any")


def fx_ticks(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Valid FX ticks: no null column, each distinct row once."""
    return complete_rows(_between(read_table(spark, root, "fx_ticks"), "wallex_last_updated", start, end))


def priced_ticks(spark: SparkSession, root: str, coin_range=(None, None), fx_range=(None, None)) -> DataFrame:
    """Every pair of valid coin and FX ticks within the 30-second band, priced."""
    return price_ticks(coin_ticks(spark, root, *coin_range), fx_ticks(spark, root, *fx_range))


def coin_messages(spark: SparkSession, root: str) -> DataFrame:
    return parse_coin_messages(read_table(spark, root, "coin_messages"))


def fx_messages(spark: SparkSession, root: str) -> DataFrame:
    return parse_fx_messages(read_table(spark, root, "fx_messages"))
