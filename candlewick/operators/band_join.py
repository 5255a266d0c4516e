"""Interval ("band") join of coin ticks with FX ticks.

A coin tick pairs with an FX tick when ``wallex_base = cmp_quote`` and
``fx_time - tol <= coin_time < fx_time + tol`` (lower edge in, upper edge out).
Every match is kept; it is not a nearest-match join.

The equality key alone has essentially one value (USDT), so a plain join
would compare all ticks in one task. Both sides therefore also join on a time
bucket of width ``2 * tol``: a coin tick has one bucket, and an FX tick is
exploded into the one or two buckets its band touches. No pair can appear
twice, and the range terms stay in the join condition so that a streaming
join can evict state by watermark. When the FX side is small, Spark plans a
broadcast hash join from its measured size; otherwise a sort-merge join on
(key, bucket), whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COIN_BUCKET = "_coin_bucket"
FX_BUCKET = "_fx_bucket"


def coin_bucket(df: DataFrame, time_col: str, tolerance_s: int) -> DataFrame:
    width = 2 * tolerance_s * 1_000_000
    return df.withColumn(COIN_BUCKET, F.floor(F.unix_micros(F.col(time_col)) / width))


def fx_buckets(df: DataFrame, time_col: str, tolerance_s: int) -> DataFrame:
    width = 2 * tolerance_s * 1_000_000
    tol = tolerance_s * 1_000_000
    us = F.unix_micros(F.col(time_col))
    first = F.floor((us - tol) / width)
    last = F.floor((us + tol - 1) / width)
    return df.withColumn(FX_BUCKET, F.explode(F.sequence(first, last)))


def band_condition(coin: DataFrame, fx: DataFrame, tolerance_s: int, coin_key: str, fx_key: str,
                   coin_time: str, fx_time: str):
    tol = F.expr(f"INTERVAL {tolerance_s} SECONDS")
    return ((coin[coin_key] == fx[fx_key]) & (coin[COIN_BUCKET] == fx[FX_BUCKET])
            & (fx[fx_time] - tol <= coin[coin_time]) & (coin[coin_time] < fx[fx_time] + tol))


def band_join(coin: DataFrame, fx: DataFrame, tolerance_s: int = 30, how: str = "inner",
              coin_key: str = "cmp_quote", fx_key: str = "wallex_base",
              coin_time: str = "cmp_last_updated", fx_time: str = "wallex_last_updated") -> DataFrame:
    """Join every coin tick with every FX tick whose band holds it.

    ``how`` is ``inner`` (all pairs), ``left_semi`` (coin ticks with at least one
    FX tick, each once) or ``left_anti`` (coin ticks with none). Null keys or
    times never pair.
    """
    c = coin_bucket(coin, coin_time, tolerance_s)
    f = fx_buckets(fx, fx_time, tolerance_s)
    joined = c.join(f, band_condition(c, f, tolerance_s, coin_key, fx_key, coin_time, fx_time), how)
    return joined.drop(COIN_BUCKET, FX_BUCKET)
