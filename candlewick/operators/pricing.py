"""Cross rates: a coin's price in the FX quote currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import to_float32
from candlewick.functions.time import utc_date
from candlewick.operators.band_join import band_join
from candlewick.schemas import PRICED_COLUMNS


def cross_rate(pairs: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Coin/USDT times USDT/quote gives coin/quote; day key from FX time.

    The pair symbols are dropped, as the tick table does not keep them. ``keep`` adds columns.
    """
    return pairs.select(
        *[c for c in PRICED_COLUMNS if c not in ("base_price_tmn", "partition_key")],
        (F.col("cmp_price") * F.col("wallex_price")).alias("base_price_tmn"),
        utc_date("wallex_last_updated").alias("partition_key"),
        *keep,
    )


def price_ticks(coin: DataFrame, fx: DataFrame, tolerance_s: int = 30) -> DataFrame:
    """Pair coin ticks with FX ticks in the band and convert their prices."""
    return cross_rate(band_join(coin, fx, tolerance_s))


def cross_rate_float32(pairs: DataFrame) -> DataFrame:
    """The pairs with prices and caps held as 32-bit floats and a 32-bit product.

    Each input is first rounded to the nearest float; the float product is the
    exact product rounded to the nearest float, which Spark's float multiply gives.
    """
    return pairs.select(
        "cmp_base", "cmp_quote",
        to_float32("cmp_price").alias("cmp_price"),
        to_float32("cmp_market_cap").alias("cmp_market_cap"),
        "cmp_last_updated", "wallex_base", "wallex_quote",
        to_float32("wallex_price").alias("wallex_price"),
        "wallex_last_updated",
        (to_float32("cmp_price") * to_float32("wallex_price")).alias("base_price_tmn"),
        utc_date("wallex_last_updated").alias("partition_key"),
    )
