"""Total market cap per exact coin instant, per window, and coin shares.

Totals count each (coin, quote, instant) once: a coin tick repeated in the
feed, or priced by several FX ticks, must not add its cap twice. The per-coin
reduction is a ``max`` aggregation, which combines map-side, followed by a sum
per (instant, quote) on the already reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date, window_start


def coin_instants(ticks: DataFrame) -> DataFrame:
    """One row per (cmp_base, cmp_quote, cmp_last_updated) with its largest cap."""
    return (ticks.groupBy("cmp_base", "cmp_quote", "cmp_last_updated")
            .agg(F.max("cmp_market_cap").alias("cmp_market_cap")))


def total_market_cap(ticks: DataFrame, with_count: bool = False) -> DataFrame:
    """Sum of coin caps per exact instant and quote currency, with a UTC day key."""
    aggs = [F.sum("cmp_market_cap").alias("total_market_cap")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_coins"))
    out = coin_instants(ticks).groupBy("cmp_last_updated", "cmp_quote").agg(*aggs)
    cols = ["cmp_last_updated", "cmp_quote", "total_market_cap"] + (["n_coins"] if with_count else [])
    return out.select(*cols, utc_date("cmp_last_updated").alias("partition_key"))


def total_market_cap_literal(pairs: DataFrame) -> DataFrame:
    """The unvalidated sum: every joined row adds its cap, per instant only."""
    return (pairs.where(F.col("cmp_last_updated").isNotNull())
            .groupBy("cmp_last_updated").agg(F.sum("cmp_market_cap").alias("total_market_cap"))
            .select("cmp_last_updated", "total_market_cap", utc_date("cmp_last_updated").alias("partition_key")))


def latest_cap_per_window(ticks: DataFrame, minutes: int = 10) -> DataFrame:
    """Each coin's latest cap per (quote, window): greatest time, then greatest cap."""
    return (ticks.groupBy("cmp_quote", window_start("cmp_last_updated", minutes).alias("window_start"), "cmp_base")
            .agg(F.max(F.struct("cmp_last_updated", "cmp_market_cap")).alias("_latest"))
            .select("cmp_quote", "window_start", "cmp_base", F.col("_latest.cmp_market_cap").alias("market_cap")))


def market_cap_by_window(ticks: DataFrame, minutes: int = 10) -> DataFrame:
    return (latest_cap_per_window(ticks, minutes).groupBy("cmp_quote", "window_start")
            .agg(F.sum("market_cap").alias("total_market_cap"), F.count(F.lit(1)).alias("n_coins")))


def coin_dominance(ticks: DataFrame, minutes: int = 10) -> DataFrame:
    """Each coin's share of its window's total and its rank by cap.

    The window over (quote, window) holds one row per coin present, so its
    size is bounded by the number of coins, not by the number of ticks.
    """
    per_coin = latest_cap_per_window(ticks, minutes)
    w = Window.partitionBy("cmp_quote", "window_start")
    total = F.sum("market_cap").over(w)
    rank = F.row_number().over(w.orderBy(F.col("market_cap").desc(), F.col("cmp_base").asc()))
    return per_coin.select("cmp_quote", "window_start", "cmp_base", "market_cap",
                           F.when(total != 0, F.col("market_cap") / total).alias("share"),
                           rank.cast("int").alias("rank"))
