"""Open/high/low/close/average candles in one aggregation.

Open and close are the first and last price of a window under a total order
(FX time, then coin time, then any caller tie-break columns, then price).
They are taken as ``min``/``max`` of a struct that leads with the ordering
columns and ends with the price, in the same aggregation as max, min, mean
and count. That replaces ranking windows and self-joins with one
partially-aggregated ``groupBy``: a hot coin is reduced map-side, and there is
a single shuffle on (coin, quote, window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date, window_end, window_start

ORDER = ("wallex_last_updated", "cmp_last_updated")


def candle_aggregates(priced: DataFrame, bucket: Column, bucket_name: str = "window_start",
                      base: str = "cmp_base", quote: str = "wallex_quote", price: str = "base_price_tmn",
                      order: Sequence[str] = ORDER, tie_break: Sequence[str] = ()) -> DataFrame:
    """Per (base, quote, bucket): first and last row (as structs), max, min, mean, count."""
    fields = [*order, *tie_break]
    key = F.struct(*[F.col(c).alias(c) for c in fields], F.col(price).alias("price"))
    return (priced
            .groupBy(F.col(base).alias("base"), F.col(quote).alias("quote"), bucket.alias(bucket_name))
            .agg(F.min(key).alias("first"), F.max(key).alias("last"),
                 F.max(price).alias("max_price"), F.min(price).alias("min_price"),
                 F.avg(price).alias("avg_price"), F.count(F.lit(1)).alias("n_rows")))


def tick_groups(ticks: DataFrame, keys: Sequence[str], price: str, order: str, out: str) -> DataFrame:
    """One row for all ticks with equal ``keys``, which include their time.

    Where many ticks share their second, the pairs of two such groups are far more than their ticks.
    The struct ``out`` holds what :func:`paired_groups` needs of them: their number, the sum and
    extremes of their prices, and the first and last by ``order`` with the extremes of their prices.
    """
    p, least = F.col(price), F.struct(F.col(order).alias("at"), (-F.col(price)).alias("p"))
    greatest = F.struct(F.col(order).alias("at"), F.col(price).alias("p"))
    return ticks.groupBy(*keys).agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("total"), F.min(p).alias("low"), F.max(p).alias("high"),
        F.min(greatest).alias("first_low"), F.min(least).alias("first_high"),
        F.max(least).alias("last_low"), F.max(greatest).alias("last_high")).alias(out))


def paired_groups(pairs: DataFrame, fx: str, coin: str) -> DataFrame:
    """What :func:`grouped_candles` needs of all pairs between the ticks of two groups, without forming them.

    A price is the product of both ticks' prices, so its extremes are products of theirs.
    """
    products = [F.col(f"{fx}.{a}") * F.col(f"{coin}.{b}") for a in ("low", "high") for b in ("low", "high")]

    def ends(side: str, pick) -> Column:
        # The second price of a struct is negated, so that one order finds both extremes.
        prices = lambda group: (F.col(f"{group}.{side}_low.p") * (1 if side == "first" else -1),
                                F.col(f"{group}.{side}_high.p") * (-1 if side == "first" else 1))
        return F.struct(*ORDER, F.col(f"{fx}.{side}_low.at").alias("fx"), F.col(f"{coin}.{side}_low.at").alias("coin"),
                        pick(*(a * b for a in prices(fx) for b in prices(coin))).alias("price"))

    return pairs.withColumns({
        "first": ends("first", F.least), "last": ends("last", F.greatest),
        "low": F.least(*products), "high": F.greatest(*products),
        "total": F.col(f"{fx}.total") * F.col(f"{coin}.total"), "n": F.col(f"{fx}.n") * F.col(f"{coin}.n")})


def grouped_candles(groups: DataFrame, minutes: int = 10) -> DataFrame:
    """The candles of all pairs that :func:`paired_groups` sums up."""
    agg = (groups.groupBy(F.col("cmp_base").alias("base"), F.col("wallex_quote").alias("quote"),
                          window_start("wallex_last_updated", minutes).alias("window_start"))
           .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("max_price"),
                F.min("low").alias("min_price"), (F.sum("total") / F.sum("n")).alias("avg_price")))
    return _labelled(agg, minutes)


def candles(priced: DataFrame, minutes: int = 10, swap_open_close: bool = False,
            tie_break: Sequence[str] = (), time_col: str = "wallex_last_updated",
            base: str = "cmp_base", quote: str = "wallex_quote", price: str = "base_price_tmn") -> DataFrame:
    """Candles over epoch-aligned windows of ``minutes`` on FX time.

    Empty windows give no row. ``swap_open_close`` gives the legacy labelling,
    where the newest price is called open and the oldest close.
    """
    agg = candle_aggregates(priced, window_start(time_col, minutes), base=base, quote=quote,
                            price=price, order=(time_col, "cmp_last_updated"), tie_break=tie_break)
    return _labelled(agg, minutes, swap_open_close)


def _labelled(agg: DataFrame, minutes: int, swap_open_close: bool = False) -> DataFrame:
    open_, close = ("last", "first") if swap_open_close else ("first", "last")
    return agg.select(
        "base", "quote", "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        F.col(f"{open_}.price").alias("open_price"), F.col(f"{close}.price").alias("close_price"),
        "max_price", "min_price", "avg_price", utc_date("window_start").alias("partition_key"),
    )


def candle_stats(priced: DataFrame, minutes: int = 10) -> DataFrame:
    agg = candle_aggregates(priced, window_start("wallex_last_updated", minutes))
    return agg.select("base", "quote", "window_start",
                      (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                      "max_price", "min_price", "avg_price", "n_rows")


def first_last_ticks(priced: DataFrame, minutes: int = 10) -> DataFrame:
    agg = candle_aggregates(priced, window_start("wallex_last_updated", minutes))
    return agg.select(
        "base", "quote", "window_start",
        F.col("first.wallex_last_updated").alias("first_fx_time"),
        F.col("first.cmp_last_updated").alias("first_coin_time"),
        F.col("first.price").alias("first_price"),
        F.col("last.wallex_last_updated").alias("last_fx_time"),
        F.col("last.cmp_last_updated").alias("last_coin_time"),
        F.col("last.price").alias("last_price"),
    )


def daily_candles(priced: DataFrame) -> DataFrame:
    agg = candle_aggregates(priced, utc_date("wallex_last_updated"), bucket_name="day")
    return agg.select("base", "quote", "day", F.col("first.price").alias("open_price"),
                      F.col("last.price").alias("close_price"), "max_price", "min_price", "avg_price", "n_rows")


def multi_interval_candles(priced: DataFrame, intervals: Sequence[int] = (1, 10, 60)) -> DataFrame:
    """Candles at several resolutions in one pass over the priced rows.

    Each row is tagged with one window per resolution (an explode of a small
    fixed array), so the input is scanned once and aggregated in one shuffle.
    """
    us = F.unix_micros("wallex_last_updated")
    tags = F.array(*[F.struct(F.lit(m).alias("interval_minutes"),
                              F.timestamp_micros(F.floor(us / (m * 60_000_000)) * (m * 60_000_000))
                              .alias("window_start")) for m in intervals])
    tagged = priced.withColumn("_w", F.explode(tags))
    key = F.struct("wallex_last_updated", "cmp_last_updated", F.col("base_price_tmn").alias("price"))
    agg = (tagged.groupBy(F.col("_w.interval_minutes").alias("interval_minutes"),
                          F.col("cmp_base").alias("base"), F.col("wallex_quote").alias("quote"),
                          F.col("_w.window_start").alias("window_start"))
           .agg(F.min(key).alias("first"), F.max(key).alias("last"),
                F.max("base_price_tmn").alias("max_price"), F.min("base_price_tmn").alias("min_price"),
                F.avg("base_price_tmn").alias("avg_price")))
    return agg.select("interval_minutes", "base", "quote", "window_start",
                      F.col("first.price").alias("open_price"), F.col("last.price").alias("close_price"),
                      "max_price", "min_price", "avg_price")


def window_assign(priced: DataFrame, minutes: int = 10) -> DataFrame:
    """Tag each priced tick with the epoch-aligned window of its FX time."""
    return priced.select("cmp_base", "cmp_quote", "cmp_price", "cmp_last_updated", "wallex_quote",
                         "wallex_price", "wallex_last_updated", "base_price_tmn",
                         window_start("wallex_last_updated", minutes).alias("window_start"),
                         window_end("wallex_last_updated", minutes).alias("window_end"))
