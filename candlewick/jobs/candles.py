"""Candle jobs over the priced ticks of the tick archives.

Priced rows are the pairs of valid coin and FX ticks (no null column, exact
repeats once) within the +-30 second band; the price is coin price times FX
price, quoted in the FX quote currency (TMN or EUR).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import indicators
from candlewick.operators.trades import daily_liquidity, valid_trades, volume_candles
from candlewick.plans.inputs import priced_ticks
from candlewick.plans.tables import day_slice, overwrite_table, read_back, replace_days
from candlewick.schemas import CANDLE_COLUMNS
from candlewick.session import run_folder
from candlewick.sources.tables import read_table


def candles_of(spark: SparkSession, root: str, **kw) -> DataFrame:
    """10-minute candles of all priced ticks, open first and close last."""
    return C.candles(priced_ticks(spark, root), **kw)


def candle_refresh(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recompute all candles and overwrite the day-partitioned candle table."""
    path = table or run_folder(spark, "candles")
    found = candles_of(spark, root)
    overwrite_table(found, path, ["partition_key"], sort_cols=["base", "quote", "window_start"])
    return read_back(found, path).select(*CANDLE_COLUMNS)


def candle_day_refresh(spark: SparkSession, root: str, first_day: str = "2026-03-03",
                       last_day: str = "2026-03-04", table: str | None = None) -> DataFrame:
    """Refresh candles of a day range only, replacing just those day partitions.

    A candle's day is the day of its window, which is the day of its FX ticks,
    so FX ticks are read for the range only; coin ticks from up to 30 seconds
    either side still pair with them. Both ranges are scan filters.
    """
    lo = dt.date.fromisoformat(first_day)
    hi = dt.date.fromisoformat(last_day) + dt.timedelta(days=1)
    tol = dt.timedelta(seconds=30)
    start, end = dt.datetime.combine(lo, dt.time()), dt.datetime.combine(hi, dt.time())
    priced = priced_ticks(spark, root, coin_range=(str(start - tol), str(end + tol)),
                          fx_range=(str(start), str(end)))
    path = table or run_folder(spark, "candles")
    table = replace_days(C.candles(priced), path, ["partition_key"], ["base", "quote", "window_start"], first_day, last_day)
    return day_slice(table, first_day, last_day).select(*CANDLE_COLUMNS)


def candles_swapped(spark: SparkSession, root: str) -> DataFrame:
    """Candles in the legacy labelling: the newest price as open, the oldest as close."""
    return candles_of(spark, root, swap_open_close=True)


def candle_stats(spark: SparkSession, root: str) -> DataFrame:
    """High, low, mean and count of the priced ticks per coin, quote and 10-minute window."""
    return C.candle_stats(priced_ticks(spark, root))


def first_last_tick(spark: SparkSession, root: str) -> DataFrame:
    """The first and last priced tick of every candle (FX time, coin time, price), to audit open and close."""
    return C.first_last_ticks(priced_ticks(spark, root))


def candles_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first candles by window, coin and quote, as printed after a refresh."""
    return candles_of(spark, root).orderBy("window_start", "base", "quote").limit(n)


def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, close, high, low, mean and count per coin and quote, days by FX time."""
    return C.daily_candles(priced_ticks(spark, root))


def multi_interval_candles(spark: SparkSession, root: str) -> DataFrame:
    """Candles at 1-, 10- and 60-minute resolution in one table."""
    return C.multi_interval_candles(priced_ticks(spark, root))


def window_assign(spark: SparkSession, root: str) -> DataFrame:
    """Every priced tick tagged with the epoch-aligned 10-minute window of its FX time."""
    return C.window_assign(priced_ticks(spark, root))


def series() -> WindowSpec:
    """The candles of one coin in order: at most 144 a day, however many ticks they come from."""
    return Window.partitionBy("base", "quote").orderBy("window_start")


def candle_returns_of(candles: DataFrame) -> DataFrame:
    """Intra-window return and log return from the previous candle's close."""
    prev = F.lag("close_price").over(series())
    return candles.select(
        "base", "quote", "window_start", "open_price", "close_price",
        (F.col("close_price") / F.col("open_price") - 1).alias("window_return"),
        prev.alias("prev_close"),
        F.when((prev > 0) & (F.col("close_price") > 0), F.log(F.col("close_price") / prev)).alias("log_return"),
    )


def candle_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each candle's intra-window return and log return from the previous candle's close."""
    return candle_returns_of(candles_of(spark, root))


def realized_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    """Square root of the sum of squared log returns between a day's consecutive candles.

    Returns never cross midnight, so the window is per (coin, quote, day); a
    day holds at most 144 ten-minute candles.
    """
    c = candles_of(spark, root)
    w = Window.partitionBy("base", "quote", "partition_key").orderBy("window_start")
    prev = F.lag("close_price").over(w)
    r = c.select("base", "quote", F.col("partition_key").alias("day"),
                 F.when((prev > 0) & (F.col("close_price") > 0), F.log(F.col("close_price") / prev)).alias("r"))
    return (r.groupBy("base", "quote", "day")
            .agg(F.count("r").alias("n_returns"), F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_vol"))
            .select("base", "quote", "day", "n_returns",
                    F.when(F.col("n_returns") > 0, F.col("realized_vol")).alias("realized_vol")))


def candle_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, MACD and RSI of every candle."""
    return indicators.candle_indicators(candles_of(spark, root))


def candle_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free 10-minute series per coin and quote.

    Each candle is expanded into itself plus the empty windows up to the next
    candle, carrying its close.
    """
    nxt = candles_of(spark, root).withColumn("next_window_start", F.lead("window_start").over(series()))
    step = F.expr("INTERVAL 10 MINUTES")
    upto = F.coalesce(F.col("next_window_start") - step, F.col("window_start"))
    filled = nxt.select("base", "quote", "open_price", "close_price", "max_price", "min_price", "avg_price",
                        "window_start",
                        F.explode(F.sequence(F.col("window_start"), upto, step)).alias("w"))
    is_fill = F.col("w") != F.col("window_start")
    cp = F.col("close_price")
    return filled.select(
        "base", "quote", F.col("w").alias("window_start"),
        F.when(is_fill, cp).otherwise(F.col("open_price")).alias("open_price"),
        cp.alias("close_price"),
        F.when(is_fill, cp).otherwise(F.col("max_price")).alias("max_price"),
        F.when(is_fill, cp).otherwise(F.col("min_price")).alias("min_price"),
        F.when(is_fill, cp).otherwise(F.col("avg_price")).alias("avg_price"),
        is_fill.alias("filled"),
    )


def btc_beta_daily(spark: SparkSession, root: str, anchor: str = "BTC") -> DataFrame:
    """Daily correlation and beta of each coin's candle log returns to BTC's.

    BTC's returns are joined to every coin's on (quote, window); the anchor's
    series has one row per window, so the join does not fan out.
    """
    r = candle_returns(spark, root).select("base", "quote", "window_start", "log_return")
    anchor_r = (r.where((F.col("base") == anchor) & F.col("log_return").isNotNull())
                .select("quote", "window_start", F.col("log_return").alias("y")))
    coins = r.where(F.col("base") != anchor)
    days = coins.select("base", "quote", F.to_date("window_start").alias("day")).distinct()
    paired = (coins.where(F.col("log_return").isNotNull())
              .join(anchor_r, ["quote", "window_start"])
              .select("base", "quote", F.to_date("window_start").alias("day"), F.col("log_return").alias("x"), "y"))
    stats = paired.groupBy("base", "quote", "day").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.covar_pop("x", "y").alias("cov"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    ok = (F.col("n_windows") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    out = days.join(stats, ["base", "quote", "day"], "left")
    return out.select(
        "base", "quote", "day", F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
        F.when(ok, F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))).alias("corr"),
        F.when(ok, F.col("cov") / F.col("vy")).alias("beta"),
    )


def candle_volume(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Candles of the executed trades with volume, written as a day-partitioned table."""
    path = table or run_folder(spark, "volume_candles")
    found = volume_candles(valid_trades(read_table(spark, root, "coin_trades")))
    overwrite_table(found, path, ["partition_key"], sort_cols=["base", "quote", "window_start"])
    return read_back(found, path)


def coin_liquidity_daily(spark: SparkSession, root: str) -> DataFrame:
    """How much each coin is traded per day and quote currency, to tell which candles rest on thin trading."""
    return daily_liquidity(valid_trades(read_table(spark, root, "coin_trades")))
