"""Trading indicators of candle series and a market index that follows prices only."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import window_start

INDICATORS = ("base string, quote string, window_start timestamp, close_price double, sma_20 double, ema_12 double, "
              "ema_26 double, macd double, macd_signal double, rsi_14 double")


def _with_indicators(candles: pd.DataFrame) -> pd.DataFrame:
    out = candles.sort_values("window_start", ignore_index=True)
    close = out["close_price"]
    average = lambda values, n: values.ewm(span=n, adjust=False).mean()
    out["sma_20"] = close.rolling(20).mean()
    out["ema_12"], out["ema_26"] = average(close, 12), average(close, 26)
    out["macd"] = out["ema_12"] - out["ema_26"]
    out["macd_signal"] = average(out["macd"], 9)
    change = close.diff()

    def smoothed(moves: pd.Series) -> pd.Series:
        # The mean of the first 14 moves, from which each later one counts for a fourteenth.
        start = moves.rolling(14).mean().where(moves.index == 14)
        return start.fillna(moves.where(moves.index > 14)).ewm(alpha=1 / 14, adjust=False).mean()

    gain, loss = smoothed(change.clip(lower=0)), smoothed(-change.clip(upper=0))
    out["rsi_14"] = (100 * gain / (gain + loss)).where(gain + loss > 0)
    return out


def candle_indicators(candles: DataFrame) -> DataFrame:
    """Moving averages, MACD and RSI at every candle, over the coin's candles in order.

    The smoothed averages depend on all earlier values, so a coin's candles are handled
    together: at most 144 a day, however many ticks they come from.
    """
    return (candles.select("base", "quote", "window_start", "close_price").groupBy("base", "quote")
            .applyInPandas(_with_indicators, INDICATORS))


def market_index(ticks: DataFrame, minutes: int = 10) -> DataFrame:
    """Cap-weighted index per quote currency and window, 100 at the start.

    Each coin stands at its latest tick until a later window has a newer one. The index
    moves by the price changes of the coins that stood in the window before, weighted by
    their caps there, so that a coin's first appearance doesn't move it.
    """
    positive = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf")) & ~F.isnan(c)
    order = F.struct("cmp_last_updated", "cmp_market_cap", "cmp_price")
    latest = (ticks.dropna(how="any").where(positive("cmp_price") & positive("cmp_market_cap"))
              .groupBy("cmp_quote", "cmp_base", window_start("cmp_last_updated", minutes).alias("since"))
              .agg(F.max_by("cmp_market_cap", order).alias("cap"), F.max_by("cmp_price", order).alias("price")))
    coin = Window.partitionBy("cmp_quote", "cmp_base")
    windows = latest.select("cmp_quote", F.col("since").alias("window_start")).distinct()
    ends = windows.groupBy("cmp_quote").agg(F.max("window_start").alias("end"))
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    until = F.coalesce(F.lead("since").over(coin.orderBy("since")) - step, F.col("end"))
    standing = (latest.join(ends, "cmp_quote").withColumn("until", until)
                .select("cmp_quote", "cmp_base", "cap", "price",
                        F.explode(F.sequence("since", "until", step)).alias("window_start"))
                .join(windows, ["cmp_quote", "window_start"], "left_semi"))
    moved = F.col("cap") * F.lead("price").over(coin.orderBy("window_start")) / F.col("price")
    steps = (standing.withColumn("moved", moved).groupBy("cmp_quote", "window_start")
             .agg(F.count("*").alias("n_coins"), F.log(F.sum("moved") / F.sum("cap")).alias("next_move")))
    before = Window.partitionBy("cmp_quote").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    return steps.select("cmp_quote", "window_start",
                        (100 * F.exp(F.coalesce(F.sum("next_move").over(before), F.lit(0.0)))).alias("index_value"), "n_coins")
