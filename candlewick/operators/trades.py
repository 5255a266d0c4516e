"""Candles of executed trades, with the volume that ticks don't carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import positive
from candlewick.functions.time import utc_date, window_end, window_start


def valid_trades(trades: DataFrame) -> DataFrame:
    """Complete trades with a finite price and volume above 0; re-sent copies count once."""
    return trades.dropna(how="any").where(positive("trade_price") & positive("trade_volume")).dropDuplicates(["trade_id"])


def volume_candles(trades: DataFrame, minutes: int = 10) -> DataFrame:
    """Open to close, mean and volume-weighted price, and volume per coin, quote and window.

    One aggregation with partial sums in every input task, so that a busy coin is never gathered."""
    first = F.struct("trade_time", "trade_id", "trade_price")
    value = F.col("trade_price") * F.col("trade_volume")
    return (trades.groupBy(F.col("trade_base").alias("base"), F.col("trade_quote").alias("quote"),
                           window_start("trade_time", minutes).alias("window_start"))
            .agg(F.min(first)["trade_price"].alias("open_price"), F.max(first)["trade_price"].alias("close_price"),
                 F.max("trade_price").alias("max_price"), F.min("trade_price").alias("min_price"),
                 F.avg("trade_price").alias("avg_price"), (F.sum(value) / F.sum("trade_volume")).alias("vwap"),
                 F.sum("trade_volume").alias("volume"), F.count("*").alias("n_trades"))
            .withColumn("window_end", window_end("window_start", minutes))
            .withColumn("partition_key", utc_date("window_start"))
            .select("base", "quote", "window_start", "window_end", "open_price", "close_price", "max_price", "min_price",
                    "avg_price", "vwap", "volume", "n_trades", "partition_key"))


def daily_liquidity(trades: DataFrame) -> DataFrame:
    """Traded volume, number of trades and exact median trade size per coin, quote and UTC day."""
    return (trades.groupBy(F.col("trade_base").alias("base"), F.col("trade_quote").alias("quote"), utc_date("trade_time").alias("day"))
            .agg(F.sum("trade_volume").alias("volume"), F.count("*").alias("n_trades"), F.median("trade_volume").alias("median_size")))
