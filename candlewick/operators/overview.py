"""The market page: where every coin stands at an instant and how it moved in a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def market_overview(priced: DataFrame, trades: DataFrame, as_of: str) -> DataFrame:
    """Price, change, high, low, volume, market cap and rank per coin and quote over the 24 hours before ``as_of``.

    One aggregation finds a coin's last price of the day and the last one before it, so
    no coin's ticks are gathered. The rank's window holds one row per coin.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr("INTERVAL 24 HOURS")
    row = F.struct("wallex_last_updated", "cmp_last_updated", F.col("base_price_tmn").alias("price"),
                   (F.col("cmp_market_cap") * F.col("wallex_price")).alias("cap"))
    today = F.col("wallex_last_updated") >= start
    coins = (priced.where(F.col("wallex_last_updated") < end)
             .groupBy(F.col("cmp_base").alias("base"), F.col("wallex_quote").alias("quote"))
             .agg(F.max(F.when(today, row)).alias("last"), F.max(F.when(~today, row)).alias("before"),
                  F.max(F.when(today, F.col("base_price_tmn"))).alias("high_24h"),
                  F.min(F.when(today, F.col("base_price_tmn"))).alias("low_24h"))
             .where("last IS NOT NULL"))
    volume = (trades.where((F.col("trade_time") >= start) & (F.col("trade_time") < end))
              .groupBy(F.col("trade_base").alias("base")).agg(F.sum("trade_volume").alias("volume_24h")))
    change = F.when(F.col("before.price") != 0, F.col("last.price") / F.col("before.price") - 1)
    rank = F.rank().over(Window.partitionBy("quote").orderBy(F.desc("market_cap")))
    return (coins.join(volume, "base", "left")
            .select("base", "quote", F.col("last.price").alias("price"), change.alias("change_24h"), "high_24h", "low_24h",
                    F.coalesce("volume_24h", F.lit(0.0)).alias("volume_24h"), F.col("last.cap").alias("market_cap"))
            .withColumn("cap_rank", rank.cast("long")))
