"""Tables that are brought up to date as messages are delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date
from candlewick.operators.decode import decode_coin_messages, decode_fx_messages
from candlewick.plans.deliveries import candle_changes, take_delivery
from candlewick.schemas import CANDLE_COLUMNS
from candlewick.session import run_folder
from candlewick.sources.tables import read_table


def candle_change_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take the messages of each broker day in turn and refresh only what they change.

    Returns the log of changed candles; the tables are under ``out``.
    """
    out = out or run_folder(spark, "deliveries")
    coin, fx = (read_table(spark, root, name) for name in ("coin_messages", "fx_messages"))
    days = coin.select(utc_date("timestamp").alias("day")).union(fx.select(utc_date("timestamp"))).distinct()
    for (day,) in sorted(days.collect()):
        def of_day(messages: DataFrame) -> DataFrame:
            start, end = (F.lit(d.isoformat()).cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
            return messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))

        take_delivery(decode_coin_messages(of_day(coin)), decode_fx_messages(of_day(fx)), day.isoformat(), out)
    return candle_changes(spark, out).select("delivery", *(c for c in CANDLE_COLUMNS if c != "partition_key"))
