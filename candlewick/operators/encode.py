"""Encode typed ticks as keyed JSON messages (the inverse of ``decode``).

Numbers are written as JSON numbers with Spark's shortest round-trip double
text, and times as text with an explicit UTC offset, so decoding a value
gives the typed tick back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.text import fx_time_text, iso_millis_text
from candlewick.schemas import COIN_FIELDS, FX_FIELDS


def coin_message_columns(ticks: DataFrame) -> list:
    """``key`` and ``value`` texts of coin ticks; the key names the coin and its time."""
    t = iso_millis_text("cmp_last_updated")
    value = F.to_json(F.struct("cmp_symbol", "cmp_base", "cmp_quote", "cmp_price", "cmp_market_cap",
                               t.alias("cmp_last_updated")))
    key = F.to_json(F.create_map(F.concat(F.col("cmp_base"), F.lit("_updated")), t))
    return [key.alias("key"), value.alias("value")]


def fx_message_columns(ticks: DataFrame) -> list:
    """``key`` and ``value`` texts of FX ticks; the key names the pair and its time."""
    t = fx_time_text("wallex_last_updated")
    value = F.to_json(F.struct("wallex_symbol", "wallex_base", "wallex_quote", "wallex_price",
                               t.alias("wallex_last_updated")))
    key = F.to_json(F.struct("wallex_symbol", t.alias("wallex_last_updated")))
    return [key.alias("key"), value.alias("value")]


def encode_coin_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.select(*COIN_FIELDS, *coin_message_columns(ticks))


def encode_fx_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.select(*FX_FIELDS, *fx_message_columns(ticks))
