"""Decode message envelopes into typed ticks, and say why a message is rejected.

Each message value is parsed once against the fixed wire schema. Text fields
are kept exactly, prices must be JSON numbers (a quoted number decodes to
null) and times must carry a zone designator. A message whose fields are not
all present is not a tick; ``reason`` tells which case it is:

* ``no_value``  the value is null or empty,
* ``bad_json``  the value is not one complete JSON object,
* ``bad_field`` a required field is missing, null, or of the wrong type or format.

The same parsed frame feeds both the tick output and the quarantine output,
in batch and in streaming.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.text import is_json_object, json_object, text_field
from candlewick.functions.time import parse_instant
from candlewick.schemas import COIN_FIELDS, COIN_WIRE, FX_FIELDS, FX_WIRE

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _parse(messages: DataFrame, wire, fields: list[str], time_field: str) -> DataFrame:
    # The struct is unpacked with a generator so that each value is parsed once:
    # a filter on the decoded fields cannot be pushed below a generator, and
    # Spark would otherwise rewrite field accesses into one parse per field.
    envelope = [c for c in ENVELOPE_COLUMNS if c in messages.columns]
    text = F.col("value").cast("string")
    texts = {f.name for f in wire if isinstance(f.dataType, T.StringType)}
    wide = messages.select(*envelope, F.inline_outer(json_object(text, wire.simpleString())))
    # The pattern of an instant already tells text from other values.
    typed = [(parse_instant(f) if f == time_field else text_field(f, f, text) if f in texts else F.col(f)).alias(f)
             for f in fields]
    out = wide.select(*envelope, F.inline(F.array(F.struct(*typed))))  # typed once, too
    reason = (F.when(_all_present(fields), F.lit(None).cast("string"))
              .when(F.col("value").isNull() | (F.length("value") == 0), F.lit("no_value"))
              .when(~is_json_object(F.col("value").cast("string")), F.lit("bad_json"))
              .otherwise(F.lit("bad_field")))
    return out.withColumn("reason", reason)


def parse_coin_messages(messages: DataFrame) -> DataFrame:
    """Envelope columns, the six typed coin fields and ``reason`` (null for a complete tick)."""
    return _parse(messages, COIN_WIRE, COIN_FIELDS, "cmp_last_updated")


def parse_fx_messages(messages: DataFrame) -> DataFrame:
    """Envelope columns, the five typed FX fields and ``reason`` (null for a complete tick)."""
    return _parse(messages, FX_WIRE, FX_FIELDS, "wallex_last_updated")


def coin_ticks_of(parsed: DataFrame) -> DataFrame:
    """Complete coin ticks with their message position; repeats are all kept."""
    return parsed.where(F.col("reason").isNull()).select("partition", "offset", *COIN_FIELDS)


def fx_ticks_of(parsed: DataFrame) -> DataFrame:
    """Complete FX ticks with their message position; repeats are all kept."""
    return parsed.where(F.col("reason").isNull()).select("partition", "offset", *FX_FIELDS)


def rejects_of(parsed: DataFrame, source: str) -> DataFrame:
    """Quarantine rows: every message that is not a complete tick, with its reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "topic", "partition", "offset", "timestamp", "reason",
                    F.col("value").cast("string").alias("raw_value")))


def decode_coin_messages(messages: DataFrame) -> DataFrame:
    return coin_ticks_of(parse_coin_messages(messages))


def decode_fx_messages(messages: DataFrame) -> DataFrame:
    return fx_ticks_of(parse_fx_messages(messages))
