"""As-of join: the latest FX tick at or before each coin tick, within a lookback.

Every FX tick gets the span in which it is the latest one: from its own time to
the next tick of its pair, or to the end of the lookback. A coin tick lies in at
most one such span per FX quote, so the join makes no more rows than it returns,
whatever the FX density. Both sides join on the currency and a one-minute bucket,
into which the spans are exploded; this also spreads the one busy currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import previous_value
from candlewick.schemas import COIN_FIELDS

BUCKET = 60_000_000  # microseconds


def valid_spans(fx: DataFrame, lookback_minutes: int) -> DataFrame:
    """FX ticks with the last microsecond at which each is the one to use; of equal times the highest price."""
    pair = ["wallex_base", "wallex_quote"]
    one = fx.groupBy(*pair, "wallex_last_updated").agg(F.max("wallex_price").alias("wallex_price"))
    spans = previous_value(one, pair, "wallex_last_updated", ["wallex_last_updated"], segment_minutes=1440, direction="next")
    oldest = F.unix_micros("wallex_last_updated") + lookback_minutes * 60_000_000
    return spans.withColumn("_until", F.least(oldest, F.unix_micros("next_wallex_last_updated") - 1))


def asof_join(coin: DataFrame, fx: DataFrame, lookback_minutes: int = 10) -> DataFrame:
    """Each distinct coin tick with the FX rate that held at its time, per FX quote."""
    at, since = F.unix_micros("cmp_last_updated"), F.unix_micros("wallex_last_updated")
    ticks = coin.select(*COIN_FIELDS).withColumn("_bucket", F.floor(at / BUCKET))
    spans = valid_spans(fx, lookback_minutes).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(since / BUCKET), F.floor(F.col("_until") / BUCKET))))
    held = ((ticks["cmp_quote"] == spans["wallex_base"]) & (ticks["_bucket"] == spans["_bucket"])
            & at.between(since, F.col("_until")))
    return ticks.join(spans, held).select(
        "cmp_base", "cmp_quote", "cmp_price", "cmp_market_cap", "cmp_last_updated", "wallex_quote",
        "wallex_price", "wallex_last_updated", (F.col("cmp_price") * F.col("wallex_price")).alias("base_price"),
        ((at - since) / 1e6).alias("lag_seconds"))
