"""Whether coins lead or follow another one, from ticks that arrive at different times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import neighbours

BUCKET = 600_000_000  # microseconds


def lead_lag(ticks: DataFrame, leader: str = "BTC", reach_s: int = 300, step_s: int = 30) -> DataFrame:
    """Hayashi-Yoshida correlation of each coin with ``leader``, its ticks moved back by each lag.

    The estimator multiplies the returns of all pairs of overlapping intervals between ticks.
    The leader's intervals follow each other without gaps, so those that overlap a coin's
    interval have one return together: from the leader's last price at or before its start to
    the first at or after its end. Each end of an interval therefore needs one lookup for a lag,
    and no pairs are formed. Ticks are looked up in stretches of ten minutes, beside the leader's
    ticks within ``reach_s`` of them, so that a coin's tick is moved once and not once for each lag.
    ``ticks`` has one finite price above 0 for each coin, quote and time.
    """
    keys, time = ["cmp_base", "cmp_quote"], "cmp_last_updated"
    rows = ticks.select(*keys, time, F.log("cmp_price").alias("p"), F.unix_micros(time).alias("t"))
    moves = neighbours(rows, keys, time, ["p", "t"])
    lead = moves.where((F.col("cmp_base") == leader) & F.col("prev_p").isNotNull())
    ends = lead.groupBy("cmp_quote").agg(
        F.sum((F.col("p") - F.col("prev_p")) ** 2).alias("lead_squares"),
        F.min(F.struct("prev_t", "prev_p")).alias("first"), F.max(F.struct("t", "p")).alias("last"))
    near = F.lit(reach_s * 1_000_000)
    spans = lead.select(F.col("cmp_quote").alias("quote"), F.explode(F.sequence(F.floor((F.col("prev_t") - near) / BUCKET), F.floor((F.col("t") + near) / BUCKET))).alias("stretch"),
                        F.col("prev_t").alias("from_t"), F.col("t").alias("to_t"), F.col("prev_p").alias("from_p"), F.col("p").alias("to_p"))
    # A tick ends one interval and starts the next; ``ends`` has one row for each quote.
    coins = (moves.where(F.col("cmp_base") != leader).where("prev_p IS NOT NULL OR next_p IS NOT NULL")
             .select(*keys, F.floor(F.col("t") / BUCKET).alias("bucket"), "t", (F.col("p") - F.col("prev_p")).alias("ended"),
                     (F.col("next_p") - F.col("p")).alias("started"))
             .join(F.broadcast(ends.select("cmp_quote", F.col("first.prev_t").alias("first_t"), F.col("first.prev_p").alias("first_p"),
                                           F.col("last.p").alias("last_p"))), "cmp_quote"))
    lags = np.arange(-reach_s, reach_s + 1, step_s)

    def products(coin: pd.DataFrame, lead: pd.DataFrame) -> pd.DataFrame:
        """For each coin and lag, this stretch's part of the sum of products and of the coin's squared returns."""
        lead = lead.sort_values("to_t")
        code, names = pd.factorize(coin["cmp_base"])
        ended, started = coin["ended"].fillna(0).to_numpy(), coin["started"].fillna(0).to_numpy()
        first, last = coin["first_p"].to_numpy(), coin["last_p"].to_numpy()
        times = np.append(lead["from_t"].to_numpy()[:1], lead["to_t"].to_numpy())
        prices = np.append(lead["from_p"].to_numpy()[:1], lead["to_p"].to_numpy())
        squares, found = np.bincount(code, ended ** 2, len(names)), []
        for lag in lags:
            at = coin["t"].to_numpy() - lag * 1_000_000
            if len(times):
                after = prices[np.minimum(np.searchsorted(times, at), len(times) - 1)]
                before = prices[np.maximum(np.searchsorted(times, at, "right") - 1, 0)]
            else:  # the leader has no ticks around here: all of them come later, or earlier
                after = before = np.where(at < coin["first_t"].to_numpy(), first, last)
            found.append(np.bincount(code, ended * (after - first) - started * (before - first), len(names)))
        return pd.DataFrame({"cmp_base": np.tile(names, len(lags)), "cmp_quote": coin["cmp_quote"].iloc[0] if len(coin) else None,
                             "lag_seconds": np.repeat(lags, len(names)).astype(np.int32),
                             "together": np.concatenate(found), "squares": np.tile(squares, len(lags))})

    sums = (coins.groupBy("cmp_quote", "bucket").cogroup(spans.groupBy("quote", "stretch"))
            .applyInPandas(products, "cmp_base string, cmp_quote string, lag_seconds int, together double, squares double")
            .groupBy(*keys, "lag_seconds").agg(F.sum("together").alias("together"), F.sum("squares").alias("squares"))
            .join(F.broadcast(ends.select("cmp_quote", "lead_squares")), "cmp_quote"))
    scale = F.sqrt(F.col("squares") * F.col("lead_squares"))
    return sums.select(*keys, "lag_seconds", F.when(scale > 0, F.col("together") / scale).alias("corr"))
