"""Simple statistical models over candles and ticks, fitted and applied in Spark.

* ``candle_close_forecast``: the next 10-minute close of each coin from its
  recent candles. Moves partly go on and partly turn back; how far is learnt
  from the earlier part of the candles.
* ``tick_anomaly_model``: each coin's normal tick-to-tick log-return spread
  (median and median absolute deviation, from approximate percentiles over a
  training period) is learned, and later ticks are scored against it; stale
  cached prices (runs of identical prices) and bad prints (a large move
  that reverts at the next tick) are labelled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs.candles import candles_of, series
from candlewick.jobs.quality import coin_price_series
from candlewick.operators.series import neighbours
from candlewick.plans.tables import read_back
from candlewick.session import run_folder

MAD_TO_SIGMA = 1.4826


# Rules tried for a close far from the recent mean: how far it must lie, in logs, and the share of the way that
# it moves back. The first one repeats the last close.
PULLS = [(0.0, 0.0), *((far, share) for far in (0.0, 0.005, 0.01, 0.02, 0.05) for share in (0.1, 0.25, 0.5, 0.75, 1.0, 1.2))]
USUAL = 0.05  # log moves beyond this are mostly bad prints; the trend isn't learnt from them


def pull_back(far: float, share: float) -> Column:
    return F.when(F.abs("away") >= far, -share * F.col("away")).otherwise(F.lit(0.0))


def recent_moves() -> list[Column]:
    """Log moves up to and within a candle, which say where the price is heading."""
    close, mean = F.log("close_price"), F.log("avg_price")
    before = F.lag(close).over(series())
    moves = [close - before, before - F.lag(close, 2).over(series()), close - mean, close - F.log("open_price"),
             mean - F.lag(mean).over(series())]
    return [F.greatest(F.least(F.coalesce(m, F.lit(0.0)), F.lit(USUAL)), F.lit(-USUAL)) for m in moves]


def fit_trend(rows: DataFrame, inputs: list[str], target: str) -> Column:
    """Least-squares forecast of ``target`` from ``inputs``, fitted on sums over all rows."""
    known = rows.where(F.abs(target) < USUAL)
    sums = known.agg(*(F.sum(F.col(a) * F.col(b)) for a in inputs for b in [*inputs, target])).first()
    table = np.array([x or 0.0 for x in sums]).reshape(len(inputs), len(inputs) + 1)
    factors = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0]
    return sum((float(f) * F.col(c) for f, c in zip(factors, inputs, strict=True)), F.lit(0.0))


def time_split(df: DataFrame, time_col: str, share: float = 0.7):
    """The time before which ``share`` of the table's time range lies; null for an empty table."""
    at = F.unix_micros(F.min(time_col)) + (F.unix_micros(F.max(time_col)) - F.unix_micros(F.min(time_col))) * share
    return df.agg(F.timestamp_micros(at.cast("long"))).first()[0]


def forecast_next_close(candles: DataFrame, history: int = 6) -> DataFrame:
    """Per candle: the forecast of the next window's close and, when it exists,
    the actual next close and both the model's and the naive error.

    A linear trend of the recent moves and several rules for a pull back to the mean are
    tried. The one with the least relative error over the first 70 % of the time range is
    taken; later candles are forecast without having been learnt from.
    """
    step = F.expr("INTERVAL 10 MINUTES")
    recent = series().rowsBetween(-(history - 1), 0)
    inputs = {f"move_{i}": m for i, m in enumerate(recent_moves())}
    follows = F.lead("window_start").over(series()) == F.col("window_start") + step
    r = candles.select(
        "base", "quote", "window_start", "close_price", *(m.alias(name) for name, m in inputs.items()),
        (F.log("close_price") - F.avg(F.log("close_price")).over(recent)).alias("away"),
        F.log(F.col("close_price") / F.lag("close_price").over(series())).alias("log_return"),
        F.when(follows, F.lead("close_price").over(series())).alias("actual_close"))
    r = r.withColumn("next_move", F.log(F.col("actual_close") / F.col("close_price")))
    early = r.where(F.col("window_start") + step < F.lit(time_split(candles, "window_start")))
    rules = [*(pull_back(*rule) for rule in PULLS), fit_trend(early, list(inputs), "next_move")]
    errors = early.agg(*(F.avg(F.abs(F.exp(rule - F.col("next_move")) - 1)) for rule in rules)).first()
    best = min((e, i) for i, e in enumerate(errors))[1] if errors[0] is not None else 0
    out = r.select(
        "base", "quote", "window_start", (F.col("window_start") + step).alias("target_window_start"),
        "close_price", F.count("log_return").over(recent).alias("n_returns"),
        (F.col("close_price") * F.exp(rules[best])).alias("forecast_close"), "actual_close")
    return out.withColumn("abs_error", F.abs(F.col("forecast_close") - F.col("actual_close"))).withColumn(
        "naive_abs_error", F.abs(F.col("close_price") - F.col("actual_close")))


def candle_close_forecast(spark: SparkSession, root: str, history: int = 6) -> DataFrame:
    """Each coin's next 10-minute close forecast from its last ``history`` candles, with the error where known."""
    path = run_folder(spark, "forecast_candles")
    found = candles_of(spark, root)
    found.write.parquet(path)
    return forecast_next_close(read_back(found, path), history)


def tick_log_returns(prices: DataFrame) -> DataFrame:
    """Previous and next price of each tick, and the log return into it."""
    s = neighbours(prices, ["cmp_base", "cmp_quote"], "cmp_last_updated", ["cmp_price"])
    ok = (F.col("prev_cmp_price") > 0) & (F.col("cmp_price") > 0)
    return s.withColumn("log_return", F.when(ok, F.log(F.col("cmp_price") / F.col("prev_cmp_price"))))


def fit_return_model(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per coin and quote: median and MAD of log returns (approximate percentiles, mergeable)."""
    med = (returns.where(F.col("log_return").isNotNull()).groupBy("cmp_base", "cmp_quote")
           .agg(F.percentile_approx("log_return", 0.5, accuracy).alias("median"), F.count(F.lit(1)).alias("n_train")))
    dev = (returns.join(med, ["cmp_base", "cmp_quote"]).where(F.col("log_return").isNotNull())
           .groupBy("cmp_base", "cmp_quote")
           .agg(F.percentile_approx(F.abs(F.col("log_return") - F.col("median")), 0.5, accuracy).alias("mad")))
    return med.join(dev, ["cmp_base", "cmp_quote"])


def score_ticks(returns: DataFrame, model: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Robust z-score of each tick's log return and an anomaly label (null when normal)."""
    scale = F.greatest(F.col("mad") * MAD_TO_SIGMA, F.lit(1e-12))
    z = F.abs(F.col("log_return") - F.col("median")) / scale
    back = F.when((F.col("next_cmp_price") > 0) & (F.col("cmp_price") > 0),
                  F.log(F.col("next_cmp_price") / F.col("cmp_price")))
    reverts = (F.signum(back) == -F.signum(F.col("log_return"))) & (F.abs(back) > 0.5 * F.abs(F.col("log_return")))
    same = F.col("prev_cmp_price") == F.col("cmp_price")
    scored = returns.join(model, ["cmp_base", "cmp_quote"], "left")
    label = (F.when(same & (F.col("next_cmp_price") == F.col("cmp_price")), "stale")
             .when(z.isNull(), None)
             .when((z > threshold) & reverts, "bad_print")
             .when(z > threshold, "jump"))
    return scored.select("cmp_base", "cmp_quote", "cmp_last_updated", "cmp_price", "log_return",
                         z.alias("score"), label.alias("anomaly"))


def tick_anomaly_model(spark: SparkSession, root: str, split: str | None = None,
                       threshold: float = 8.0) -> DataFrame:
    """Fit on ticks before ``split``, score the ticks from ``split`` on; flagged ticks only.
    Without ``split``, the first 70 % of the time range are learnt from."""
    prices = coin_price_series(spark, root)
    returns = tick_log_returns(prices)
    at = F.lit(split or time_split(prices, "cmp_last_updated")).cast("timestamp")
    model = fit_return_model(returns.where(F.col("cmp_last_updated") < at))
    scored = score_ticks(returns.where(F.col("cmp_last_updated") >= at), model, threshold)
    return scored.where(F.col("anomaly").isNotNull())
