"""Tick-table jobs: pairing coin ticks with FX ticks and auditing the pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.numeric import positive
from candlewick.operators import overview
from candlewick.operators.asof import asof_join
from candlewick.operators.band_join import band_join
from candlewick.operators.pricing import cross_rate, cross_rate_float32 as float32_rate
from candlewick.operators.lead_lag import lead_lag
from candlewick.operators.snapshots import direct_prices
from candlewick.operators.trades import valid_trades
from candlewick.plans import inputs
from candlewick.plans.tables import day_slice, overwrite_table, read_back
from candlewick.schemas import COIN_FIELDS, PRICED_COLUMNS
from candlewick.session import run_folder
from candlewick.sources.tables import read_table


def priced_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The tick table's rows in batch: every valid coin tick priced by every FX tick in its band."""
    return inputs.priced_ticks(spark, root)


def interval_join_literal(spark: SparkSession, root: str) -> DataFrame:
    """The unvalidated join: no validation or de-duplication, so repeats multiply
    and null prices pair (giving a null product)."""
    coin = read_table(spark, root, "coin_ticks")
    fx = read_table(spark, root, "fx_ticks")
    return cross_rate(band_join(coin, fx))


def cross_rate_float32(spark: SparkSession, root: str) -> DataFrame:
    """The unvalidated pairs with 32-bit float price arithmetic, for comparison with legacy tables."""
    coin = read_table(spark, root, "coin_ticks")
    fx = read_table(spark, root, "fx_ticks")
    return float32_rate(band_join(coin, fx))


def unmatched_coin_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Valid coin ticks that no valid FX tick prices: the rows the tick table loses."""
    return band_join(inputs.coin_ticks(spark, root), inputs.fx_ticks(spark, root), how="left_anti").select(*COIN_FIELDS)


def join_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and coin: valid ticks, ticks priced at least once, and pairs.

    A left band join keeps unpriced ticks; the pairs of one tick are counted
    map-side (they come out of the same task), so the fan-out never reaches
    the shuffle.
    """
    coin = inputs.coin_ticks(spark, root)
    fx = inputs.fx_ticks(spark, root)
    per_tick = (band_join(coin, fx, how="left")
                .groupBy(*COIN_FIELDS).agg(F.count("wallex_last_updated").alias("_pairs")))
    return (per_tick.groupBy(F.to_date("cmp_last_updated").alias("day"), "cmp_base", "cmp_quote")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count(F.when(F.col("_pairs") > 0, True)).alias("matched"),
                 F.sum("_pairs").cast("long").alias("pairs")))


def asof_fx_rate(spark: SparkSession, root: str, lookback_minutes: int = 10) -> DataFrame:
    """Each valid coin tick priced with the latest FX tick at or before it, per FX quote."""
    return asof_join(inputs.coin_ticks(spark, root), inputs.fx_ticks(spark, root), lookback_minutes)


def exchange_premium_hourly(spark: SparkSession, root: str) -> DataFrame:
    """How far the exchange's own TMN price of each coin stands from the cross rate, per hour; 1 is no premium."""
    ticks = inputs.coin_ticks(spark, root).where("cmp_quote = 'USDT' AND cmp_price > 0 AND cmp_price < double('inf')")
    pairs = band_join(ticks, direct_prices(read_table(spark, root, "fx_snapshots")), coin_key="cmp_base", fx_key="asset", fx_time="at")
    ratio = F.col("direct_price") / (F.col("cmp_price") * F.col("via_price"))
    return pairs.groupBy("cmp_base", F.date_trunc("hour", "at").alias("hour")).agg(
        F.count("*").alias("n_pairs"), F.avg(ratio).alias("avg_ratio"), F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"))


def tick_table_slice(spark: SparkSession, root: str, first_day: str = "2026-03-02", last_day: str = "2026-03-03",
                     coins: Sequence[str] = ("BTC", "ETH"), table: str | None = None) -> DataFrame:
    """Write the priced ticks partitioned by (day, coin), then read back one slice.

    Only the folders of the requested days and coins are scanned.
    """
    path = table or run_folder(spark, "ticks")
    priced = inputs.priced_ticks(spark, root)
    overwrite_table(priced, path, ["partition_key", "cmp_base"])
    return day_slice(read_back(priced, path), first_day, last_day, coins).select(*PRICED_COLUMNS)


def market_overview(spark: SparkSession, root: str, as_of: str = "2026-03-08 00:00:00") -> DataFrame:
    """The market page as of an instant."""
    return overview.market_overview(inputs.priced_ticks(spark, root), valid_trades(read_table(spark, root, "coin_trades")), as_of)


def coin_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each coin with BTC when its ticks are moved by up to five minutes."""
    ticks = inputs.coin_ticks(spark, root, dedupe=False).where(positive("cmp_price"))
    return lead_lag(ticks.groupBy("cmp_base", "cmp_quote", "cmp_last_updated").agg(F.max("cmp_price").alias("cmp_price")))
