"""Market-cap jobs: totals per exact coin instant, per window, and coin shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import indicators
from candlewick.operators import market_cap as M
from candlewick.operators.band_join import band_join
from candlewick.plans import inputs
from candlewick.plans.tables import day_slice, overwrite_table, read_back, replace_days
from candlewick.schemas import MARKET_CAP_COLUMNS
from candlewick.session import run_folder
from candlewick.sources.tables import read_table


def counted_coin_ticks(spark: SparkSession, root: str, coin_range=(None, None), fx_range=(None, None)) -> DataFrame:
    """Valid coin ticks priced by at least one valid FX tick, each tick once (a semi join)."""
    return band_join(inputs.coin_ticks(spark, root, *coin_range, dedupe=False), inputs.fx_ticks(spark, root, *fx_range),
                     how="left_semi")


def market_cap_of(spark: SparkSession, root: str) -> DataFrame:
    """Totals per exact coin instant and quote of the priced coin ticks, each coin instant once."""
    return M.total_market_cap(counted_coin_ticks(spark, root))


def market_cap_refresh(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recompute totals of priced coin ticks and overwrite the day-partitioned table,
    rows ordered by instant within each day."""
    path = table or run_folder(spark, "market_cap")
    found = market_cap_of(spark, root)
    overwrite_table(found, path, ["partition_key"], sort_cols=["cmp_last_updated"])
    return read_back(found, path).select(*MARKET_CAP_COLUMNS)


def market_cap_day_refresh(spark: SparkSession, root: str, first_day: str = "2026-03-03",
                           last_day: str = "2026-03-04", table: str | None = None) -> DataFrame:
    """Refresh totals of a day range only. A total's day is its coin instant's day;
    FX ticks up to 30 seconds outside the range still price those coins."""
    lo = dt.datetime.combine(dt.date.fromisoformat(first_day), dt.time())
    hi = dt.datetime.combine(dt.date.fromisoformat(last_day) + dt.timedelta(days=1), dt.time())
    tol = dt.timedelta(seconds=30)
    counted = counted_coin_ticks(spark, root, coin_range=(str(lo), str(hi)), fx_range=(str(lo - tol), str(hi + tol)))
    path = table or run_folder(spark, "market_cap")
    table = replace_days(M.total_market_cap(counted), path, ["partition_key"], ["cmp_last_updated"], first_day, last_day)
    return day_slice(table, first_day, last_day).select(*MARKET_CAP_COLUMNS)


def market_cap_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first totals by instant and quote, as printed after a refresh."""
    return market_cap_of(spark, root).orderBy("cmp_last_updated", "cmp_quote").limit(n)


def total_market_cap_literal(spark: SparkSession, root: str) -> DataFrame:
    """The unvalidated total: summed over joined rows, repeats and fan-out included."""
    pairs = band_join(read_table(spark, root, "coin_ticks"), read_table(spark, root, "fx_ticks"))
    return M.total_market_cap_literal(pairs)


def total_market_cap_all_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Totals over all valid coin ticks, priced or not."""
    return M.total_market_cap(inputs.coin_ticks(spark, root, dedupe=False), with_count=True)


def market_cap_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Total cap per quote and 10-minute window, each coin once at its latest value there."""
    return M.market_cap_by_window(inputs.coin_ticks(spark, root, dedupe=False))


def coin_dominance(spark: SparkSession, root: str) -> DataFrame:
    """Each coin's share of its window's total cap, and its rank by cap."""
    return M.coin_dominance(inputs.coin_ticks(spark, root, dedupe=False))


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """Cap-weighted index per quote currency; unlike total market cap, it doesn't jump when a coin appears."""
    return indicators.market_index(read_table(spark, root, "coin_ticks"))
