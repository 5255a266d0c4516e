"""Hand-built ticks around the band edges, fan-out, repeats, midnight and ties.

All rows are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import market_cap as M
from candlewick.operators.band_join import band_join
from candlewick.operators.compaction import complete_rows
from candlewick.operators.pricing import price_ticks

T = dt.datetime

FX = [("USDTTMN", "USDT", "TMN", 50000.0, T(2024, 1, 1, 23, 51, 0)),
      ("USDTTMN", "USDT", "TMN", 50100.0, T(2024, 1, 1, 23, 55, 0)),
      ("USDTTMN", "USDT", "TMN", 50200.0, T(2024, 1, 1, 23, 59, 50)),
      ("USDTTMN", "USDT", "TMN", 50300.0, T(2024, 1, 2, 0, 0, 30))]
COIN = [("BTCUSDT", "BTC", "USDT", 100.0, 1000.0, T(2024, 1, 1, 23, 50, 30)),   # lower edge: in
        ("BTCUSDT", "BTC", "USDT", 101.0, 1010.0, T(2024, 1, 1, 23, 51, 30)),   # upper edge: out
        ("BTCUSDT", "BTC", "USDT", 110.0, 1100.0, T(2024, 1, 1, 23, 55, 0)),
        ("BTCUSDT", "BTC", "USDT", 110.0, 1100.0, T(2024, 1, 1, 23, 55, 0)),    # exact repeat
        ("ETHUSDT", "ETH", "USDT", 10.0, 200.0, T(2024, 1, 1, 23, 55, 0)),
        ("BTCUSDT", "BTC", "USDT", 105.0, 1050.0, T(2024, 1, 2, 0, 0, 10)),     # two FX ticks, midnight
        ("SOLEUR", "SOL", "EUR", 5.0, 50.0, T(2024, 1, 1, 23, 55, 0))]          # no FX pair
COIN_DDL = ("cmp_symbol string, cmp_base string, cmp_quote string, cmp_price double, cmp_market_cap double, "
            "cmp_last_updated timestamp")
FX_DDL = "wallex_symbol string, wallex_base string, wallex_quote string, wallex_price double, wallex_last_updated timestamp"


@pytest.fixture()
def feeds(spark):
    return spark.createDataFrame(COIN, COIN_DDL), spark.createDataFrame(FX, FX_DDL)


def test_band_pairs_and_prices(feeds):
    coin, fx = feeds
    rows = price_ticks(complete_rows(coin), complete_rows(fx)).select(
        "cmp_base", "cmp_last_updated", "wallex_last_updated", "base_price_tmn", "partition_key").collect()
    got = sorted((r.cmp_base, r.cmp_last_updated, r.base_price_tmn, str(r.partition_key)) for r in rows)
    assert got == sorted([
        ("BTC", T(2024, 1, 1, 23, 50, 30), 5000000.0, "2024-01-01"),
        ("BTC", T(2024, 1, 1, 23, 55, 0), 5511000.0, "2024-01-01"),
        ("ETH", T(2024, 1, 1, 23, 55, 0), 501000.0, "2024-01-01"),
        ("BTC", T(2024, 1, 2, 0, 0, 10), 5271000.0, "2024-01-01"),
        ("BTC", T(2024, 1, 2, 0, 0, 10), 5281500.0, "2024-01-02"),
    ])
    literal = price_ticks(coin, fx).count()
    assert literal == 6


def test_candles_open_first_close_last(feeds):
    coin, fx = feeds
    rows = {(r.base, r.window_start): r for r in C.candles(price_ticks(complete_rows(coin), complete_rows(fx))).collect()}
    btc = rows[("BTC", T(2024, 1, 1, 23, 50))]
    assert (btc.open_price, btc.close_price, btc.max_price, btc.min_price) == (5000000.0, 5271000.0, 5511000.0, 5000000.0)
    assert btc.avg_price == pytest.approx(5260666.6667, rel=1e-9)
    late = rows[("BTC", T(2024, 1, 2, 0, 0))]
    assert late.open_price == late.close_price == 5281500.0
    assert len(rows) == 3


def test_literal_candles_swap_and_count_repeats(feeds):
    coin, fx = feeds
    rows = C.candles(price_ticks(coin, fx), swap_open_close=True).where(
        (F.col("base") == "BTC") & (F.col("window_start") == T(2024, 1, 1, 23, 50))).collect()
    assert rows[0].open_price == 5271000.0 and rows[0].close_price == 5000000.0
    assert rows[0].avg_price == pytest.approx(5323250.0)


def test_market_cap_counts_each_coin_instant_once(feeds):
    coin, fx = feeds
    counted = band_join(complete_rows(coin), complete_rows(fx), how="left_semi")
    got = {r.cmp_last_updated: r.total_market_cap for r in M.total_market_cap(counted).collect()}
    assert got == {T(2024, 1, 1, 23, 50, 30): 1000.0, T(2024, 1, 1, 23, 55): 1300.0, T(2024, 1, 2, 0, 0, 10): 1050.0}
    literal = {r.cmp_last_updated: r.total_market_cap for r in M.total_market_cap_literal(band_join(coin, fx)).collect()}
    assert literal[T(2024, 1, 1, 23, 55)] == 2400.0 and literal[T(2024, 1, 2, 0, 0, 10)] == 2100.0


def test_ties_ordered_by_coin_time(spark):
    fx = spark.createDataFrame([("USDTTMN", "USDT", "TMN", 2.0, T(2024, 1, 1, 0, 5))], FX_DDL)
    coin = spark.createDataFrame([("AUSDT", "A", "USDT", 3.0, 1.0, T(2024, 1, 1, 0, 5, 10)),
                                  ("AUSDT", "A", "USDT", 7.0, 1.0, T(2024, 1, 1, 0, 4, 50))], COIN_DDL)
    r = C.candles(price_ticks(coin, fx)).collect()[0]
    assert (r.open_price, r.close_price) == (14.0, 6.0)


def test_two_quotes_give_two_candles(spark):
    fx = spark.createDataFrame([("USDTTMN", "USDT", "TMN", 2.0, T(2024, 1, 1, 0, 5)),
                                ("USDTEUR", "USDT", "EUR", 0.5, T(2024, 1, 1, 0, 5))], FX_DDL)
    coin = spark.createDataFrame([("AUSDT", "A", "USDT", 3.0, 1.0, T(2024, 1, 1, 0, 5))], COIN_DDL)
    assert sorted(r.quote for r in C.candles(price_ticks(coin, fx)).collect()) == ["EUR", "TMN"]
