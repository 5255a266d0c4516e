"""Snapshot bodies that aren't what an API sends. All bodies are made up for the test."""

import datetime as dt

import pytest

from candlewick.operators import snapshots as S
from candlewick.operators.fx_graph import cross_rate_closure
from candlewick.schemas import SNAPSHOT

T = dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
FX = ('{"result": {"symbols": {"USDTTMN": {"symbol": "USDTTMN", "baseAsset": "USDT", "quoteAsset": "TMN", '
      '"stats": {"lastPrice": "58000.1235", "bidPrice": "57990", "askPrice": "58010"}}}}}')
LISTING = ('{"data": [{"symbol": "BTC", "cmc_rank": 1, "quote": {"USDT": {"price": 60000.5, "market_cap": 1e12, '
           '"last_updated": "2026-03-01T09:59:00.000Z"}}}]}')


def broken(good):
    return [good + " x", good + "}", "x " + good, good[:-3], good.replace('"', "'"), f"[{good}]", "", "null", None, f"{good}, {good}"]


def landed(spark, bodies):
    return spark.createDataFrame([(T, 200, b) for b in bodies], SNAPSHOT)


FX_READERS = [S.fx_market_ticks, S.fx_pair_messages, S.fx_spreads, cross_rate_closure]
LISTING_READERS = [S.normalize_listings, S.listing_messages, S.listing_totals, S.rank_history]


@pytest.mark.parametrize("good,readers", [(FX, FX_READERS), (LISTING, LISTING_READERS)])
def test_only_one_complete_json_object_counts(spark, good, readers):
    for read in readers:
        assert read(landed(spark, [good])).count() == 1, read
        assert read(landed(spark, broken(good))).count() == 0, read


def test_failures_count_broken_bodies(spark):
    rows = S.fetch_outcomes(landed(spark, [LISTING, *broken(LISTING)]), landed(spark, [FX, *broken(FX)])).collect()
    assert [(r.n_ok, r.n_bad_body) for r in rows] == [(1, 10), (1, 10)]


def test_prices_need_their_type(spark):
    fx = [FX.replace('"58000.1235"', x) for x in ("58000.1235", '"-"', "null", '"NaN"', '{"a": 1}', '"1,5"')]
    assert S.fx_market_ticks(landed(spark, fx)).count() == 0
    assert S.fx_market_ticks(landed(spark, [FX.replace('"TMN"', "5")])).count() == 0
    listing = [LISTING.replace("60000.5", x) for x in ('"60000.5"', "NaN", '"NaN"', "null", '"Infinity"', "true")]
    assert S.normalize_listings(landed(spark, listing)).count() == 0
    assert S.normalize_listings(landed(spark, [LISTING.replace('"BTC"', "7")])).count() == 0
    assert S.fx_market_ticks(landed(spark, [FX])).first().wallex_price == 58000.124
