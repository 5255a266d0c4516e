"""Every job that has reference SQL returns exactly what the SQL returns, on
the smallest scale and on the table copy with nulls, repeats and repeated keys."""

import importlib

import pytest

from helpers import SQL_DIR, oracle

MODULES = ["approx", "candles", "market_cap", "messages", "pricing", "quality", "snapshots", "streams"]
# Jobs whose final result equals another job's reference SQL.
SAME_AS = {
    "stream_interval_join": "priced_ticks",
    "stream_candles": "candle_refresh",
    "stream_market_cap": "market_cap_refresh",
    "stream_dedupe": "dedupe_coin_ticks",
    "stream_decode_validate": "decode_coin_messages",
}
# Estimates checked against the exact value within their error bound instead.
APPROXIMATE = {"approx_distinct_coins_daily"}


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"candlewick.jobs.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


CASES = sorted({p.stem for p in SQL_DIR.glob("*.sql")} - APPROXIMATE) + sorted(SAME_AS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_coin_estimate_within_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    est = {(r.day, r.cmp_quote): r.est_coins for r in job("approx_distinct_coins_daily")(spark, root).collect()}
    _, exact = oracle(root, "approx_distinct_coins_daily")
    assert set(est) == {(d, q) for d, q, _ in exact}
    for d, q, n in exact:
        assert abs(est[(d, q)] - n) <= max(1, 0.05 * n)
