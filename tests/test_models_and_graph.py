"""Forecast against a brute-force computation, anomaly labels on made-up
injected anomalies, and the cross-rate closure against a brute-force search."""

import datetime as dt
import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.jobs.models import candle_close_forecast, fit_return_model, forecast_next_close, score_ticks, tick_log_returns
from candlewick.operators.fx_graph import cross_rate_closure


def test_forecast_beats_the_last_close_on_later_candles(spark):
    # Made-up closes: a slow walk, in which every seventh close is off and the next one is back.
    start, rng = dt.datetime(2026, 3, 1), random.Random(1)
    price, rows = 100.0, []
    for i in range(400):
        price *= math.exp(rng.gauss(0, 0.001))
        close = price * (1.1 if i % 7 == 3 else 1)
        if i != 50:
            rows.append(("A", "TMN", start + dt.timedelta(minutes=10 * i), close, close, close))
    candles = spark.createDataFrame(rows, "base string, quote string, window_start timestamp, open_price double, "
                                          "close_price double, avg_price double")
    got = {r.window_start: r for r in forecast_next_close(candles).collect()}
    closes = {t: c for _, _, t, _, c, _ in rows}
    step = dt.timedelta(minutes=10)
    assert len(got) == len(rows) and got[max(closes)].actual_close is None and got[max(closes)].forecast_close > 0
    assert all(r.actual_close == closes.get(t + step) for t, r in got.items())
    late = [r for t, r in got.items() if t > start + 300 * step and r.actual_close]
    assert sum(r.abs_error for r in late) < 0.8 * sum(r.naive_abs_error for r in late)


def test_forecast_beats_the_last_close_on_market_candles(spark, data_dir):
    late = candle_close_forecast(spark, f"{data_dir}/sf0.01").where("actual_close > 0 AND window_start >= '2026-03-06'")
    error = late.agg(F.avg(F.col("abs_error") / F.col("actual_close")), F.avg(F.col("naive_abs_error") / F.col("actual_close"))).first()
    assert error[0] < error[1]


def test_anomaly_labels_injected_cases(spark):
    start = dt.datetime(2026, 3, 1)
    prices = [100 * (1 + 0.001 * ((i * 7) % 5 - 2)) for i in range(300)]
    prices[200] = prices[199] * 1.8          # bad print, reverts at the next tick
    prices[250] = prices[251] = prices[252] = prices[249]   # cached value repeated
    rows = [("A", "USDT", start + dt.timedelta(minutes=i), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "cmp_base string, cmp_quote string, cmp_last_updated timestamp, cmp_price double")
    r = tick_log_returns(df)
    model = fit_return_model(r.where(F.col("cmp_last_updated") < start + dt.timedelta(minutes=150)))
    labels = {x.cmp_last_updated: x.anomaly for x in score_ticks(r, model).where("anomaly IS NOT NULL").collect()}
    assert labels.get(start + dt.timedelta(minutes=200)) == "bad_print"
    assert labels.get(start + dt.timedelta(minutes=251)) == "stale"


def brute_force(markets, target="TMN"):
    edges = {}
    for sym, b, q, p in sorted(markets):
        edges.setdefault((b, q), p)
        edges.setdefault((q, b), 1 / p)
    assets = {a for e in edges for a in e} - {target}
    out = {}
    for a in assets:
        for hops in range(1, len(assets) + 1):
            best = None
            for mid in itertools.permutations(assets - {a}, hops - 1):
                path = [a, *mid, target]
                if all((path[i], path[i + 1]) in edges for i in range(hops)):
                    if best is None or list(mid) < best[0]:
                        best = (list(mid), math.prod(edges[(path[i], path[i + 1])] for i in range(hops)))
            if best:
                out[a] = (hops, best[1])
                break
    return out


def test_cross_rate_closure_matches_brute_force(spark):
    # A made-up exchange snapshot: BTC/TMN has no price, so BTC goes through USDT or EUR.
    markets = [("USDTTMN", "USDT", "TMN", 60000.0), ("BTCUSDT", "BTC", "USDT", 70000.0),
               ("BTCEUR", "BTC", "EUR", 64000.0), ("EURTMN", "EUR", "TMN", 65000.0),
               ("XYZBTC", "XYZ", "BTC", 0.001), ("ETHUSDT", "ETH", "USDT", 3500.0)]
    body = {"result": {"symbols": {s: {"symbol": s, "baseAsset": b, "quoteAsset": q, "stats": {"lastPrice": f"{p:.4f}"}}
                                   for s, b, q, p in markets}}}
    body["result"]["symbols"]["BTCTMN"] = {"symbol": "BTCTMN", "baseAsset": "BTC", "quoteAsset": "TMN",
                                           "stats": {"lastPrice": "-"}}
    t = dt.datetime(2026, 3, 1)
    snaps = spark.createDataFrame([(t, 200, json.dumps(body)), (t, 200, json.dumps(body)), (t, 500, None)],
                                  "fetched_at timestamp, status int, body string")
    got = [(r.asset, r.hops, r.price_tmn) for r in cross_rate_closure(snaps).collect()]
    expect = brute_force(markets)
    assert len(got) == 2 * len(expect)
    for asset, hops, price in got:
        assert hops == expect[asset][0] and price == pytest.approx(expect[asset][1], rel=1e-12)


def test_cross_rate_closure_sends_no_side_through_the_driver(spark, data_dir, capsys):
    cross_rate_closure(spark.read.parquet(f"{data_dir}/sf0.001/fx_snapshots.parquet")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
