"""Indicators, index, premium and rebuilt tables against plain computations."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candlewick.jobs import candles, market_cap, pricing, snapshots, streams
from candlewick.session import run_folder


def test_indicators_follow_their_recurrences(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    series = defaultdict(list)
    for r in candles.candle_indicators(spark, root).orderBy("window_start").collect():
        series[r.base, r.quote].append(r)
    assert sum(map(len, series.values())) == candles.candles_of(spark, root).count()
    assert max(map(len, series.values())) > 26
    near = lambda a, b: (a is None or math.isnan(a)) if b is None else a == pytest.approx(b, rel=1e-9, abs=1e-7)
    for rows in series.values():
        fast = slow = signal = gain = loss = None
        close = [r.close_price for r in rows]
        for i, r in enumerate(rows):
            follow = lambda e, n, v: v if e is None else e + 2 / (n + 1) * (v - e)
            fast, slow = follow(fast, 12, close[i]), follow(slow, 26, close[i])
            signal = follow(signal, 9, fast - slow)
            moves = [b - a for a, b in zip(close[max(i - 14, 0):i], close[max(i - 14, 0) + 1:i + 1])]
            if i == 14:
                gain, loss = sum(max(m, 0) for m in moves) / 14, sum(max(-m, 0) for m in moves) / 14
            elif i > 14:
                gain, loss = (13 * gain + max(moves[-1], 0)) / 14, (13 * loss + max(-moves[-1], 0)) / 14
            assert near(r.ema_12, fast) and near(r.ema_26, slow) and near(r.macd_signal, signal)
            assert near(r.sma_20, sum(close[i - 19:i + 1]) / 20 if i >= 19 else None)
            assert near(r.rsi_14, 100 * gain / (gain + loss) if i >= 14 and gain + loss else None)
            assert r.rsi_14 is None or not math.isnan(r.rsi_14)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_equals_a_walk_over_the_windows(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    ticks = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(f"{root}/coin_ticks.parquet").dropna().where("cmp_price > 0 AND cmp_market_cap > 0").collect():
        at = r.cmp_last_updated.timestamp()
        ticks[r.cmp_quote][at // 600].append((at, r.cmp_market_cap, r.cmp_price, r.cmp_base))
    want = {}
    for quote, windows in ticks.items():
        value, stands = 100.0, {}
        for w in sorted(windows):
            now = dict(stands)
            for at, cap, price, coin in windows[w]:
                now[coin] = max(now.get(coin, (0,)), (at, cap, price))
            if stands:
                value *= sum(c * now[k][2] / p for k, (_, c, p) in stands.items()) / sum(c for _, c, _ in stands.values())
            stands = now
            want[quote, w * 600] = (value, len(now))
    got = {(r.cmp_quote, r.window_start.timestamp()): r for r in market_cap.market_index(spark, root).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for key, (value, n) in want.items():
        assert got[key].index_value == pytest.approx(value, rel=1e-9) and got[key].n_coins == n


def test_premium_equals_a_search_over_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fx = defaultdict(dict)
    for r in snapshots.normalize_fx_markets(spark, root).where("wallex_quote = 'TMN' AND wallex_price > 0").collect():
        fx[r.fetched_at, r.wallex_last_updated][r.wallex_base] = r.wallex_price
    ticks = (spark.read.parquet(f"{root}/coin_ticks.parquet").dropna().distinct()
             .where("cmp_quote = 'USDT' AND cmp_price > 0").collect())
    band, want = dt.timedelta(seconds=30), defaultdict(list)
    for (_, at), prices in fx.items():
        for t in ticks:
            if "USDT" in prices and t.cmp_base in prices and at - band <= t.cmp_last_updated < at + band:
                want[t.cmp_base, at.replace(minute=0, second=0)].append(prices[t.cmp_base] / (t.cmp_price * prices["USDT"]))
    got = {(r.cmp_base, r.hour): r for r in pricing.exchange_premium_hourly(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, ratios in want.items():
        r = got[key]
        assert (r.n_pairs, r.avg_ratio, r.min_ratio, r.max_ratio) == pytest.approx(
            (len(ratios), sum(ratios) / len(ratios), min(ratios), max(ratios)), rel=1e-9)


def test_backfill_from_responses_ignores_repeats(spark, data_dir):
    root, twice = f"{data_dir}/sf0.01", run_folder(spark, "twice")
    for name in ("listing_snapshots", "fx_snapshots"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        rows.union(rows).write.parquet(f"{twice}/{name}.parquet")
    out = run_folder(spark, "rebuilt")
    once, again = streams.snapshot_backfill(spark, root, out), streams.snapshot_backfill(spark, twice)
    assert once.count() > 0 and once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    assert once.groupBy("cmp_base", "cmp_quote", "cmp_last_updated", "wallex_quote", "wallex_last_updated").count().where("count > 1").isEmpty()
    assert spark.read.parquet(f"{out}/candles").count() > 0 and spark.read.parquet(f"{out}/market_cap").count() > 0


def test_table_sizes_stay_when_nothing_new_arrives(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", run_folder(spark, "sizes")
    sizes = lambda: sorted(map(tuple, streams.market_table_sizes(spark, root, out).collect()))
    first = sizes()
    assert {name for name, _, _ in first} == {"ticks", "candles", "market_cap", "rejects"} and sizes() == first
    assert sum(n for name, _, n in first if name == "ticks") == streams.tick_stream_ingest(spark, root).count()
