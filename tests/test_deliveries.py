"""Tables that follow deliveries equal a full refresh after each of them."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.functions.time import window_start
from candlewick.jobs.deliveries import candle_change_refresh
from candlewick.operators import compaction as K
from candlewick.operators.candles import candles
from candlewick.operators.decode import decode_coin_messages, decode_fx_messages
from candlewick.operators.market_cap import total_market_cap
from candlewick.operators.pricing import price_ticks
from candlewick.plans.deliveries import COIN_KEY, FX_KEY, PAIR_KEY, POSITION, _flag_known, take_delivery
from candlewick.schemas import CANDLE_COLUMNS, MARKET_CAP_COLUMNS
from candlewick.session import run_folder
from helpers import same_rows


def full(coin, fx):
    return price_ticks(K.keep_latest(coin, COIN_KEY, POSITION), K.keep_first(fx, FX_KEY, POSITION)).checkpoint()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_log_equals_comparing_full_refreshes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = run_folder(spark, "deliveries")
    log = rows(candle_change_refresh(spark, root, out))
    coin, fx = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("coin_messages", "fx_messages"))
    want, before = [], None
    key = [*PAIR_KEY, "base_price_tmn"]
    for day in sorted({r[0] for r in log} | {dt.date(2026, 3, d) for d in range(1, 12)}):
        until = F.col("timestamp") < F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp")
        ticks = full(decode_coin_messages(coin.where(until)), decode_fx_messages(fx.where(until)))
        new = ticks.select(*key) if before is None else ticks.select(*key).exceptAll(before.select(*key))
        windows = new.select(F.col("cmp_base").alias("base"), F.col("wallex_quote").alias("quote"),
                             window_start("wallex_last_updated", 10).alias("window_start")).distinct()
        want += [(day, *r[:-1]) for r in rows(candles(ticks).join(windows, ["base", "quote", "window_start"], "left_semi").select(*CANDLE_COLUMNS))]
        before = ticks
    assert same_rows(log, want) == (True, "")
    assert same_rows(rows(spark.read.parquet(f"{out}/candles").select(*CANDLE_COLUMNS)), rows(candles(before))) == (True, "")
    assert same_rows(rows(spark.read.parquet(f"{out}/market_cap").select(*MARKET_CAP_COLUMNS)), rows(total_market_cap(before))) == (True, "")


def test_only_touched_days_are_rewritten(spark):
    out, t = run_folder(spark, "deliveries"), dt.datetime(2026, 3, 1, 12)
    coin_schema = "partition int, offset long, cmp_symbol string, cmp_base string, cmp_quote string, cmp_price double, cmp_market_cap double, cmp_last_updated timestamp"
    fx_schema = "partition int, offset long, wallex_symbol string, wallex_base string, wallex_quote string, wallex_price double, wallex_last_updated timestamp"
    coin = lambda *r: spark.createDataFrame([(0, o, "AUSDT", "A", "USDT", p, 10.0, t + dt.timedelta(days=d)) for o, d, p in r], coin_schema)
    fx = lambda *r: spark.createDataFrame([(0, o, "USDTTMN", "USDT", "TMN", 2.0, t + dt.timedelta(days=d)) for o, d in r], fx_schema)
    files = lambda table: {f for f in spark.read.parquet(f"{out}/{table}").inputFiles()}
    assert take_delivery(coin((1, 0, 1.0), (2, 1, 1.0)), fx((1, 0), (2, 1)), "2026-03-02", out).count() == 2
    before = files("candles") | files("market_cap")
    # A correction of the second day, and a copy for the first.
    changed = take_delivery(coin((3, 1, 3.0), (4, 0, 1.0)), fx(), "2026-03-03", out).collect()
    assert [(r.window_start, r.close_price) for r in changed] == [(t + dt.timedelta(days=1), 6.0)]
    kept = before & (files("candles") | files("market_cap"))
    assert sorted(f.split("partition_key=")[1][:10] for f in kept) == ["2026-03-01", "2026-03-01", "2026-03-02"]
    assert take_delivery(coin((5, 1, 3.0)), fx(), "2026-03-04", out).count() == 0


def test_earlier_rows_are_picked_without_a_shuffle(spark):
    rows = spark.range(100_000).selectExpr("id", "CAST(id % 7 AS STRING) AS coin", "timestamp_seconds(id) AS t")
    found = _flag_known(rows, rows.where("id % 100 = 3"), ["coin", "t"], "known")
    assert found.columns == ["id", "coin", "t", "known"] and found.count() == 100_000
    assert found.where("id % 100 = 3 AND known").count() == 1000
    assert found.where("id % 100 <> 3 AND known").count() < 100
    assert _flag_known(rows, rows.where("id < 0"), ["coin", "t"], "known").where("known").count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
