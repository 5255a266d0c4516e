"""Decoding, quarantine reasons, compaction, retention and encode/decode round trips.

Message values here are made up for the tests, including deliberately broken ones.
"""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.operators import compaction as K
from candlewick.operators.decode import coin_ticks_of, parse_coin_messages, parse_fx_messages, rejects_of
from candlewick.operators.encode import encode_coin_ticks, encode_fx_ticks

ENV = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T = dt.datetime


def msgs(spark, values):
    rows = [(None, None if v is None else bytearray(v.encode()), "t", 0, i, T(2026, 3, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENV)


GOOD = ('{"cmp_symbol": "BTCUSDT", "cmp_base": "BTC", "cmp_quote": "USDT", "cmp_price": 1.5, '
        '"cmp_market_cap": 10, "cmp_last_updated": "2026-03-01T03:30:00.250+03:30", "extra": [1]}')


def test_decode_and_reasons(spark):
    values = [GOOD, None, "", "{oops", GOOD[:40], GOOD.replace("1.5", '"1.5"'), GOOD.replace("2026-03-01T03:30:00.250+03:30", "nope"),
              GOOD.replace("+03:30", ""), GOOD.replace('"cmp_price": 1.5, ', ""), GOOD.replace("+03:30", "Z")]
    parsed = parse_coin_messages(msgs(spark, values))
    reasons = {r.offset: r.reason for r in parsed.collect()}
    assert reasons == {0: None, 1: "no_value", 2: "no_value", 3: "bad_json", 4: "bad_json", 5: "bad_field",
                       6: "bad_field", 7: "bad_field", 8: "bad_field", 9: None}
    ticks = {r.offset: r for r in coin_ticks_of(parsed).collect()}
    assert ticks[0].cmp_last_updated == T(2026, 3, 1, 0, 0, 0, 250000)
    assert ticks[9].cmp_last_updated == T(2026, 3, 1, 3, 30, 0, 250000)
    rej = {r.offset: r.raw_value for r in rejects_of(parsed, "coin").collect()}
    assert rej[1] is None and rej[2] == "" and len(rej) == 8


def test_fx_time_with_space(spark):
    v = ('{"wallex_symbol": "USDTTMN", "wallex_base": "USDT", "wallex_quote": "TMN", "wallex_price": 5.125, '
         '"wallex_last_updated": "2026-03-01 00:01:00+00:00"}')
    r = parse_fx_messages(msgs(spark, [v, v.replace("5.125", "null")])).collect()
    assert r[0].reason is None and r[0].wallex_last_updated == T(2026, 3, 1, 0, 1)
    assert r[1].reason == "bad_field"


def test_keep_latest_and_first(spark):
    df = spark.createDataFrame([("A", 1, 1, 1.0), ("A", 1, 2, 2.0), ("B", 0, 5, 3.0)], "k string, partition int, offset long, v double")
    assert {r.k: r.v for r in K.keep_latest(df, ["k"], ["partition", "offset"]).collect()} == {"A": 2.0, "B": 3.0}
    assert {r.k: r.v for r in K.keep_first(df, ["k"], ["partition", "offset"]).collect()} == {"A": 1.0, "B": 3.0}


def test_retention_edge_and_compaction_idempotent(spark):
    as_of = T(2026, 3, 8)
    rows = [(bytearray(b"k"), bytearray(b"1"), "t", 0, 1, as_of - dt.timedelta(days=2)),
            (bytearray(b"k"), bytearray(b"2"), "t", 0, 2, as_of - dt.timedelta(days=1)),
            (bytearray(b"j"), None, "t", 0, 3, as_of - dt.timedelta(days=2, microseconds=1)),
            (None, bytearray(b"x"), "t", 0, 4, as_of)]
    df = spark.createDataFrame(rows, ENV)
    kept = K.retain(df, "2026-03-08 00:00:00")
    assert sorted(r.offset for r in kept.collect()) == [1, 2, 4]
    once = K.compact_log(kept)
    assert sorted(r.offset for r in once.collect()) == [2, 4]
    assert sorted(r.offset for r in K.compact_log(once).collect()) == [2, 4]


def test_encode_then_decode_is_identity(spark, data_dir):
    ticks = spark.read.parquet(f"{data_dir}/odd/coin_ticks.parquet").dropna()
    enc = encode_coin_ticks(ticks)
    env = enc.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                     F.current_timestamp().alias("timestamp"))
    back = coin_ticks_of(parse_coin_messages(env)).drop("partition", "offset")
    assert back.exceptAll(ticks).count() == 0 and ticks.exceptAll(back).count() == 0
    fx = spark.read.parquet(f"{data_dir}/odd/fx_ticks.parquet").dropna()
    fenv = encode_fx_ticks(fx).select(F.col("value").cast("binary").alias("value"), F.lit(0).alias("partition"),
                                      F.lit(0).cast("long").alias("offset"))
    from candlewick.operators.decode import fx_ticks_of
    fback = fx_ticks_of(parse_fx_messages(fenv)).drop("partition", "offset")
    assert fback.exceptAll(fx).count() == 0 and fx.exceptAll(fback).count() == 0
