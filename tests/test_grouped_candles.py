"""Candles of summed-up ticks equal the candles of all their pairs."""

import random

from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators.band_join import band_join
from tests.helpers import same_rows


def test_grouped_candles_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    times = lambda: f"2026-03-01 00:{rng.choice([8, 9, 10])}:{rng.randrange(60)}"
    coin = spark.createDataFrame([(rng.randrange(300), rng.choice(["BTC", "ETH"]), "USDT", times(), rng.uniform(-3, 9)) for _ in range(900)],
                                 "coin_id int, cmp_base string, cmp_quote string, t string, cmp_price double")
    fx = spark.createDataFrame([(rng.randrange(90), "USDT", "TMN", times(), rng.uniform(-1, 9)) for _ in range(300)],
                               "fx_id int, wallex_base string, wallex_quote string, t string, wallex_price double")
    coin = coin.withColumn("cmp_last_updated", F.to_timestamp("t")).drop("t")
    fx = fx.withColumn("wallex_last_updated", F.to_timestamp("t")).drop("t")
    pairs = band_join(coin, fx).withColumn("base_price_tmn", F.col("cmp_price") * F.col("wallex_price"))
    want = C.candles(pairs, tie_break=("fx_id", "coin_id"))

    coins = C.tick_groups(coin, ["cmp_base", "cmp_quote", "cmp_last_updated"], "cmp_price", "coin_id", "coin")
    rates = C.tick_groups(fx, ["wallex_base", "wallex_quote", "wallex_last_updated"], "wallex_price", "fx_id", "fx")
    groups = band_join(coins, rates)
    assert groups.count() < pairs.count() / 5
    ok, why = same_rows(C.grouped_candles(C.paired_groups(groups, "fx", "coin")).collect(), want.collect())
    assert ok and want.count() > 2, why
