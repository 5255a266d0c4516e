"""Candle and market-cap tables that follow each delivery of messages.

A delivery is any batch of new messages, such as a day's. It may hold late ticks,
corrections and copies for days long past, so what it changes is found by comparison:

1. Its ticks are added to logs of coin and FX ticks, partitioned by the ticks' day.
2. Pairs with a new tick are priced and compared with the tick table; those that are
   new or differ are added to it. The newest delivery of a pair counts.
3. Only the windows and coin instants of these pairs are worked out again, and merged
   into the candle and market-cap tables.

Every step reads the days that the delivery touches and no others, and of their earlier
rows it shuffles only those that the delivery may concern. Logs have a folder for each
delivery, which is overwritten if the delivery is taken again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date, window_start
from candlewick.operators.band_join import COIN_BUCKET, FX_BUCKET, band_join, coin_bucket, fx_buckets
from candlewick.operators.candles import candles
from candlewick.operators.compaction import keep_first, keep_latest
from candlewick.operators.market_cap import total_market_cap
from candlewick.operators.pricing import cross_rate
from candlewick.plans.tables import read_or_empty, replace_partitions
from candlewick.schemas import CANDLE, PRICED_COLUMNS, PRICED_TICK
from candlewick.session import run_folder

COIN_KEY = ["cmp_base", "cmp_quote", "cmp_last_updated"]
FX_KEY = ["wallex_base", "wallex_quote", "wallex_last_updated"]
PAIR_KEY = [*COIN_KEY, "wallex_quote", "wallex_last_updated"]
POSITION = ["partition", "offset"]
TOLERANCE_S = 30
SLOTS, BITMAP = 1 << 27, 1 << 15


def _log(spark: SparkSession, path: str, schema, days: Sequence, day_col: str, delivery: str) -> DataFrame:
    """A log's rows of some days, up to and with one delivery."""
    ddl = schema if isinstance(schema, str) else ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema if f.name != day_col)
    return (read_or_empty(spark, path, f"{ddl}, delivery date, {day_col} date")
            .where(F.col(day_col).isin(list(days)) & (F.col("delivery") <= F.lit(delivery).cast("date"))))


def _flag_known(rows: DataFrame, keys: DataFrame, columns: Sequence[str], flag: str) -> DataFrame:
    """Add the column ``flag``: true for every row whose ``columns`` occur in ``keys``, and for few others.

    The keys are hashed into bitmaps of at most 16 MB in all, which each task gets whole,
    so that ``rows`` needn't be shuffled, however many keys there are.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(SLOTS))
    place = (slot % BITMAP).cast("long")
    bitmaps = (keys.select(F.floor(slot / BITMAP).alias("_group"), place.alias("_place"))
               .groupBy("_group").agg(F.bitmap_construct_agg("_place").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), place % 8).cast("int")
    return (rows.withColumn("_group", F.floor(slot / BITMAP)).join(F.broadcast(bitmaps), "_group", "left")
            .withColumn(flag, F.coalesce(byte.bitwiseAND(bit) != 0, F.lit(False))).drop("_group", "_bits"))


def _log_changes(rows: DataFrame, out: str, table: str, keys: Sequence[str], delivery: str) -> DataFrame:
    """Write what a delivery changed in a table to its log, and then to the table's days with changes."""
    spark, path = rows.sparkSession, f"{out}/{table}"
    rows.write.mode("overwrite").parquet(f"{path}_changes/delivery={delivery}")
    rows = spark.read.schema(rows.schema).parquet(f"{path}_changes/delivery={delivery}")
    days = [r[0] for r in rows.select("partition_key").distinct().collect()]
    if days:
        old = read_or_empty(spark, path, rows.schema).where(F.col("partition_key").isin(days)).select(*rows.columns)
        merged = run_folder(spark, "merged")
        old.join(rows, list(keys), "left_anti").unionByName(rows).write.parquet(merged)
        replace_partitions(spark.read.schema(rows.schema).parquet(merged), path, ["partition_key"])
    return rows


def take_delivery(coin: DataFrame, fx: DataFrame, delivery: str, out: str) -> DataFrame:
    """Bring the tables under ``out`` up to date; returns the candles that changed.

    ``coin`` and ``fx`` are the complete ticks of the new messages with their
    partition and offset; ``delivery`` is a date after those of earlier deliveries. Of
    equal coin ticks the last message counts, of equal FX ticks the first.
    """
    spark = coin.sparkSession
    coin = keep_latest(coin, COIN_KEY, POSITION).withColumn("day", utc_date("cmp_last_updated"))
    fx = keep_first(fx, FX_KEY, POSITION).withColumn("day", utc_date("wallex_last_updated"))
    for ticks, name in ((coin, "coin_ticks"), (fx, "fx_ticks")):
        ticks.write.mode("overwrite").partitionBy("day").parquet(f"{out}/{name}/delivery={delivery}")
    # Ticks near midnight also touch pairs, and totals, of the day beside theirs.
    near = F.expr(f"INTERVAL {2 * TOLERANCE_S} SECONDS")
    taken = lambda ticks, name: spark.read.schema(ticks.schema).parquet(f"{out}/{name}/delivery={delivery}")
    times = (taken(coin, "coin_ticks").select(F.col("cmp_last_updated").alias("t"))
             .union(taken(fx, "fx_ticks").select("wallex_last_updated")))
    days = [r[0] for r in times.select(F.explode(F.array(utc_date(F.col("t") - near), utc_date(F.col("t") + near)))).distinct().collect()]

    is_new = F.col("delivery") == F.lit(delivery).cast("date")
    new_coin, new_fx = taken(coin, "coin_ticks"), taken(fx, "fx_ticks")
    log = _flag_known(_log(spark, f"{out}/coin_ticks", coin.schema, days, "day", delivery), new_coin, COIN_KEY, "again")
    log = _flag_known(coin_bucket(log, "cmp_last_updated", TOLERANCE_S),
                      fx_buckets(new_fx, "wallex_last_updated", TOLERANCE_S).select(F.col("wallex_base").alias("cmp_quote"), F.col(FX_BUCKET).alias(COIN_BUCKET)),
                      ["cmp_quote", COIN_BUCKET], "near_fx").where("again OR near_fx").drop("again", "near_fx", COIN_BUCKET)
    known_coin = keep_latest(log, COIN_KEY, POSITION)
    known_fx = keep_first(_log(spark, f"{out}/fx_ticks", fx.schema, days, "day", delivery), FX_KEY, POSITION)
    pairs = band_join(known_coin.withColumn("new_coin", is_new).drop("delivery", "day"),
                      known_fx.withColumn("new_fx", is_new).drop("delivery", "day", *POSITION), TOLERANCE_S)
    pairs = cross_rate(pairs.where("new_coin OR new_fx"))

    ticks = _log(spark, f"{out}/ticks", PRICED_TICK, days, "partition_key", delivery).where(~is_new)
    ticks = _flag_known(_flag_known(ticks, new_coin, COIN_KEY, "again"), new_fx, FX_KEY, "fx_again").where("again OR fx_again")
    before = (keep_latest(ticks.select(*PAIR_KEY, "base_price_tmn", "cmp_market_cap", "delivery"), PAIR_KEY, ["delivery"])
              .select(*PAIR_KEY, F.col("base_price_tmn").alias("old_price"), F.col("cmp_market_cap").alias("old_cap"), F.lit(True).alias("known")))
    same = lambda new, old: F.coalesce(F.col(new) == F.col(old), F.lit(False))
    changes = (pairs.join(before, PAIR_KEY, "left")
               .withColumn("new_price", ~same("base_price_tmn", "old_price")).withColumn("new_cap", ~same("cmp_market_cap", "old_cap"))
               .where("known IS NULL OR new_price OR new_cap"))
    (changes.select(*PRICED_COLUMNS, "new_price", "new_cap").write.mode("overwrite").partitionBy("partition_key")
     .parquet(f"{out}/ticks/delivery={delivery}"))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRICED_TICK if f.name != "partition_key")
    ticks = _log(spark, f"{out}/ticks", f"{fields}, new_price boolean, new_cap boolean", days, "partition_key", delivery)
    changed, window = ticks.where(is_new), window_start("wallex_last_updated", 10).alias("window")
    windows = changed.where("new_price").select("cmp_base", "wallex_quote", window).distinct()
    touched = _flag_known(ticks.select(*PAIR_KEY, "base_price_tmn", "delivery", window), windows, windows.columns, "touched").where("touched")
    # With each window's pairs in one task, they are shuffled once for all that follows.
    touched = keep_latest(touched.drop("touched").repartition(*windows.columns), [*PAIR_KEY, "window"], ["delivery"])
    touched = touched.join(windows, windows.columns, "left_semi")
    instants = changed.where("new_cap").select("cmp_last_updated", "cmp_quote").distinct()
    caps = _flag_known(ticks.select(*COIN_KEY, "cmp_market_cap", "delivery"), instants, instants.columns, "touched").where("touched")
    # A new cap of a coin tick is logged for all its pairs, so that of the newest delivery holds for each.
    caps = keep_latest(caps.drop("touched"), COIN_KEY, ["delivery", "cmp_market_cap"])
    totals = total_market_cap(caps.join(instants, instants.columns, "left_semi"))
    _log_changes(totals, out, "market_cap", ["cmp_last_updated", "cmp_quote"], delivery)
    return _log_changes(candles(touched), out, "candles", ["base", "quote", "window_start"], delivery)


def candle_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every change of a candle, as it stood after the delivery that changed it."""
    return read_or_empty(spark, f"{out}/candles_changes", f"{CANDLE}, delivery date")
