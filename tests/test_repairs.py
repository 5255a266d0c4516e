"""Folder tables, strict decoding, shuffled logs, and refreshes that leave no stale or missing rows."""

import datetime as dt

from pyspark.sql import functions as F

from candlewick.jobs import candles, market_cap, messages, snapshots, streams
from candlewick.operators.decode import parse_coin_messages
from candlewick.plans.tables import replace_days
from candlewick.schemas import ENVELOPE, SNAPSHOT
from candlewick.session import run_folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def shuffled(spark, source, names):
    """The tables as folders of several files whose rows are out of order."""
    root = run_folder(spark, "folders")
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(4, F.rand(3)).write.parquet(f"{root}/{name}.parquet")
    return root


def test_other_streams_read_folders(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    root = shuffled(spark, source, ["coin_messages", "fx_snapshots"])
    assert same(streams.stream_decode_validate(spark, root), messages.decode_coin_messages(spark, source))
    assert same(streams.stream_fx_publish(spark, root).select("value"), snapshots.fx_snapshot_publish(spark, source).select("value"))


# The messages are made up; most are broken on purpose.
def test_only_strict_json_becomes_a_tick(spark):
    good = ('{"cmp_symbol":"AUSDT","cmp_base":"A","cmp_quote":"USDT","cmp_price":1.5,"cmp_market_cap":2,'
            '"cmp_last_updated":"2026-03-01T00:00:00Z"}')
    cases = {good: None, f" {good}\n": None, good.replace('"A"', "123"): "bad_field", good.replace('"A"', '{"a":1}'): "bad_field",
             good.replace("1.5", '"NaN"'): "bad_field", good.replace("1.5", "NaN"): "bad_json", good.replace('"', "'"): "bad_json",
             good + " tail": "bad_json", good + good: "bad_json", f"{good},{good}": "bad_json", "[1]": "bad_json", "{oops": "bad_json",
             "": "no_value", None: "no_value", "{}": "bad_field", good.replace("1.5", "1e-7"): None}
    rows = [(None, v if v is None else bytearray(v, "utf-8"), "t", 0, i, dt.datetime(2026, 3, 1)) for i, v in enumerate(cases)]
    found = parse_coin_messages(spark.createDataFrame(rows, ENVELOPE)).orderBy("offset").collect()
    assert [(r["offset"], r["reason"]) for r in found] == list(enumerate(cases.values()))


def test_refresh_clears_days_and_coins_without_rows(spark):
    path = run_folder(spark, "days")
    table = lambda rows: spark.createDataFrame([(dt.date(2026, 3, d), c, v) for d, c, v in rows], "day date, coin string, v int")
    replace_days(table([(1, "A", 1), (2, "A", 1), (2, "B b", 1), (3, "A", 1)]), path, ["day", "coin"])
    assert same(replace_days(table([(2, "A", 5)]), path, ["day", "coin"]), table([(1, "A", 1), (2, "A", 5), (3, "A", 1)]))
    found = replace_days(table([]), path, ["day", "coin"], first_day="2026-03-02", last_day="2026-03-02")
    assert same(found, table([(1, "A", 1), (3, "A", 1)]))
    assert same(replace_days(table([(3, "A", 2)]), path, ["day", "coin"], (), "2026-03-01", "2026-03-03"), table([(3, "A", 2)]))


def test_day_refresh_equals_the_full_refresh(spark, data_dir):
    root, path = f"{data_dir}/sf0.001", run_folder(spark, "candles")
    candles.candle_refresh(spark, root, path)
    full = candles.candle_refresh(spark, root)
    day = candles.candle_day_refresh(spark, root, table=path)
    assert same(day, full.where("partition_key BETWEEN '2026-03-03' AND '2026-03-04'"))
    assert same(spark.read.parquet(path).select(*full.columns), full)


def test_no_fx_ticks_give_empty_tables(spark, data_dir):
    root = run_folder(spark, "empty")
    for name in ("coin_ticks", "fx_ticks"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        rows.where(F.lit(name == "coin_ticks")).write.parquet(f"{root}/{name}.parquet")
    assert candles.candle_refresh(spark, root).count() == 0
    assert candles.candle_day_refresh(spark, root).count() == 0
    assert market_cap.market_cap_refresh(spark, root).count() == 0


# Made-up API responses.
def test_snapshot_prices_and_missing_symbols(spark):
    market = lambda p: f'{{"symbol":"USDTTMN","baseAsset":"USDT","quoteAsset":"TMN","stats":{{"lastPrice":"{p}"}}}}'
    fx = [(dt.datetime(2026, 3, 1, 0, i), 200, f'{{"result":{{"symbols":{{"USDTTMN":{market(p)}}}}}}}')
          for i, p in enumerate(["0.0004999999999999", "0.0625", "-", "2.6745", "1.00050000000000000000001"])]
    coin = lambda s: f'{{{s}"quote":{{"USDT":{{"price":1.5,"market_cap":2,"last_updated":"2026-03-01T00:00:00Z"}}}}}}'
    named, unnamed = coin('"symbol":"BTC",'), coin("")
    listings = [(dt.datetime(2026, 3, 1), 200, f'{{"data":[{x}]}}') for x in (named, f"{unnamed},{named}", f"{named},{named},{named}")]
    root = run_folder(spark, "responses")
    spark.createDataFrame(fx, SNAPSHOT).write.parquet(f"{root}/fx_snapshots.parquet")
    spark.createDataFrame(listings, SNAPSHOT).write.parquet(f"{root}/listing_snapshots.parquet")
    prices = [r["wallex_price"] for r in snapshots.normalize_fx_markets(spark, root).orderBy("fetched_at").collect()]
    assert prices == [0.0, 0.063, 2.675, 1.001]
    out = snapshots.listing_snapshot_publish(spark, root).collect()
    assert len(out) == 4 and snapshots.normalize_listings(spark, root).count() == 5
    closed = {r["price_tmn"] for r in snapshots.fx_cross_rate_closure(spark, root).collect()}
    assert 0.0004999999999999 in closed
