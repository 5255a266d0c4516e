"""Streaming and table-maintenance jobs.

Streaming jobs read the landed tables as streams, run to the end of the
available input (``availableNow``) and return their sink read back. Each run
gets fresh output and checkpoint folders under the session's shared folder
unless ``out`` names a root to resume from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.time import utc_date
from candlewick.operators import candles as C
from candlewick.operators import compaction as K
from candlewick.operators import market_cap as M
from candlewick.operators import snapshots as S
from candlewick.operators.decode import coin_ticks_of, fx_ticks_of, parse_coin_messages, rejects_of
from candlewick.operators.pricing import price_ticks
from candlewick.plans import inputs
from candlewick.plans.tables import merge_into, overwrite_table, read_back, read_or_empty, replace_days, table_exists
from candlewick.schemas import CANDLE, CANDLE_COLUMNS, COIN_FIELDS, COIN_TICK, ENVELOPE, MARKET_CAP, MARKET_CAP_COLUMNS, PRICED_TICK
from candlewick.session import run_folder
from candlewick.sources.tables import read_table, stream_table
from candlewick.streaming import live, publish
from candlewick.streaming.ticks import (
    COIN_KEY,
    FX_KEY,
    TickStreamPaths,
    append_tick_table,
    busy_coins,
    join_state,
    priced_stream,
    read_tick_table,
    run_tick_stream,
    stream_tick_table,
)

POSITION = ["partition", "offset"]
LATEST_COLUMNS = ["cmp_base", "cmp_quote", "cmp_price", "cmp_market_cap", "cmp_last_updated"]
TICK_TABLE_KEY = ["cmp_base", "cmp_quote", "cmp_last_updated", "wallex_quote", "wallex_last_updated"]


def ingest(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Run the tick stream over both message logs; returns the output root."""
    out = out or run_folder(spark, "tick_stream")
    run_tick_stream(stream_table(spark, root, "coin_messages"), stream_table(spark, root, "fx_messages"), out)
    return out


def tick_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream both logs into the day/coin-partitioned tick table; returns the table."""
    return read_tick_table(spark, TickStreamPaths(ingest(spark, root, out)).ticks)


def stream_state_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many ticks each side of the stream's join holds after a run, and how old they are."""
    return join_state(spark, ingest(spark, root, out))


def stream_dedupe(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drop repeated coin ticks from the coin message stream within the watermark."""
    out = out or run_folder(spark, "stream_dedupe")
    ticks = coin_ticks_of(parse_coin_messages(stream_table(spark, root, "coin_messages")))
    live.live_first_ticks(ticks, f"{out}/ticks", f"{out}/_checkpoints/ticks")
    return read_or_empty(spark, f"{out}/ticks", ticks.schema).select(*POSITION, *COIN_FIELDS)


def tick_archive_streams(spark: SparkSession, root: str, delay: str = live.WATERMARK):
    """The decoded tick archives as watermarked streams of valid, distinct rows."""
    coin = (stream_table(spark, root, "coin_ticks").dropna(how="any")
            .withWatermark("cmp_last_updated", delay).dropDuplicates())
    fx = (stream_table(spark, root, "fx_ticks").dropna(how="any")
          .withWatermark("wallex_last_updated", delay).dropDuplicates())
    return coin, fx


def archive_tick_stream(spark: SparkSession, root: str, out: str) -> str:
    """Stream-stream band join of the tick archives into a tick table; returns its path."""
    coin, fx = tick_archive_streams(spark, root)
    path = f"{out}/ticks"
    append_tick_table(priced_stream(coin, fx), path, f"{out}/_checkpoints/ticks", "archive_ticks",
                      busy_coins(read_table(spark, root, "coin_ticks")))
    return path


def stream_interval_join(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pairs of the two tick streams within the band, each emitted once."""
    out = out or run_folder(spark, "stream_join")
    return read_tick_table(spark, archive_tick_stream(spark, root, out))


def stream_candles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Candles kept continuously from the tick streams: the join appends priced
    ticks, and a second stream aggregates them into upserted candles."""
    out = out or run_folder(spark, "stream_candles")
    ticks = archive_tick_stream(spark, root, out)
    live.live_candles(stream_tick_table(spark, ticks), f"{out}/candles", f"{out}/_checkpoints/candles")
    return read_or_empty(spark, f"{out}/candles", CANDLE).select(*CANDLE_COLUMNS)


def stream_market_cap(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Market-cap totals kept continuously from the tick streams."""
    out = out or run_folder(spark, "stream_market_cap")
    ticks = archive_tick_stream(spark, root, out)
    live.live_market_cap(stream_tick_table(spark, ticks), f"{out}/market_cap_coins", f"{out}/market_cap",
                         f"{out}/_checkpoints/market_cap")
    return read_or_empty(spark, f"{out}/market_cap", MARKET_CAP).select(*MARKET_CAP_COLUMNS)


def stream_latest_price(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each coin's latest valid price per quote, upserted from the coin message stream."""
    out = out or run_folder(spark, "stream_latest")
    ticks = coin_ticks_of(parse_coin_messages(stream_table(spark, root, "coin_messages")))
    live.live_latest_price(ticks, f"{out}/latest", f"{out}/_checkpoints/latest")
    return live.read_latest(spark, f"{out}/latest").select(*LATEST_COLUMNS)


def stream_decode_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the coin log as a stream into a tick sink and a quarantine sink."""
    out = out or run_folder(spark, "stream_decode")
    publish.decode_validate(stream_table(spark, root, "coin_messages"), f"{out}/ticks", f"{out}/quarantine",
                            f"{out}/_checkpoints/decode")
    schema = T.StructType([f for f in ENVELOPE if f.name in POSITION] + COIN_TICK.fields)
    return read_or_empty(spark, f"{out}/ticks", schema).select(*POSITION, *COIN_FIELDS)


def stream_fx_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """USDT/TMN messages from landed FX snapshots as they arrive."""
    out = out or run_folder(spark, "stream_fx_publish")
    publish.publish_fx_snapshots(stream_table(spark, root, "fx_snapshots"), f"{out}/topic", f"{out}/_checkpoints/fx")
    return spark.read.parquet(f"{out}/topic").drop("topic")


def stream_listing_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coin tick messages from landed listing snapshots as they arrive."""
    out = out or run_folder(spark, "stream_listing_publish")
    publish.publish_listing_snapshots(stream_table(spark, root, "listing_snapshots"), f"{out}/topic",
                                      f"{out}/_checkpoints/listings")
    return spark.read.parquet(f"{out}/topic").drop("topic")


def refresh_from_tick_table(spark: SparkSession, ticks: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the candle and market-cap tables from a tick table; returns both tables."""
    candles, caps = C.candles(ticks), M.total_market_cap(ticks)
    overwrite_table(candles, f"{out}/candles", ["partition_key"], sort_cols=["base", "quote", "window_start"])
    overwrite_table(caps, f"{out}/market_cap", ["partition_key"], sort_cols=["cmp_last_updated"])
    return read_back(candles, f"{out}/candles"), read_back(caps, f"{out}/market_cap")


def market_tables_from_streams(spark: SparkSession, coin_messages: DataFrame, fx_messages: DataFrame,
                               out: str) -> tuple[DataFrame, DataFrame]:
    """The whole path from two message streams, such as Kafka topics, to tables under ``out``:
    ticks, rejects, candles and market_cap. Returns the last two. Calling it again resumes."""
    run_tick_stream(coin_messages, fx_messages, out)
    return refresh_from_tick_table(spark, read_tick_table(spark, TickStreamPaths(out).ticks), out)


def market_table_sizes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run both message logs through to all tables under ``out``; returns the rows of each table and day."""
    out = out or run_folder(spark, "market_tables")
    candles, caps = market_tables_from_streams(spark, stream_table(spark, root, "coin_messages"),
                                               stream_table(spark, root, "fx_messages"), out)
    paths = TickStreamPaths(out)
    rejects = spark.read.parquet(paths.quarantine).select(utc_date("timestamp").alias("partition_key"))
    tables = {"ticks": read_tick_table(spark, paths.ticks), "candles": candles, "market_cap": caps, "rejects": rejects}
    return reduce(DataFrame.unionByName, (
        table.groupBy(F.col("partition_key").alias("day")).agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "day", "n_rows") for name, table in tables.items()))


def snapshot_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild ticks, candles and market cap from landed API responses, for times whose messages the topics
    no longer hold. Of repeated coin ticks the last fetched counts, of FX ticks the first. Returns the ticks."""
    out = out or run_folder(spark, "snapshot_backfill")
    coin = S.normalize_listings(read_table(spark, root, "listing_snapshots")).dropna(how="any")
    coin = K.keep_latest(coin, COIN_KEY, ["fetched_at", "cmp_price", "cmp_market_cap"])
    fx = S.fx_pair_ticks(read_table(spark, root, "fx_snapshots")).dropna(how="any").withColumn("order", -F.col("wallex_price"))
    fx = K.keep_first(fx, FX_KEY, ["fetched_at", "order"])
    overwrite_table(price_ticks(coin, fx), f"{out}/ticks", ["partition_key", "cmp_base"])
    ticks = read_tick_table(spark, f"{out}/ticks")
    refresh_from_tick_table(spark, ticks, out)
    return ticks


def end_to_end_candles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the logs into the tick table, then refresh candles and market cap from it."""
    return market_tables_from_streams(spark, stream_table(spark, root, "coin_messages"), stream_table(spark, root, "fx_messages"),
                                      out or run_folder(spark, "end_to_end"))[0].select(*CANDLE_COLUMNS)


def end_to_end_market_cap(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the logs into the tick table, then refresh candles and market cap; returns the totals."""
    return market_tables_from_streams(spark, stream_table(spark, root, "coin_messages"), stream_table(spark, root, "fx_messages"),
                                      out or run_folder(spark, "end_to_end"))[1].select(*MARKET_CAP_COLUMNS)


def corrected_pairs(spark: SparkSession, root: str, latest: bool = True) -> DataFrame:
    """Priced pairs from the full logs in batch: the latest (or first) message per
    coin instant, and the first message per FX instant."""
    coin_parsed = inputs.coin_messages(spark, root)
    fx_parsed = inputs.fx_messages(spark, root)
    pick = K.keep_latest if latest else K.keep_first
    coin = pick(coin_ticks_of(coin_parsed), COIN_KEY, POSITION)
    fx = K.keep_first(fx_ticks_of(fx_parsed), ["wallex_base", "wallex_quote", "wallex_last_updated"], POSITION)
    return price_ticks(coin, fx)


def tick_batch_backfill(spark: SparkSession, root: str, table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Rebuild the tick table in batch from the full logs, corrections winning.

    Rejected messages are quarantined; the days that the rebuild produces are
    replaced as a whole. The target is a batch table, separate from
    a streaming sink's folder, whose log is left untouched.
    """
    path = table or run_folder(spark, "ticks_batch")
    rejects = (rejects_of(inputs.coin_messages(spark, root), "coin")
               .unionByName(rejects_of(inputs.fx_messages(spark, root), "fx")))
    rejects.write.mode("overwrite").partitionBy("source").parquet(quarantine or run_folder(spark, "quarantine"))
    replace_days(corrected_pairs(spark, root, latest=True), path, ["partition_key", "cmp_base"])
    return read_tick_table(spark, path)


def tick_table_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge corrected pairs into a tick table; without one, the table starts from first-seen prices.

    Matching keys take the corrected values, new keys are inserted, nothing is
    deleted, and only partitions holding a changed row are rewritten.
    """
    path = table or run_folder(spark, "ticks_upsert")
    if not table_exists(spark, path):
        overwrite_table(corrected_pairs(spark, root, latest=False), path, ["partition_key", "cmp_base"])
    merge_into(spark, path, corrected_pairs(spark, root, latest=True), TICK_TABLE_KEY,
               ["partition_key", "cmp_base"], schema=PRICED_TICK)
    return read_tick_table(spark, path)


def latest_price_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert valid coin ticks into a latest-price table keyed by coin and quote."""
    path = table or run_folder(spark, "latest_price")
    ticks = (inputs.coin_ticks(spark, root, dedupe=False)
             .select(*LATEST_COLUMNS))
    live.upsert_latest(spark, path, ticks, ["cmp_base", "cmp_quote"],
                       ["cmp_last_updated", "cmp_price", "cmp_market_cap"])
    return live.read_latest(spark, path).select(*LATEST_COLUMNS)

