"""Message-log jobs: decoding, quarantine, compaction, retention and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import compaction as K
from candlewick.operators import decode as D
from candlewick.operators import encode as E
from candlewick.plans import inputs
from candlewick.schemas import COIN_FIELDS, FX_FIELDS
from candlewick.plans.tables import read_back
from candlewick.session import run_folder
from candlewick.sources.tables import read_table

TICK_KEY = ["cmp_base", "cmp_quote", "cmp_last_updated"]
POSITION = ["partition", "offset"]


def decode_coin_messages(spark: SparkSession, root: str) -> DataFrame:
    """Complete coin ticks decoded from the coin topic log, with their positions."""
    return D.coin_ticks_of(inputs.coin_messages(spark, root))


def decode_fx_messages(spark: SparkSession, root: str) -> DataFrame:
    """Complete FX ticks decoded from the FX topic log, with their positions."""
    return D.fx_ticks_of(inputs.fx_messages(spark, root))


def message_rejects(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every message of either topic that is not a complete tick, with the reason,
    written to a quarantine table."""
    rejects = (D.rejects_of(inputs.coin_messages(spark, root), "coin")
               .unionByName(D.rejects_of(inputs.fx_messages(spark, root), "fx")))
    path = table or run_folder(spark, "quarantine")
    rejects.write.mode("overwrite").partitionBy("source").parquet(path)
    return read_back(rejects, path).select("source", "topic", "partition", "offset", "timestamp",
                                            "reason", "raw_value")


def compact_latest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The latest message per (coin, quote, instant): corrections replace earlier messages."""
    return K.keep_latest(decode_coin_messages(spark, root), TICK_KEY, POSITION)


def dedupe_coin_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The first message per (coin, quote, instant): later repeats are dropped."""
    return K.keep_first(decode_coin_messages(spark, root), TICK_KEY, POSITION)


def topic_retention(spark: SparkSession, root: str, as_of: str = "2026-03-08 00:00:00") -> DataFrame:
    """Messages of both logs still inside the two-day retention at ``as_of``."""
    both = read_table(spark, root, "coin_messages").unionByName(read_table(spark, root, "fx_messages"))
    return K.retain(both, as_of)


def coin_topic_maintenance(spark: SparkSession, root: str, as_of: str = "2026-03-08 00:00:00",
                           table: str | None = None) -> DataFrame:
    """Retention then compaction of the coin log, written as a new table."""
    kept = K.compact_log(K.retain(read_table(spark, root, "coin_messages"), as_of))
    path = table or run_folder(spark, "coin_topic")
    kept.write.mode("overwrite").parquet(path)
    return read_back(kept, path)


def encode_coin_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Keyed JSON messages of every complete coin tick row (repeats each give a message)."""
    return E.encode_coin_ticks(read_table(spark, root, "coin_ticks").dropna(how="any", subset=COIN_FIELDS))


def encode_fx_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Keyed JSON messages of every complete FX tick row (repeats each give a message)."""
    return E.encode_fx_ticks(read_table(spark, root, "fx_ticks").dropna(how="any", subset=FX_FIELDS))


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages of both logs in one frame: source, position, broker time and event time."""
    coin = inputs.coin_messages(spark, root).where(F.col("reason").isNull())
    fx = inputs.fx_messages(spark, root).where(F.col("reason").isNull())
    cols = ["partition", "offset", "timestamp"]
    return (coin.select(F.lit("coin").alias("source"), *cols, F.col("cmp_last_updated").alias("event_time"))
            .unionByName(fx.select(F.lit("fx").alias("source"), *cols,
                                   F.col("wallex_last_updated").alias("event_time"))))


def tick_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each coin tick with the time from and to which it stood, for backtests."""
    ticks = inputs.coin_messages(spark, root).where("reason IS NULL").select(*POSITION, *COIN_FIELDS, "timestamp")
    return K.version_spans(ticks, TICK_KEY)
