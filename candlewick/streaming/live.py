"""Live aggregates kept up to date by upsert from streaming micro-batches.

Each stream runs one stateful aggregation in update mode; every micro-batch
carries the groups it changed, and ``foreachBatch`` merges them into a
Parquet table, rewriting only the day partitions they touch. A merge of the
same batch is idempotent, so a batch replayed after a failure gives the
same table. The event-time watermark lets Spark finalize a group and drop
its state once the watermark passes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date
from candlewick.operators.compaction import keep_latest
from candlewick.plans.tables import merge_into, overwrite_table, replace_partitions, table_exists
from candlewick.session import run_folder
from candlewick.streaming.runner import RunReport, run_available

WATERMARK = "10 minutes"


def stage_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Write a micro-batch once under the shared folder and read it back, so the
    stateful plan behind it runs once however often the rows are used."""
    spark = batch.sparkSession
    staged = run_folder(spark, f"batch-{batch_id}")
    batch.write.parquet(staged)
    return spark.read.parquet(staged)


def upsert_rows(rows: DataFrame, path: str, keys: Sequence[str], partition_cols: Sequence[str]) -> None:
    spark = rows.sparkSession
    if not table_exists(spark, path):
        # A replay replaces what a failed first attempt left.
        overwrite_table(rows, path, partition_cols)
        return
    if not rows.isEmpty():
        merge_into(spark, path, rows, keys, partition_cols)


def upsert_sink(path: str, keys: Sequence[str], partition_cols: Sequence[str]):
    """A ``foreachBatch`` function merging each batch into the table at ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = stage_batch(batch, batch_id)
        upsert_rows(rows, path, keys, partition_cols)
    return sink


def live_candles(priced: DataFrame, path: str, checkpoint: str, minutes: int = 10,
                 delay: str = WATERMARK) -> RunReport:
    """10-minute candles from a stream of priced ticks, upserted into a day-partitioned table."""
    key = F.struct("wallex_last_updated", "cmp_last_updated", F.col("base_price_tmn").alias("price"))
    agg = (priced.withWatermark("wallex_last_updated", delay)
           .groupBy(F.col("cmp_base").alias("base"), F.col("wallex_quote").alias("quote"),
                    F.window("wallex_last_updated", f"{minutes} minutes").alias("w"))
           .agg(F.min(key).alias("first"), F.max(key).alias("last"),
                F.max("base_price_tmn").alias("max_price"), F.min("base_price_tmn").alias("min_price"),
                F.avg("base_price_tmn").alias("avg_price")))
    out = agg.select("base", "quote", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     F.col("first.price").alias("open_price"), F.col("last.price").alias("close_price"),
                     "max_price", "min_price", "avg_price", utc_date(F.col("w.start")).alias("partition_key"))
    writer = (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_sink(path, ["base", "quote", "window_start"], ["partition_key"])))
    return run_available(writer, "live_candles")


def live_market_cap(priced: DataFrame, coins_path: str, totals_path: str, checkpoint: str,
                    delay: str = WATERMARK) -> RunReport:
    """Total market cap per exact coin instant and quote from a stream of priced ticks.

    The stream keeps each (coin, quote, instant)'s largest cap - a coin instant
    priced by several FX ticks counts once - and upserts it into a per-coin
    table; totals of the touched days are then recomputed from that table.
    """
    agg = (priced.withWatermark("cmp_last_updated", delay)
           .groupBy("cmp_last_updated", "cmp_quote", "cmp_base")
           .agg(F.max("cmp_market_cap").alias("cmp_market_cap"))
           .withColumn("partition_key", utc_date("cmp_last_updated")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = stage_batch(batch, batch_id)
        if rows.isEmpty():
            return
        upsert_rows(rows, coins_path, ["cmp_last_updated", "cmp_quote", "cmp_base"], ["partition_key"])
        coins = spark.read.parquet(coins_path)
        days = rows.select("partition_key").distinct()
        touched = coins.join(days, "partition_key", "left_semi")
        totals = (touched.groupBy("cmp_last_updated", "cmp_quote", "partition_key")
                  .agg(F.sum("cmp_market_cap").alias("total_market_cap")))
        replace_partitions(totals, totals_path, ["partition_key"], ["cmp_last_updated"])

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return run_available(writer, "live_market_cap")


def live_latest_price(ticks: DataFrame, path: str, checkpoint: str) -> RunReport:
    """Each coin's latest valid tick per quote, kept by upsert.

    The aggregation state has one row per (coin, quote), bounded by the number
    of instruments; an older tick never replaces a newer one because the state
    keeps the greatest (time, partition, offset).
    """
    order = F.struct("cmp_last_updated", "partition", "offset")
    latest = (ticks.groupBy("cmp_base", "cmp_quote")
              .agg(F.max_by(F.struct("cmp_price", "cmp_market_cap", "cmp_last_updated", "partition", "offset"),
                            order).alias("t")))
    out = latest.select("cmp_base", "cmp_quote", "t.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, path, stage_batch(batch, batch_id), ["cmp_base", "cmp_quote"],
                      ["cmp_last_updated", "partition", "offset"])

    writer = out.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return run_available(writer, "live_latest_price")


def complete_version(spark: SparkSession, path: str) -> int:
    """The newest version of which all rows are there; -1 if there is none."""
    versions = spark.read.parquet(path).groupBy("version").agg(F.count("*").alias("n"), F.max("version_rows").alias("all"))
    return versions.where("n = all").agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a latest-value table; see :func:`upsert_latest`."""
    newest = F.col("version") == complete_version(spark, path)
    return spark.read.parquet(path).where(newest).drop("version", "version_rows", "slot")


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> None:
    """Merge rows into a keyed latest-value table; an older row never replaces a newer one.

    The table holds one row per key (per instrument), so each merge writes it whole, as
    a new version. Versions take turns in two folders, and every row tells how many rows
    its version has: while one is being written, or after that failed, the other is read.
    """
    version = 0
    both = updates
    if table_exists(spark, path):
        newest = read_latest(spark, path)
        both = newest.unionByName(updates.select(*newest.columns))
        version = complete_version(spark, path) + 1
    staged = run_folder(spark, "latest-staged")
    keep_latest(both, keys, order).write.parquet(staged)
    rows = spark.read.parquet(staged)
    (rows.withColumn("version", F.lit(version).cast("long")).withColumn("version_rows", F.lit(rows.count()))
     .write.mode("overwrite").parquet(f"{path}/slot={version % 2}"))


def live_first_ticks(ticks: DataFrame, path: str, checkpoint: str, delay: str = WATERMARK) -> RunReport:
    """The first message (lowest partition, offset) per coin, quote and instant.

    Unlike ``dropDuplicates``, which keeps whichever repeat a task happens to
    see first, the aggregation keeps the lowest position whatever the arrival
    order; the instant is part of the key, so the watermark evicts its state.
    """
    cols = ticks.columns
    first = (ticks.withWatermark("cmp_last_updated", delay)
             .groupBy("cmp_base", "cmp_quote", "cmp_last_updated")
             .agg(F.min_by(F.struct(*cols), F.struct("partition", "offset")).alias("t"))
             .select(*[F.col("t")[c].alias(c) for c in cols])
             .withColumn("partition_key", utc_date("cmp_last_updated")))
    writer = (first.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_sink(path, ["cmp_base", "cmp_quote", "cmp_last_updated"], ["partition_key"])))
    return run_available(writer, "live_first_ticks")
