"""Approximate aggregates that stay cheap at cluster scale.

Sketch aggregates (HyperLogLog++ for distinct counts, the Greenwald-Khanna
style summary behind ``percentile_approx``) are mergeable, so they combine
map-side and never gather a group's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.jobs.messages import decode_coin_messages
from candlewick.plans import inputs
from candlewick.plans.tables import read_back, replace_partitions
from candlewick.session import run_folder


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per coin, quote and day.

    ``accuracy`` bounds the rank error by n / accuracy.
    """
    q = F.percentile_approx("cmp_price", [0.5, 0.9, 0.99], accuracy)
    return (inputs.coin_ticks(spark, root)
            .groupBy("cmp_base", "cmp_quote", F.to_date("cmp_last_updated").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ticks"), q.alias("q"))
            .select("cmp_base", "cmp_quote", "day", "n_ticks", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_coins_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct coins ticking per day and quote currency."""
    return (inputs.coin_ticks(spark, root, dedupe=False)
            .groupBy(F.to_date("cmp_last_updated").alias("day"), "cmp_quote")
            .agg(F.approx_count_distinct("cmp_base", rsd).alias("est_coins")))


def approx_top_coins(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequent coins of the coin message log (the hot keys).

    Counting per coin is a map-side-combined aggregation whose output has one
    row per coin, so the counts are exact at no extra cost over a sketch.
    """
    return (decode_coin_messages(spark, root).groupBy("cmp_base").agg(F.count(F.lit(1)).alias("est_messages"))
            .orderBy(F.col("est_messages").desc(), F.col("cmp_base")).limit(k))


#: Size of a stored sketch. Ranks are off by about 0.15 % of the ticks, however many sketches are merged.
SKETCH_SIZE = 2000


def store_price_sketches(ticks: DataFrame, table: str) -> DataFrame:
    """Keep one mergeable price summary (a KLL sketch) per coin, quote and day of ``ticks``.

    The table is partitioned by day: a new or repeated day touches no other.
    """
    sketches = (ticks.groupBy("cmp_base", "cmp_quote", F.to_date("cmp_last_updated").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_ticks"), F.kll_sketch_agg_double("cmp_price", F.lit(SKETCH_SIZE)).alias("prices")))
    replace_partitions(sketches, table, ["day"])
    return read_back(sketches, table)


def period_quantiles(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Median, 90th and 99th percentile price per coin and quote over a range of days, from the summaries alone."""
    days = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    merged = (sketches.where(days).groupBy("cmp_base", "cmp_quote")
              .agg(F.sum("n_ticks").alias("n_ticks"), F.kll_merge_agg_double("prices").alias("prices")))
    return merged.select("cmp_base", "cmp_quote", "n_ticks", *(
        F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)))


def price_quantiles_period(spark: SparkSession, root: str, first_day: str = "2026-03-01", last_day: str = "2026-03-07",
                           table: str | None = None) -> DataFrame:
    """Summarise the ticks by day, then answer a range of days from the summaries."""
    sketches = store_price_sketches(inputs.coin_ticks(spark, root), table or run_folder(spark, "price_sketches"))
    return period_quantiles(sketches, first_day, last_day)
