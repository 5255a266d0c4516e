"""A tick table that many runs append to, merged into few files laid out for two ways of reading.

Every run writes a folder of its own under ``runs``. Compaction writes all rows anew as a
version, in a grid: coins are dealt into groups by a hash and days go in turn, and each
group of coins and day has a folder. A coin's history lies in one folder a day, a day's
ticks in one folder a group, and readers list no others.

A small log says what the table consists of. A run or version counts from the moment its
entry, a single file, is written there, and a version's entry names the runs that it holds.
Readers take the newest version and the runs it doesn't hold, so they never miss or double
a row, while runs go on appending. Old folders stay until their owner removes them: someone
may still be reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.tables import day_slice, read_or_empty
from candlewick.schemas import PRICED_COLUMNS, PRICED_TICK

_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRICED_TICK if f.name != "partition_key")
_LOG = "version long, groups int, runs array<string>"


def _enter(spark: SparkSession, table: str, version: int | None, groups: int | None, runs: Sequence[str]) -> None:
    spark.createDataFrame([(version, groups, list(runs))], _LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")


def append_run(ticks: DataFrame, table: str) -> None:
    """Add the rows of one run, in files of its own."""
    run = uuid.uuid4().hex
    ticks.select(*PRICED_COLUMNS).write.partitionBy("partition_key").parquet(f"{table}/runs/run={run}")
    _enter(ticks.sparkSession, table, None, None, [run])


def _state(spark: SparkSession, table: str) -> tuple[int, int, set[str], set[str]]:
    """The newest version (-1: none), its number of groups, the runs it holds and those it doesn't."""
    log = read_or_empty(spark, f"{table}/log", _LOG).collect()
    newest = max((r for r in log if r["version"] is not None), key=lambda r: r["version"], default=None)
    version, groups, held = (newest["version"], newest["groups"], set(newest["runs"])) if newest else (-1, 1, set())
    return version, groups, held, {r["runs"][0] for r in log if r["version"] is None} - held


def _group(coin: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(coin), F.lit(groups)).cast("int")


def _rows(spark: SparkSession, table: str, version: int, fresh: set[str], groups: Sequence[int] | None = None) -> DataFrame:
    merged = read_or_empty(spark, f"{table}/merged", f"{_COLUMNS}, version long, coin_group int, partition_key date").where(F.col("version") == version)
    if groups is not None:
        merged = merged.where(F.col("coin_group").isin(list(groups)))
    runs = read_or_empty(spark, f"{table}/runs", f"{_COLUMNS}, run string, partition_key date").where(F.col("run").isin(sorted(fresh)))
    return merged.select(*PRICED_COLUMNS).unionByName(runs.select(*PRICED_COLUMNS))


def read_ticks(spark: SparkSession, table: str, coins: Sequence[str] | None = None, first_day: str | None = None,
               last_day: str | None = None) -> DataFrame:
    """The table's rows, of some coins or days if given; only folders that can hold them are read."""
    version, groups, _, fresh = _state(spark, table)
    wanted = None
    if coins is not None:
        wanted = spark.range(1).select(F.array(*(_group(F.lit(c), groups) for c in coins))).first()[0]
    return day_slice(_rows(spark, table, version, fresh, wanted), first_day, last_day, coins)


def compact(spark: SparkSession, table: str, groups: int = 8, file_rows: int = 5_000_000) -> None:
    """Merge all runs so far into a new version. Each folder gets one file for every ``file_rows`` rows."""
    version, _, held, fresh = _state(spark, table)
    if not fresh:
        return
    grid = ["coin_group", "partition_key"]
    # Rebalancing splits the folder of a busy coin over several tasks.
    rows = _rows(spark, table, version, fresh).withColumn("coin_group", _group(F.col("cmp_base"), groups)).hint("rebalance", *grid)
    (rows.sortWithinPartitions(*grid, "cmp_base", "wallex_last_updated").write.mode("overwrite")
     .option("maxRecordsPerFile", file_rows).option("partitionOverwriteMode", "static").partitionBy(*grid)
     .parquet(f"{table}/merged/version={version + 1}"))
    _enter(spark, table, version + 1, groups, sorted(held | fresh))
