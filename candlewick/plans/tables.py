"""Partitioned Parquet tables: overwrite, partition replace, merge and pruned reads.

Writes use the ``rebalance`` hint on the partition columns: rows are clustered
by partition (few files per partition) and adaptive execution splits a hot
partition, such as a day of BTC ticks, over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import run_folder


def overwrite_table(df: DataFrame, path: str, partition_cols: Sequence[str],
                    sort_cols: Sequence[str] = (), dynamic: bool = False) -> None:
    """Write ``df`` as a table partitioned by ``partition_cols``.

    With ``dynamic`` only the partitions present in ``df`` are replaced and all
    others are left untouched; otherwise the whole table is replaced.
    """
    out = df.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy(*partition_cols).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                       sort_cols: Sequence[str] = ()) -> None:
    overwrite_table(df, path, partition_cols, sort_cols, dynamic=True)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``df``. A table without rows has no files to tell them."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_days(df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = (),
                 first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Make the rows of whole days exactly those of ``df``; all other days stay.

    The first partition column is the day. The days are those from ``first_day`` to
    ``last_day`` if given, else those of ``df``. A day that held a partition which
    ``df`` no longer has is overwritten as a whole. Returns the table.
    """
    spark = df.sparkSession
    day = partition_cols[0]
    staged = run_folder(spark, "replace-staged")
    df.write.parquet(staged)
    rows = read_back(df, staged)
    parts = rows.select(*partition_cols).distinct()
    stale: list = []
    if table_exists(spark, path):
        old = read_back(df, path).select(*partition_cols).distinct()
        if first_day is not None and last_day is not None:
            old = old.where(F.col(day).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        else:
            old = old.join(parts.select(day).distinct(), day, "left_semi")
        stale = [r[0] for r in old.join(parts, list(partition_cols), "left_anti").select(day).distinct().collect()]
    replace_partitions(rows, path, partition_cols, sort_cols)

    def rewrite(value) -> None:
        own = rows.where(F.col(day) == F.lit(value)).drop(day)
        (own.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_cols[1:]).parquet(f"{path}/{day}={value}"))

    if stale:
        with ThreadPool(min(len(stale), 8)) as pool:  # Spark runs these jobs side by side
            pool.map(rewrite, stale)
    return read_back(df, path)


def day_slice(table: DataFrame, first_day: str | None = None, last_day: str | None = None,
              coins: Sequence[str] | None = None, day_col: str = "partition_key", coin_col: str = "cmp_base") -> DataFrame:
    """A day range and coin list of a (day, coin)-partitioned table.

    The filters are on partition columns, so only matching folders are listed
    and scanned (they show as PartitionFilters in the plan).
    """
    if first_day is not None:
        table = table.where(F.col(day_col) >= F.lit(first_day).cast("date"))
    if last_day is not None:
        table = table.where(F.col(day_col) <= F.lit(last_day).cast("date"))
    if coins is not None:
        table = table.where(F.col(coin_col).isin(list(coins)))
    return table


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("x int").parquet(path)  # a table without rows exists too
    except AnalysisException:
        return False
    return True


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``; no rows if nothing was written yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def merge_into(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
               partition_cols: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Upsert ``updates`` into a partitioned table without rewriting untouched partitions.

    Rows of ``updates`` that equal an existing row change nothing and are set
    aside first. The remaining rows replace existing rows with the same key;
    new keys are inserted; nothing is deleted. Only the partitions holding a
    changed row are rewritten (dynamic partition overwrite). The merged
    partitions are staged under the shared folder first, which cuts the
    lineage and avoids reading and overwriting the same files in one job.
    Returns the changed rows.
    """
    schema = schema if schema is not None else updates.schema
    cols = schema.fieldNames()
    staged_updates = run_folder(spark, "merge-updates")
    updates.select(*cols).write.parquet(staged_updates)
    updates = spark.read.schema(schema).parquet(staged_updates).select(*cols)
    existing = spark.read.schema(schema).parquet(path).select(*cols)
    # Only the days between the first and the last update are read.
    day = partition_cols[0]
    low, high = updates.agg(F.min(day), F.max(day)).first()
    existing = existing.where(F.col(day).between(F.lit(low), F.lit(high)))
    same_row = [updates[c].eqNullSafe(existing[c]) for c in cols]
    changed = updates.join(existing, same_row, "left_anti")
    staged_changes = run_folder(spark, "merge-changes")
    changed.write.parquet(staged_changes)
    changed = spark.read.schema(schema).parquet(staged_changes).select(*cols)
    touched = changed.select(*partition_cols).distinct()
    old = existing.join(touched, list(partition_cols), "left_semi")
    kept = old.join(changed.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(changed)
    staged = run_folder(spark, "merge-staged")
    merged.write.parquet(staged)  # not by partition, as every task would write a file for each
    replace_partitions(spark.read.schema(schema).parquet(staged).select(*cols), path, partition_cols)
    return changed
