"""Keep one message per key, retention, and exact de-duplication.

Every "one row per key" rule is an aggregation with ``max_by``/``min_by`` over
a struct of the whole row. Unlike ``row_number`` over a window, these combine
map-side, so a hot key (BTC carries a large share of messages) is reduced in
every input task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    agg = F.max_by(row, rank) if latest else F.min_by(row, rank)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*[F.col("_row")[c].alias(c) for c in cols])


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (as topic compaction keeps)."""
    return _pick(df, keys, order, latest=True)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (the first message seen)."""
    return _pick(df, keys, order, latest=False)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null column, each distinct row once."""
    return df.dropna(how="any").dropDuplicates()


def retain(messages: DataFrame, as_of: str, days: int = 2) -> DataFrame:
    """Messages appended at or after ``as_of`` minus the retention period."""
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {days} DAYS")
    return messages.where(F.col("timestamp") >= cutoff)


def compact_log(messages: DataFrame) -> DataFrame:
    """Log compaction: the greatest offset per (topic, partition, key).

    The value plays no part (a null value survives as the key's latest message),
    and messages without a key are all kept.
    """
    keyed = keep_latest(messages.where(F.col("key").isNotNull()),
                        ["topic", "partition", "key"], ["offset"])
    return keyed.unionByName(messages.where(F.col("key").isNull()))


def version_spans(ticks: DataFrame, keys: Sequence[str], known: str = "timestamp") -> DataFrame:
    """From when to when each version of a row stood, by the time it was ``known``.

    Versions have equal ``keys``; of those known at an instant, the one with the greatest
    partition and offset stands. ``known_to`` is null for the one that still does. Versions
    that never stood give no row. A window holds the versions of one row, which are few.
    """
    newer = Window.partitionBy(*keys).orderBy(F.desc("partition"), F.desc("offset")).rowsBetween(Window.unboundedPreceding, -1)
    spans = ticks.withColumn("known_to", F.min(known).over(newer)).withColumnRenamed(known, "known_from")
    return (spans.where(F.col("known_to").isNull() | (F.col("known_to") > F.col("known_from")))
            .select(*(c for c in ticks.columns if c != known), "known_from", "known_to"))
