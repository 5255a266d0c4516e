"""Per-series window operations that stay parallel for hot series.

A window partitioned only by coin sends a whole coin's history to one task;
BTC alone can be a large share of all ticks. These helpers partition by
(series keys, time segment) instead, so a series is spread over one task
group per segment. What crosses a segment boundary (the previous row, a
running count, a running maximum) comes from a per-segment summary with one
row per (series, segment) - small, since it grows with the time span and not
with the row count - joined back on the same (keys, segment) the window
already clustered the rows by.

All helpers require non-null keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEG = "_segment"


def _segment(df: DataFrame, order: str, segment_minutes: int) -> DataFrame:
    width = segment_minutes * 60 * 1_000_000
    return df.withColumn(SEG, F.floor(F.unix_micros(F.col(order)) / width))


def neighbours(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
               segment_minutes: int = 60, sides: Sequence[str] = ("prev", "next")) -> DataFrame:
    """Add ``prev_<col>`` and ``next_<col>`` from the rows beside each row of a series, in one pass.

    Rows are ordered by ``order``, which must be unique within a series. The
    first row of a series gets nulls for ``prev``, the last one for ``next``.
    """
    shift, edge = {"prev": F.lag, "next": F.lead}, {"prev": F.max_by, "next": F.min_by}
    d = _segment(df, order, segment_minutes)
    w = Window.partitionBy(*keys, SEG).orderBy(order)
    inside = d.select("*", *(shift[side](F.struct(F.lit(True).alias("_there"), *cols)).over(w).alias(f"_in_{side}") for side in sides))
    ws = Window.partitionBy(*keys).orderBy(SEG)
    summary = (d.groupBy(*keys, SEG).agg(*(edge[side](F.struct(*cols), F.col(order)).alias(f"_edge_{side}") for side in sides))
               .select(*keys, SEG, *(shift[side](f"_edge_{side}").over(ws).alias(f"_beyond_{side}") for side in sides)))
    value = lambda side, c: F.when(F.col(f"_in_{side}").isNull(), F.col(f"_beyond_{side}.{c}")).otherwise(F.col(f"_in_{side}.{c}"))
    return (inside.join(summary, [*keys, SEG], "left")
            .select(*df.columns, *(value(side, c).alias(f"{side}_{c}") for side in sides for c in cols)))


def previous_value(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                   segment_minutes: int = 60, direction: str = "prev") -> DataFrame:
    """One side of :func:`neighbours`."""
    return neighbours(df, keys, order, cols, segment_minutes, (direction,))


def running_count(df: DataFrame, keys: Sequence[str], order: str, flag: str, out: str,
                  segment_minutes: int = 60) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including this row."""
    d = _segment(df, order, segment_minutes)
    f = F.col(flag).cast("long")
    w = Window.partitionBy(*keys, SEG).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum(f).over(w))
    summary = d.groupBy(*keys, SEG).agg(F.sum(f).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, SEG, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    d = d.join(summary, [*keys, SEG], "left")
    return d.select(*df.columns, (F.col("_in") + F.col("_before")).alias(out))


def max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
               segment_minutes: int = 60) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the series with a strictly smaller ``order``."""
    d = _segment(df, order, segment_minutes).withColumn("_ord", F.unix_micros(F.col(order)))
    w = Window.partitionBy(*keys, SEG).orderBy("_ord").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value).over(w))
    summary = d.groupBy(*keys, SEG).agg(F.max(value).alias("_m"))
    ws = (Window.partitionBy(*keys) if keys else Window).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, SEG, F.max("_m").over(ws).alias("_before"))
    d = d.join(summary, [*keys, SEG], "left")
    return d.select(*df.columns, F.greatest(F.col("_in"), F.col("_before")).alias(out))


def gaps(times: DataFrame, keys: Sequence[str], order: str, min_gap_seconds: int,
         segment_minutes: int = 1440) -> DataFrame:
    """Consecutive (start, end) pairs of distinct times more than ``min_gap_seconds`` apart."""
    d = previous_value(times.select(*keys, order).distinct(), keys, order, [order], segment_minutes)
    secs = F.unix_micros(order) - F.unix_micros(f"prev_{order}")
    return (d.where(secs > min_gap_seconds * 1_000_000)
            .select(*keys, F.col(f"prev_{order}").alias("gap_start"), F.col(order).alias("gap_end"),
                    (secs / 1_000_000).cast("long").alias("gap_seconds")))


def sessions(times: DataFrame, keys: Sequence[str], order: str, max_silence_seconds: int,
             segment_minutes: int = 1440) -> DataFrame:
    """Group distinct times into sessions split by silences longer than the limit."""
    d = previous_value(times.select(*keys, order).distinct(), keys, order, [order], segment_minutes)
    silence = F.unix_micros(order) - F.unix_micros(f"prev_{order}")
    d = d.withColumn("_start", F.col(f"prev_{order}").isNull() | (silence > max_silence_seconds * 1_000_000))
    d = running_count(d, keys, order, "_start", "_session", segment_minutes)
    return (d.groupBy(*keys, "_session")
            .agg(F.min(order).alias("session_start"), F.max(order).alias("session_end"),
                 F.count(F.lit(1)).alias("n_ticks"))
            .drop("_session"))


def equal_runs(df: DataFrame, keys: Sequence[str], order: str, value: str, min_length: int,
               segment_minutes: int = 60) -> DataFrame:
    """Maximal runs of consecutive rows carrying exactly the same ``value``."""
    d = previous_value(df, keys, order, [value], segment_minutes)
    d = d.withColumn("_start", F.col(f"prev_{value}").isNull() | (F.col(f"prev_{value}") != F.col(value)))
    d = running_count(d, keys, order, "_start", "_run", segment_minutes)
    runs = (d.groupBy(*keys, "_run")
            .agg(F.min(order).alias("run_start"), F.max(order).alias("run_end"),
                 F.count(F.lit(1)).alias("n_ticks"), F.first(value).alias(value)))
    return runs.where(F.col("n_ticks") >= min_length).drop("_run")
