"""Segmented window helpers against plain whole-series windows, and plan shapes."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.jobs import candles as candle_jobs
from candlewick.jobs import pricing as pricing_jobs
from candlewick.operators.series import max_before, previous_value, running_count
from candlewick.plans.inputs import priced_ticks


def series(spark, n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows, seen = [], set()
    while len(rows) < n:
        k = rnd.choice(["A", "B", "C"])
        t = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        if (k, t) in seen:
            continue
        seen.add((k, t))
        rows.append((k, t, float(rnd.randrange(5)), rnd.random() < 0.3))
    return spark.createDataFrame(rows, "k string, t timestamp, v double, f boolean")


def test_previous_value_matches_plain_lag(spark):
    df = series(spark)
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    seg = previous_value(df, ["k"], "t", ["v"], segment_minutes=7)
    seg = previous_value(seg, ["k"], "t", ["v"], segment_minutes=7, direction="next")
    assert seg.select("k", "t", F.col("prev_v").alias("p"), F.col("next_v").alias("n")).exceptAll(plain).count() == 0
    assert seg.count() == df.count()


def test_running_count_and_max_before_match_plain_windows(spark):
    df = series(spark)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("k", "t", F.sum(F.col("f").cast("long")).over(w).alias("c"))
    seg = running_count(df, ["k"], "t", "f", "c", segment_minutes=11).select("k", "t", "c")
    assert seg.exceptAll(plain).count() == 0
    mb = max_before(df, [], "t", "v", "m", segment_minutes=13).collect()
    rows = df.collect()
    for r in mb:
        earlier = [x.v for x in rows if x.t < r.t]
        assert r.m == (max(earlier) if earlier else None)


def test_band_join_has_no_nested_loop_or_cartesian(spark, data_dir):
    plan = priced_ticks(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_candles_plan_has_no_join_beyond_the_band_join(spark, data_dir):
    plan = candle_jobs.candles_of(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1


def test_slice_reads_only_matching_partitions(spark, data_dir):
    df = pricing_jobs.tick_table_slice(spark, f"{data_dir}/sf0.001")
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "partition_key" in filters[0] and "cmp_base" in filters[0]
