"""Lasting shifts of a noisy series, by cumulative sums (CUSUM)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import max_before, running_count


def rate_shifts(ticks: DataFrame, drift: float = 0.0001, threshold: float = 0.01) -> DataFrame:
    """Stretches over which an FX rate moved one way by more than ``threshold`` beyond its ``drift`` per tick.

    A sum that adds each log return less the drift and never falls below 0 equals the height of
    the plain running total above its lowest point so far. Totals follow from the price and the
    number of the tick, and lowest points combine over segments of time, so no series is walked
    through in one task.
    """
    keys = ["wallex_base", "wallex_quote"]
    price, time = "wallex_price", "wallex_last_updated"
    rows = running_count(ticks.withColumn("tick", F.lit(True)), keys, time, "tick", "n")
    ways = F.explode(F.array(*(F.struct(F.lit(d).alias("direction"), F.lit(s).alias("sign")) for d, s in (("up", 1), ("down", -1)))))
    rows = rows.select(*keys, price, time, "n", ways.alias("way")).select(*keys, price, time, "n", "way.*")
    rows = rows.withColumn("depth", drift * F.col("n") - F.col("sign") * F.log(price))
    keys = [*keys, "direction"]
    rows = max_before(rows, keys, time, "depth", "deepest")
    height = F.greatest(F.col("deepest") - F.col("depth"), F.lit(0.0))
    rows = rows.withColumn("height", F.coalesce(height, F.lit(0.0))).withColumn("ground", F.col("height") == 0)
    rows = running_count(rows, keys, time, "ground", "stretch")
    found = F.when(F.col("height") > threshold, F.struct(time, price))
    return (rows.groupBy(*keys, "stretch").agg(F.min(F.struct(time, price)).alias("start"), F.min(found).alias("found"))
            .where("found IS NOT NULL")
            .select(*keys, F.col(f"start.{time}").alias("shift_start"), F.col(f"start.{price}").alias("start_price"),
                    F.col(f"found.{time}").alias("detected_at"), F.col(f"found.{price}").alias("detected_price")))
