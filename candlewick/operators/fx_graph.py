"""Cross-rate closure: price every asset of an FX snapshot in a target currency
through the shortest chain of markets.

Each market b/q with last price p links b to q at rate p and q to b at rate
1/p. A breadth-first search runs backwards from the target as a sequence of
joins, one per hop: the frontier (assets first reached at hop k) joins the
edges into it, assets already reached are removed with an anti join, and
each newly reached asset keeps the candidate whose chain of intermediate
assets is smallest (a ``min`` over a struct led by that chain). Choosing the
smallest chain at each hop is optimal overall because a chain is compared
first by its next asset and then by that asset's own chain. The loop ends
when no asset is newly reached; each frontier is checkpointed so lineage
stays flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import decimal_double
from candlewick.functions.text import json_object, json_text
from candlewick.schemas import FX_BODY


def market_edges(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct usable snapshots (with their multiplicity) and their directed rate edges."""
    usable = (snapshots.where(F.col("status") == 200)
              .groupBy("fetched_at", "body").agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("sid", F.sha2(F.concat_ws("|", F.col("fetched_at").cast("string"), F.col("body")), 256)))
    markets = (usable.select("sid", F.explode(json_object("body", FX_BODY.simpleString())).alias("body"))
               .select("sid", F.explode("body.result.symbols").alias("k", "m"))
               .select("sid", json_text("m.symbol").alias("symbol"), json_text("m.baseAsset").alias("b"),
                       json_text("m.quoteAsset").alias("q"), decimal_double(json_text("m.stats.lastPrice")).alias("p"))
               .where(F.col("b").isNotNull() & F.col("q").isNotNull() & (F.col("p") > 0)))
    rate = F.col("p")
    both = (markets.select("sid", "symbol", F.col("b").alias("src"), F.col("q").alias("dst"), rate.alias("rate"))
            .unionByName(markets.select("sid", "symbol", F.col("q").alias("src"), F.col("b").alias("dst"),
                                        (F.lit(1.0) / rate).alias("rate"))))
    edges = (both.groupBy("sid", "src", "dst").agg(F.min(F.struct("symbol", "rate")).alias("e"))
             .select("sid", "src", "dst", F.col("e.rate").alias("rate")))
    return usable.select("sid", "fetched_at", "copies"), edges


def cross_rate_closure(snapshots: DataFrame, target: str = "TMN") -> DataFrame:
    snaps, edges = market_edges(snapshots)
    edges = edges.checkpoint()
    frontier = (edges.select("sid").distinct()
                .select("sid", F.lit(target).alias("node"), F.lit(0).alias("hops"),
                        F.array().cast("array<string>").alias("chain"), F.lit(1.0).alias("price_tmn"))
                .checkpoint())
    reached = frontier
    hop = 0
    while True:
        hop += 1
        step = edges.join(frontier.withColumnRenamed("node", "dst").hint("merge"), ["sid", "dst"])
        chain = F.when(F.col("dst") == target, F.array().cast("array<string>")).otherwise(
            F.concat(F.array(F.col("dst")), F.col("chain")))
        cand = step.select("sid", F.col("src").alias("node"), chain.alias("chain"),
                           (F.col("rate") * F.col("price_tmn")).alias("price_tmn"))
        cand = cand.join(reached.select("sid", "node").hint("merge"), ["sid", "node"], "left_anti")
        best = (cand.groupBy("sid", "node").agg(F.min(F.struct("chain", "price_tmn")).alias("c"))
                .select("sid", "node", F.lit(hop).alias("hops"), F.col("c.chain").alias("chain"),
                        F.col("c.price_tmn").alias("price_tmn"))
                .checkpoint())
        if best.isEmpty():
            break
        reached = reached.unionByName(best)
        frontier = best
    priced = reached.where(F.col("node") != target)
    out = priced.join(snaps.hint("merge"), "sid")
    return out.select("fetched_at", F.col("node").alias("asset"), F.col("hops").cast("int").alias("hops"),
                      "price_tmn", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy")
                      ).drop("_copy")
