"""Arbitrage in FX snapshots: the best round trip through an exchange's markets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import decimal_double
from candlewick.functions.text import json_text
from candlewick.operators.snapshots import fx_bodies


def best_trip(rates: dict[tuple[str, str], float]) -> tuple[float, list[str]] | None:
    """The round trip through three or more assets with the greatest product of rates, and that product.

    Every trip is tried once, from its smallest asset. An exchange's markets meet in few
    currencies, so there are few trips.
    """
    ways = defaultdict(list)
    for (source, target), rate in rates.items():
        ways[source].append((target, rate))
    best = None
    for start in sorted(ways):
        steps = [((start,), 1.0)]
        while steps:
            route, factor = steps.pop()
            for target, rate in ways[route[-1]]:
                if target == start and len(route) > 2 and (best is None or factor * rate > best[0]):
                    best = factor * rate, list(route)
                elif target > start and target not in route:
                    steps.append(((*route, target), factor * rate))
    return best


def best_round_trips(snapshots: DataFrame) -> DataFrame:
    """For every usable FX snapshot that allows one, its best round trip at bid and ask prices, without fees."""
    price = lambda m, side: decimal_double(json_text(m["stats"][side]))
    market = lambda m: F.struct(json_text(m["baseAsset"]).alias("b"), json_text(m["quoteAsset"]).alias("q"),
                                price(m, "bidPrice").alias("bid"), price(m, "askPrice").alias("ask"))
    markets = fx_bodies(snapshots).select("fetched_at", F.transform(F.map_values("symbols"), market).alias("markets"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, factors, routes = [], [], []
            for i, found in enumerate(batch.column(1).to_pylist()):
                rates: dict[tuple[str, str], float] = {}
                for m in found:
                    if None not in (m["b"], m["q"], m["bid"], m["ask"]) and m["bid"] > 0 and m["ask"] > 0:
                        for pair, rate in (((m["b"], m["q"]), m["bid"]), ((m["q"], m["b"]), 1 / m["ask"])):
                            rates[pair] = max(rate, rates.get(pair, 0.0))
                if trip := best_trip(rates):
                    at.append(i)
                    factors.append(trip[0])
                    routes.append(trip[1])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(factors, pa.float64()),
                                              pa.array(routes, pa.list_(pa.string()))], names=["fetched_at", "best_factor", "route"])

    return markets.mapInArrow(search, "fetched_at timestamp, best_factor double, route array<string>")
