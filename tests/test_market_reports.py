"""Reports without reference SQL against plain computations."""

import datetime as dt
import json
import math
import re
from collections import defaultdict
from itertools import permutations

import pytest

from candlewick.jobs import approx, pricing, snapshots
from candlewick.operators.lead_lag import lead_lag
from candlewick.operators.round_trips import best_trip
from candlewick.plans import inputs
from candlewick.session import run_folder


def series(rows, keys, time, price):
    """Prices by time of each series; of equal times the greatest price."""
    found = defaultdict(dict)
    for r in rows:
        if 0 < r[price] < math.inf:
            at = found[tuple(r[k] for k in keys)]
            at[r[time]] = max(r[price], at.get(r[time], 0))
    return {k: sorted(v.items()) for k, v in found.items()}


@pytest.mark.parametrize("scale,first,last", [("sf0.01", "2026-03-01", "2026-03-07"), ("odd", "2026-03-02", "2026-03-04")])
def test_period_quantiles_keep_their_rank_error(spark, data_dir, scale, first, last):
    prices = defaultdict(list)
    for r in inputs.coin_ticks(spark, f"{data_dir}/{scale}").collect():
        if first <= r.cmp_last_updated.date().isoformat() <= last:
            prices[r.cmp_base, r.cmp_quote].append(r.cmp_price)
    found = approx.price_quantiles_period(spark, f"{data_dir}/{scale}", first, last).collect()
    assert {(r.cmp_base, r.cmp_quote): r.n_ticks for r in found} == {k: len(v) for k, v in prices.items()}
    for r in found:
        x = sorted(prices[r.cmp_base, r.cmp_quote])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(v == value and abs(i - q * len(x)) <= 0.01 * len(x) + 1 for i, v in enumerate(x, 1))


def test_new_days_leave_other_summaries(spark, data_dir):
    table, ticks = run_folder(spark, "sketches"), inputs.coin_ticks(spark, f"{data_dir}/sf0.001")
    approx.store_price_sketches(ticks.where("cmp_last_updated < '2026-03-05'"), table)
    before = set(spark.read.parquet(table).inputFiles())
    after = approx.store_price_sketches(ticks.where("cmp_last_updated >= '2026-03-05'"), table)
    assert before < set(after.inputFiles())


def test_lead_lag_equals_summing_over_pairs(spark, data_dir):
    moves = {}
    ticks = series(inputs.coin_ticks(spark, f"{data_dir}/sf0.001").collect(), ["cmp_base", "cmp_quote"], "cmp_last_updated", "cmp_price")
    for key, t in ticks.items():
        moves[key] = [(a[0], b[0], math.log(b[1] / a[1])) for a, b in zip(t, t[1:])]
    want = {}
    for (base, quote), own in moves.items():
        lead = moves.get(("BTC", quote))
        if base == "BTC" or not own or not lead:
            continue
        scale = math.sqrt(sum(r * r for *_, r in own) * sum(r * r for *_, r in lead))
        for lag in range(-300, 301, 30):
            move = dt.timedelta(seconds=lag)
            total = sum(r * s for a, b, r in own for c, d, s in lead if a - move < d and c < b - move)
            want[base, quote, lag] = total / scale if scale else None
    got = {(r.cmp_base, r.cmp_quote, r.lag_seconds): r["corr"] for r in pricing.coin_lead_lag(spark, f"{data_dir}/sf0.001").collect()}
    assert set(got) == set(want) and want
    for k, v in want.items():
        assert got[k] == v or math.isclose(got[k], v, rel_tol=1e-7, abs_tol=1e-9), k


def test_round_trips_equal_trying_all(spark, data_dir):
    def plain(rates):
        assets = {a for pair in rates for a in pair}
        return max((math.prod(rates.get(p, 0) for p in zip(trip, (*trip[1:], trip[0])))
                    for n in range(3, len(assets) + 1) for trip in permutations(sorted(assets), n)), default=0)

    rates = {(a, b): 1 + (7 * i + 3 * j) % 5 / 10 for i, a in enumerate("ABCDE") for j, b in enumerate("ABCDE") if a != b and (i * j) % 3 != 1}
    factor, route = best_trip(rates)
    assert math.isclose(factor, plain(rates))
    assert math.isclose(factor, math.prod(rates[p] for p in zip(route, (*route[1:], route[0]))))
    assert best_trip({("A", "B"): 2.0, ("B", "A"): 2.0}) is None
    found = snapshots.fx_round_trips(spark, f"{data_dir}/odd").collect()
    assert found and all(len(r.route) >= 3 and r.best_factor > 0 for r in found)


def test_lead_lag_never_gathers_a_quote_in_one_task(spark, data_dir, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no side were known to be small
    try:
        lead_lag(inputs.coin_ticks(spark, f"{data_dir}/sf0.001")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "Join" in plan and not re.search(r"SortMergeJoin \[cmp_quote#\d+\],", plan)
