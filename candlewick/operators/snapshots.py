"""Landed API responses (fetch time, HTTP status, body text) turned into ticks.

Bodies are parsed once against fixed schemas that name only the fields the
engine reads. A body that isn't one complete JSON object, such as a cut-off one,
yields nothing.
All of this is per-row work that Spark runs in the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.numeric import decimal_double, decimal_text, round_half_away
from candlewick.functions.text import json_object, json_text
from candlewick.functions.time import parse_instant
from candlewick.operators.encode import coin_message_columns, fx_message_columns
from candlewick.schemas import COIN_FIELDS, FX_BODY, FX_FIELDS, LISTINGS_BODY


def _bodies(snapshots: DataFrame, schema: T.StructType) -> DataFrame:
    """Status-200 snapshots with their parsed ``body``, null where it is no JSON object."""
    # The generator keeps Spark from parsing the body again for every field.
    return (snapshots.where(F.col("status") == 200)
            .select("fetched_at", F.explode(json_object("body", schema.simpleString())).alias("body")))


def listing_bodies(snapshots: DataFrame) -> DataFrame:
    """Status-200 listing snapshots whose body has a ``data`` array, with the parsed array."""
    return _bodies(snapshots, LISTINGS_BODY).select("fetched_at", "body.data").where(F.col("data").isNotNull())


def fx_bodies(snapshots: DataFrame) -> DataFrame:
    """Status-200 FX snapshots whose body has an object ``result.symbols``, with that map."""
    return _bodies(snapshots, FX_BODY).select("fetched_at", "body.result.symbols").where(F.col("symbols").isNotNull())


def normalize_listings(snapshots: DataFrame) -> DataFrame:
    """One coin tick per (snapshot, listing, quote currency) with numeric price and
    cap and an ISO-8601 time; ``position`` is the listing's 1-based place."""
    listings = listing_bodies(snapshots).select("fetched_at", F.posexplode("data").alias("pos", "l"))
    quotes = listings.select("fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
                             json_text("l.symbol").alias("cmp_base"), F.explode("l.quote").alias("cmp_quote", "q"))
    ts = parse_instant(F.col("q.last_updated"))
    return (quotes.where(F.col("cmp_base").isNotNull() & F.col("q.price").isNotNull() & F.col("q.market_cap").isNotNull() & ts.isNotNull())
            .select("fetched_at", "position", F.concat("cmp_base", "cmp_quote").alias("cmp_symbol"),
                    "cmp_base", "cmp_quote", F.col("q.price").alias("cmp_price"),
                    F.col("q.market_cap").alias("cmp_market_cap"), ts.alias("cmp_last_updated")))


def listing_ticks(snapshots: DataFrame, top: int = 2, quote: str = "USDT") -> DataFrame:
    """Coin ticks in one quote currency from each snapshot's first ``top`` listings."""
    firsts = listing_bodies(snapshots).select(F.explode(F.slice("data", 1, top)).alias("l"))
    q = F.col("l.quote")[quote]
    ts, symbol = parse_instant(q["last_updated"]), json_text("l.symbol")
    return (firsts.where(symbol.isNotNull() & q["price"].isNotNull() & q["market_cap"].isNotNull() & ts.isNotNull())
            .select(F.concat(symbol, F.lit(quote)).alias("cmp_symbol"), symbol.alias("cmp_base"), F.lit(quote).alias("cmp_quote"),
                    q["price"].alias("cmp_price"), q["market_cap"].alias("cmp_market_cap"),
                    ts.alias("cmp_last_updated")))


def listing_messages(snapshots: DataFrame, top: int = 2) -> DataFrame:
    """Keyed coin-topic messages of the first listings of each snapshot."""
    ticks = listing_ticks(snapshots, top)
    return ticks.select(*COIN_FIELDS, *coin_message_columns(ticks))


def _fx_ticks(markets: DataFrame) -> DataFrame:
    """FX ticks of the markets ``m`` whose last price is decimal text."""
    names = {"wallex_symbol": "symbol", "wallex_base": "baseAsset", "wallex_quote": "quoteAsset"}
    return (markets.select("fetched_at", *(json_text(f"m.{field}").alias(c) for c, field in names.items()),
                           round_half_away(decimal_text(json_text("m.stats.lastPrice")), 3).alias("wallex_price"),
                           F.date_trunc("second", "fetched_at").alias("wallex_last_updated"))
            .where(F.col("wallex_price").isNotNull()))


def fx_market_ticks(snapshots: DataFrame) -> DataFrame:
    """One FX tick per named market of each snapshot whose last price is decimal text.

    The price is rounded half away from zero to 3 places on its exact decimal
    value; the tick time is the fetch time cut to whole seconds.
    """
    ticks = _fx_ticks(fx_bodies(snapshots).select("fetched_at", F.explode("symbols").alias("k", "m")))
    return ticks.dropna(how="any", subset=["wallex_symbol", "wallex_base", "wallex_quote"])


def fx_pair_ticks(snapshots: DataFrame, market: str = "USDTTMN") -> DataFrame:
    """The FX tick of one market (USDT/TMN) in each usable snapshot, with its fetch time."""
    return _fx_ticks(fx_bodies(snapshots).select("fetched_at", F.element_at("symbols", F.lit(market)).alias("m")))


def fx_pair_messages(snapshots: DataFrame, market: str = "USDTTMN") -> DataFrame:
    """Keyed FX-topic messages of one market (USDT/TMN) per usable snapshot."""
    ticks = fx_pair_ticks(snapshots, market)
    return ticks.select(*FX_FIELDS, *fx_message_columns(ticks))


def direct_prices(snapshots: DataFrame, quote: str = "TMN", via: str = "USDT") -> DataFrame:
    """Each asset's own price in ``quote`` beside the price of ``via`` in the same snapshot."""
    market = lambda m: F.struct(json_text(m["baseAsset"]).alias("base"), json_text(m["quoteAsset"]).alias("quote"),
                                json_text(m["symbol"]).alias("symbol"),
                                round_half_away(decimal_text(json_text(m["stats"]["lastPrice"])), 3).alias("price"))
    priced = F.filter(F.transform(F.map_values("symbols"), market),
                      lambda m: m["symbol"].isNotNull() & (m["quote"] == quote) & (m["price"] > 0))
    rows = fx_bodies(snapshots).select(F.date_trunc("second", "fetched_at").alias("at"), priced.alias("priced"))
    rate = F.get(F.filter("priced", lambda m: m["base"] == via), F.lit(0))["price"]
    return (rows.select("at", rate.alias("via_price"), F.explode("priced").alias("m"))
            .where(F.col("via_price").isNotNull() & (F.col("m.base") != via))
            .select("at", F.col("m.base").alias("asset"), F.col("m.price").alias("direct_price"), "via_price"))


def fx_spreads(snapshots: DataFrame) -> DataFrame:
    """Bid/ask spread, relative to the middle price, per FX market and hour of the fetch."""
    quotes = (fx_bodies(snapshots).select("fetched_at", F.explode("symbols").alias("k", "m"))
              .select(json_text("m.symbol").alias("wallex_symbol"), F.date_trunc("hour", "fetched_at").alias("hour"),
                      decimal_double(json_text("m.stats.bidPrice")).alias("bid"),
                      decimal_double(json_text("m.stats.askPrice")).alias("ask"))
              .where(F.col("wallex_symbol").isNotNull() & (F.col("bid") > 0) & (F.col("ask") > 0)))
    spread = (F.col("ask") - F.col("bid")) / ((F.col("ask") + F.col("bid")) / 2)
    return quotes.groupBy("wallex_symbol", "hour").agg(
        F.count("*").alias("n_quotes"), F.avg(spread).alias("avg_spread"), F.max(spread).alias("max_spread"))


def listing_totals(snapshots: DataFrame) -> DataFrame:
    """Listing count, priced count and total USDT cap of each usable listing snapshot."""
    caps = F.filter(F.transform("data", lambda x: x["quote"]["USDT"]["market_cap"]), lambda c: c.isNotNull())
    return listing_bodies(snapshots).select(
        "fetched_at", F.size("data").cast("int").alias("n_listed"), F.size(caps).cast("int").alias("n_priced"),
        F.when(F.size(caps) > 0, F.aggregate(caps, F.lit(0.0), lambda acc, c: acc + c)).alias("total_market_cap"))


def rank_history(snapshots: DataFrame) -> DataFrame:
    """Best and worst rank and appearance count per listed symbol and UTC day."""
    listings = (listing_bodies(snapshots).select(F.to_date("fetched_at").alias("day"), F.explode("data").alias("l"))
                .select(json_text("l.symbol").alias("symbol"), "day", "l.cmc_rank"))
    return (listings.dropna(how="any", subset=["symbol", "cmc_rank"]).groupBy("symbol", "day")
            .agg(F.min("cmc_rank").cast("int").alias("best_rank"), F.max("cmc_rank").cast("int").alias("worst_rank"),
                 F.count(F.lit(1)).alias("appearances")))


def fetch_outcomes(listings: DataFrame, fx: DataFrame) -> DataFrame:
    """Per source and fetch hour: fetches that were usable, HTTP errors, or unusable bodies."""
    def outcome(df: DataFrame, source: str, usable) -> DataFrame:
        kind = (F.when(F.col("status") != 200, "http_error")
                .when(usable, "ok").otherwise("bad_body"))
        return df.select(F.lit(source).alias("source"), F.date_trunc("hour", "fetched_at").alias("hour"),
                         kind.alias("kind"))

    both = (outcome(listings, "listing", json_object("body", LISTINGS_BODY.simpleString())[0]["data"].isNotNull())
            .unionByName(outcome(fx, "fx", json_object("body", FX_BODY.simpleString())[0]["result"]["symbols"].isNotNull())))
    return (both.groupBy("source", "hour")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count(F.when(F.col("kind") == "ok", True)).alias("n_ok"),
                 F.count(F.when(F.col("kind") == "http_error", True)).alias("n_http_error"),
                 F.count(F.when(F.col("kind") == "bad_body", True)).alias("n_bad_body")))
