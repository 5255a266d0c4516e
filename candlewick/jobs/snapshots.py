"""Jobs over landed API responses: normalising, publishing and auditing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import snapshots as S
from candlewick.operators.fx_graph import cross_rate_closure
from candlewick.operators.round_trips import best_round_trips
from candlewick.session import run_folder
from candlewick.sources.tables import read_table
from candlewick.sources.topics import publish_messages

FX_TOPIC = "market.fx"
COIN_TOPIC = "market.coins"


def normalize_fx_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every market of every usable FX snapshot as a typed FX tick at the fetch second."""
    return S.fx_market_ticks(read_table(spark, root, "fx_snapshots"))


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing and quote currency of every usable listing snapshot as a coin tick."""
    return S.normalize_listings(read_table(spark, root, "listing_snapshots"))


def fx_snapshot_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """USDT/TMN tick messages from usable FX snapshots, published to the FX topic."""
    msgs = S.fx_pair_messages(read_table(spark, root, "fx_snapshots"))
    publish_messages(msgs, target or run_folder(spark, "fx_topic"), FX_TOPIC)
    return msgs


def listing_snapshot_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """USDT coin tick messages from the first two listings of usable listing
    snapshots, published to the coin topic."""
    msgs = S.listing_messages(read_table(spark, root, "listing_snapshots"))
    publish_messages(msgs, target or run_folder(spark, "coin_topic"), COIN_TOPIC)
    return msgs


def listing_market_cap_totals(spark: SparkSession, root: str) -> DataFrame:
    """Listing count, priced count and total USDT cap of each usable listing snapshot."""
    return S.listing_totals(read_table(spark, root, "listing_snapshots"))


def coin_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst rank and appearance count per listed coin and day."""
    return S.rank_history(read_table(spark, root, "listing_snapshots"))


def snapshot_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed fetches per source and hour by outcome: usable, HTTP error, unusable body."""
    return S.fetch_outcomes(read_table(spark, root, "listing_snapshots"), read_table(spark, root, "fx_snapshots"))


def fx_cross_rate_closure(spark: SparkSession, root: str) -> DataFrame:
    """Each asset of each usable FX snapshot priced in TMN via the shortest market chain."""
    return cross_rate_closure(read_table(spark, root, "fx_snapshots"))


def fx_spread_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Bid/ask spread of each FX market per hour: where it is wide, the TMN rate is least reliable."""
    return S.fx_spreads(read_table(spark, root, "fx_snapshots"))


def fx_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """What the best round trip through three or more assets returns in each FX snapshot."""
    return best_round_trips(read_table(spark, root, "fx_snapshots"))
