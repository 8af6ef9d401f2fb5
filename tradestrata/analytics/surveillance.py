"""Detection of coordinated trading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tradestrata.functions.times import utc_day
from tradestrata.functions.trades import all_not_null, has_side, is_quote, is_sale
from tradestrata.operators.graph import connected_components
from tradestrata.operators.similarity import find_similar_sets
from tradestrata.operators.skew import join_lookup
from tradestrata.sources.scratch import stage


def copy_traders(
    trades: DataFrame, threshold: float = 0.7, min_moves: int = 5
) -> DataFrame:
    """Find trader pairs with similar sets of moves, where a move is (symbol, UTC day, side)."""
    moves = trades.filter(
        all_not_null("person_name", "symbol", "timestamp") & has_side()
    ).select(
        col("person_name").alias("owner"),
        struct("symbol", utc_day("timestamp").alias("day"), "operation").alias("item"),
    )
    pairs = find_similar_sets(moves, threshold, min_moves)
    return pairs.toDF("person_a", "person_b", "shared_moves", "similarity")


def trader_rings(trades: DataFrame) -> DataFrame:
    """Find rings: connected components of traders who were counterparties in two or more deals.

    A deal is keyed by symbol, exchange, timestamp and price. A ring's id is its first member's name.

    Two linked traders and their two deals form a 4-cycle. Each cycle is searched only from its
    highest-degree vertex (Chiba and Nishizeki, 1985). This finds every link without enumerating
    all trader pairs of a high-degree deal or all deal pairs of a high-degree trader.
    """
    participants = _get_deal_participants(trades)
    edges = _build_edges_from_traders(participants).union(
        _build_edges_from_deals(participants)
    )
    members = connected_components(edges).toDF("person_name", "ring")
    sizes = members.groupBy("ring").agg(count("*").alias("ring_size"))
    return join_lookup(members, sizes, ["ring"]).select(
        "person_name", "ring", "ring_size"
    )


def _get_deal_participants(trades: DataFrame) -> DataFrame:
    """Return each two-sided deal's buyers and sellers; ``trader`` and ``deal`` sort by degree."""
    deal_key = ["symbol", "exchange", "timestamp", "price"]
    sides = trades.filter(
        all_not_null("person_name", "exchange") & is_quote() & has_side()
    ).select(col("person_name").alias("name"), is_sale().alias("sells"), *deal_key)
    deals = (
        sides.groupBy(*deal_key)
        .agg(count("*").alias("size"), count_if("sells").alias("sales"))
        .filter("sales > 0 AND sales < size")
    )
    participants = stage(
        join_lookup(sides, deals, deal_key)
        .select("name", "sells", struct("size", *deal_key).alias("deal"))
        .distinct()
    )
    trader_degrees = (
        participants.groupBy("name").agg(count("*").alias("size")).filter("size > 1")
    )
    return join_lookup(participants, trader_degrees, ["name"]).select(
        struct("size", "name").alias("trader"), "sells", "deal"
    )


def _build_edges_from_traders(participants: DataFrame) -> DataFrame:
    """Build counterparty edges for the 4-cycles whose highest-degree vertex is a trader."""
    counterparties = participants.select("trader", ~col("sells"), "deal").toDF(
        "other", "sells", "deal"
    )
    return (
        participants.filter("trader.size >= deal.size")
        .join(counterparties, ["deal", "sells"])
        .filter("other < trader")
        .groupBy(col("trader.name").alias("one"), col("other.name").alias("other"))
        .agg((F.min("deal") != F.max("deal")).alias("met_twice"))
        .filter("met_twice")
        .select("one", "other")
    )


def _build_edges_from_deals(participants: DataFrame) -> DataFrame:
    """Build counterparty edges for the 4-cycles whose highest-degree vertex is a deal.

    Traders in both deals are grouped by whether they stayed on the same side. Each group is a
    complete bipartite graph, so linking to one representative per side preserves connectivity.
    """
    group_key = ["deal", "second_deal", "kept_side"]
    deal_pairs = (
        participants.filter("deal.size > trader.size")
        .join(participants.toDF("trader", "sells_again", "second_deal"), "trader")
        .filter("second_deal < deal")
        .withColumn("kept_side", col("sells") == col("sells_again"))
    )
    name = col("trader.name")
    is_seller = col("sells")
    representatives = deal_pairs.groupBy(*group_key).agg(
        F.min(when(is_seller, name)).alias("seller"),
        F.min(when(~is_seller, name)).alias("buyer"),
    )
    counterparty = when(is_seller, col("buyer")).otherwise(col("seller"))
    two_sided = representatives.filter(all_not_null("seller", "buyer"))
    return join_lookup(deal_pairs, two_sided, group_key).select(name, counterparty)
