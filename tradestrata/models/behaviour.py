"""Unsupervised anomaly detection that ranks traders by deviation from normal behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tradestrata.functions.times import is_weekend, utc_hour, utc_month
from tradestrata.functions.trades import all_not_null, is_quote
from tradestrata.models.mispricing import estimate_median_prices
from tradestrata.operators.quantiles import value_bucket
from tradestrata.operators.skew import broadcast_if_small, number_rows_by_slice
from tradestrata.sources.scratch import checkpoint, stage

ASPECTS = ("timing", "symbols", "prices")

_SHRINKAGE_PRIOR_TRADES = 3  # Width of a time-of-day bucket, in hours.

# Trade count at which shrinkage halves a trader's score.
_HALF_TRUSTED_TRADES = 5

# Prices are bucketed by their log distance from the symbol's monthly median.
_PRICE_BAND_WIDTH = 0.25
_MAX_PRICE_BAND = 4


def unusual_traders(trades: DataFrame) -> DataFrame:
    """Return each named trader's anomaly ``score`` and rank (``place``), most anomalous first.

    For each aspect, the trader's distribution is compared with the market's by Kullback-Leibler
    divergence. Small samples diverge by chance, so each divergence is converted to a z-score among
    similarly active traders and shrunk towards zero, more strongly for fewer trades. The score is
    the L2 norm of the positive z-scores, and ``main_aspect`` names the largest. A missing time,
    symbol or price gets its own bucket.
    """
    divergences = stage(_compute_divergences(_count_trades_by_bucket(trades)))
    bucketed = divergences.withColumn("activity", floor(log2("trades")))
    peer_stats = bucketed.groupBy("activity").agg(
        *(avg(aspect).alias(f"{aspect}_mean") for aspect in ASPECTS),
        *(stddev_pop(aspect).alias(f"{aspect}_spread") for aspect in ASPECTS),
    )
    shrinkage_factor = col("trades") / (col("trades") + _HALF_TRUSTED_TRADES)
    z_scores = {
        aspect: shrinkage_factor
        * zeroifnull(
            try_divide(
                col(aspect) - col(f"{aspect}_mean"), F.round(f"{aspect}_spread", 9)
            )
        )
        for aspect in ASPECTS
    }
    l2_norm = sqrt(sum(greatest(z, lit(0.0)) ** 2 for z in z_scores.values()))
    top_aspect = greatest(
        *(
            struct(F.round(z, 6).alias("z"), lit(a).alias("name"))
            for a, z in z_scores.items()
        )
    )
    scored = bucketed.join(broadcast_if_small(peer_stats), "activity").select(
        "person_name",
        "trades",
        F.round(l2_norm, 6).alias("score"),
        top_aspect["name"].alias("main_aspect"),
        *(F.round(z, 6).alias(f"{aspect}_score") for aspect, z in z_scores.items()),
    )
    order_by = [desc("score"), "person_name"]
    ranked = number_rows_by_slice(
        scored, [], order_by, -value_bucket(col("score")), "place"
    )
    return ranked.select("place", *scored.columns)


def _count_trades_by_bucket(trades: DataFrame) -> DataFrame:
    """Count each trader's trades per bucket (``habit``): a time slot, symbol or price band."""
    price_band = F.round((log("price") - log("month_median")) / _PRICE_BAND_WIDTH)
    clipped_band = greatest(
        least(price_band, lit(_MAX_PRICE_BAND)), lit(-_MAX_PRICE_BAND)
    ).cast("int")
    time_slot = floor(utc_hour("timestamp") / _SHRINKAGE_PRIOR_TRADES)
    return (
        trades.filter(all_not_null("person_name"))
        .withColumn("month", utc_month("timestamp"))
        .join(
            broadcast_if_small(estimate_median_prices(trades, "month")),
            ["symbol", "month"],
            "left",
        )
        .select(
            "person_name",
            concat_ws(" ", is_weekend("timestamp"), time_slot).alias("timing"),
            coalesce("symbol", lit("")).alias("symbols"),
            when(is_quote(), clipped_band.cast("string"))
            .otherwise("none")
            .alias("prices"),
        )
        .unpivot("person_name", list(ASPECTS), "aspect", "habit")
        .groupBy("person_name", "aspect", "habit")
        .count()
    )


def _compute_divergences(bucket_counts: DataFrame) -> DataFrame:
    """Return each trader's trade count and per-aspect KL divergence from the market."""
    bucket_counts = stage(bucket_counts)
    market_counts = checkpoint(
        bucket_counts.groupBy("aspect", "habit").agg(F.sum("count").alias("in_market"))
    )
    market_total = (market_counts.agg(F.sum("in_market")).first()[0] or 0) / len(
        ASPECTS
    )
    trader_total = F.sum("count") / len(ASPECTS)
    weighted_log_ratio = col("count") * log(col("count") / col("in_market"))

    def kl_divergence(aspect: str) -> Column:
        log_ratio_sum = F.sum(when(col("aspect") == aspect, weighted_log_ratio))
        return (log_ratio_sum / trader_total + log(market_total / trader_total)).alias(
            aspect
        )

    return (
        bucket_counts.join(broadcast_if_small(market_counts), ["aspect", "habit"])
        .groupBy("person_name")
        .agg(trader_total.cast("long").alias("trades"), *map(kl_divergence, ASPECTS))
    )
