"""Mispriced trade detection, trained on analyst-labelled reviews."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from tradestrata.functions.times import utc_month, utc_week
from tradestrata.functions.trades import all_not_null, has_market_price, is_quote
from tradestrata.operators.skew import broadcast_if_small, join_lookup
from tradestrata.sources.scratch import stage

_PERIODS = {"month": utc_month, "week": utc_week}
_FEATURES = ("off_month", "off_week", "no_price", "impossible_price")

# Log distance from the median at which a price gets an anomaly score of 0.5.
_HALF_SCORE_DISTANCE = 0.25


def price_anomaly_score(price: Column, median: Column) -> Column:
    """Map the log distance between a price and a median to a score from 0 to 1."""
    squared_distance = F.pow(log(price) - log(median), 2)
    return squared_distance / (squared_distance + _HALF_SCORE_DISTANCE**2)


def estimate_median_prices(trades: DataFrame, period: str) -> DataFrame:
    """Estimate each symbol's ``<period>_median`` price per UTC ``month`` or ``week``."""
    median_bounds = percentile_approx("price", [0.4999, 0.5001], 1_000)
    return (
        trades.filter(is_quote())
        .groupBy("symbol", _PERIODS[period]("timestamp").alias(period))
        .agg((median_bounds[0] / 2 + median_bounds[1] / 2).alias(f"{period}_median"))
    )


def build_price_features(trades: DataFrame, operation_ids: DataFrame) -> DataFrame:
    """Build price anomaly features for the given ids, taking each feature's maximum per id."""
    matched_trades = join_lookup(
        trades, operation_ids.distinct(), ["operation_id"], "left_semi"
    )
    price = when(has_market_price(), col("price"))
    for period, truncate_to_period in _PERIODS.items():
        matched_trades = (
            matched_trades.withColumn(period, truncate_to_period("timestamp"))
            .join(
                broadcast_if_small(estimate_median_prices(trades, period)),
                ["symbol", period],
                "left",
            )
            .withColumn(
                f"off_{period}", price_anomaly_score(price, col(f"{period}_median"))
            )
        )
    flags = {
        "no_price": ~all_not_null("price"),
        "impossible_price": ~has_market_price(),
    }
    flagged = matched_trades.withColumns(flags)
    return flagged.groupBy("operation_id").agg(
        *(F.max(col(name).cast("double")).alias(name) for name in _FEATURES)
    )


def score_reviews(reviews: DataFrame, trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Score reviews opened at or after ``cutoff`` by logistic regression on earlier reviews."""
    features = build_price_features(trades, reviews.select("operation_id"))
    feature_lookup = features.withColumn("trade_found", lit(True))
    review_features = (
        stage(join_lookup(reviews, feature_lookup, ["operation_id"], "left"))
        .fillna({"trade_found": False, **dict.fromkeys(_FEATURES, 0.0)})
        .withColumn("features", array_to_vector(array(*_FEATURES)))
    )
    training_df = review_features.filter(
        (col("opened_at") < cutoff) & all_not_null("is_error")
    )
    scoring_df = review_features.filter(col("opened_at") >= cutoff).drop("is_error")

    class_counts = training_df.agg(
        count_if("is_error"), count_if(~col("is_error"))
    ).first()
    if not all(class_counts):
        # Training needs both classes, so fall back to a heuristic based on price distance.
        scored = scoring_df.withColumn(
            "error_score", greatest("off_month", "impossible_price")
        )
    else:
        examples = training_df.withColumn("label", col("is_error").cast("double"))
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
        scored = model.transform(scoring_df).withColumn(
            "error_score", vector_to_array("probability")[1]
        )
    return scored.select("review_id", "trade_found", "error_score")
