"""Behavioural segmentation of traders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, exp, lit, log, stddev_pop

from tradestrata.functions.trades import (
    all_not_null,
    has_market_price,
    has_side,
    is_purchase,
)
from tradestrata.sources.scratch import stage

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_trader_profiles(trades: DataFrame, min_trades: int = 5) -> DataFrame:
    """Return each trader's trade count, purchase share and geometric mean price."""
    return (
        trades.filter(all_not_null("person_name") & has_market_price() & has_side())
        .groupBy("person_name")
        .agg(
            count("*").alias("trades"),
            (count_if(is_purchase()) / count("*")).alias("purchase_share"),
            exp(avg(log("price"))).alias("typical_price"),
        )
        .filter(F.col("trades") >= min_trades)
    )


def trader_segments(trades: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster `build_trader_profiles` output by k-means on activity, purchase share and price."""
    profiles = stage(build_trader_profiles(trades).sortWithinPartitions("person_name"))
    features = [log("trades"), F.col("purchase_share"), log("typical_price")]
    feature_stats = profiles.agg(
        *(array(avg(col), stddev_pop(col)) for col in features)
    ).first()
    if all((stddev or 0) <= _MIN_STDDEV for _, stddev in feature_stats):
        return profiles.withColumn("segment", lit(0))
    scaled_features = array(
        *(
            _standardise(col, *stats)
            for col, stats in zip(features, feature_stats, strict=True)
        )
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    return (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
