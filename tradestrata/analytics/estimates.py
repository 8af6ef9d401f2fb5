"""Sketch-based aggregations for low-latency dashboard tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tradestrata.functions.prices import is_finite
from tradestrata.functions.times import utc_day, utc_month
from tradestrata.functions.trades import all_not_null
from tradestrata.operators.skew import count_rows_per_bucket, key_bucket

# 2^14 HyperLogLog registers take 8 KiB and have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_distinct_traders(trades: DataFrame) -> DataFrame:
    """Count trades and estimate distinct traders and operations per exchange and month."""
    return (
        trades.filter(all_not_null("timestamp"))
        .groupBy("exchange", utc_month("timestamp").alias("month"))
        .agg(
            count("*").alias("trades"),
            hll_sketch_estimate(_build_hll_sketch("person_name")).alias("traders"),
            hll_sketch_estimate(_build_hll_sketch("operation_id")).alias("operations"),
        )
    )


def build_daily_trader_sketches(trades: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the traders on each UTC day."""
    valid_trades = trades.filter(all_not_null("person_name", "timestamp"))
    per_day = valid_trades.groupBy(utc_day("timestamp").alias("day"))
    return per_day.agg(_build_hll_sketch("person_name").alias("sketch"))


def estimate_rolling_traders(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct traders over rolling calendar-day windows ending on each trading day."""
    age = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            F.min(age).alias("age"),
            *(
                hll_sketch_estimate(
                    hll_union_agg(when(age < days, col("sketch")))
                ).alias(f"traders_{days}")
                for days in window_days
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def estimate_price_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate price quantiles per symbol. Each estimate is an observed price of that symbol."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trades.filter(all_not_null("symbol") & is_finite(col("price")))
        .groupBy("symbol")
        .agg(
            count("*").alias("trades"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(trades: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find the (trader, symbol) pairs with at least ``1 / inverse_support`` of all trades.

    A first pass counts rows per hash bucket. At most ``inverse_support`` buckets can reach the
    threshold, and only their pairs are shuffled and counted. The result is exact.
    """
    key_columns = ["person_name", "symbol"]
    valid_trades = trades.filter(all_not_null(*key_columns))
    hot_buckets = count_rows_per_bucket(valid_trades, key_columns).filter(
        col("load") * inverse_support >= col("total")
    )
    return (
        valid_trades.join(
            broadcast(hot_buckets), key_bucket(key_columns) == col("bucket")
        )
        .groupBy(*key_columns, "total")
        .agg(count("*").alias("trades"))
        .filter(col("trades") * inverse_support >= col("total"))
        .drop("total")
    )


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because it ignores empty strings."""
    return hll_sketch_agg(
        when(all_not_null(column), xxhash64(column)), _HLL_LG_CONFIG_K
    )
