"""Approximate aggregates and samples for fast dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata.analytics import estimates
from tradestrata.operators.sampling import sample_per_group
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries.workspace import bronze_trades


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trader and operation counts per exchange and month."""
    return estimates.estimate_distinct_traders(bronze_trades(spark, data_dir))


def approx_rolling_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and monthly active traders."""
    sketches = estimates.build_daily_trader_sketches(bronze_trades(spark, data_dir))
    stored_sketches = Lakehouse.in_scratch(spark).store(
        sketches, "gold", "daily_trader_sketches"
    )
    return estimates.estimate_rolling_traders(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's median price and price range."""
    return estimates.estimate_price_quantiles(bronze_trades(spark, data_dir))


HEAVY_HITTERS_SQL = """
    SELECT person_name, symbol, count(*) AS trades FROM bronze_trades
    WHERE person_name IS NOT NULL AND symbol IS NOT NULL GROUP BY person_name, symbol
    QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (trader, symbol) pairs that account for at least 0.1% of all trades."""
    return estimates.find_heavy_hitters(bronze_trades(spark, data_dir))


def dashboard_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 500
) -> DataFrame:
    """Draw a weighted sample of each exchange's trades, for scatter plots and exploration."""
    return sample_per_group(bronze_trades(spark, data_dir), "exchange", sample_size)
