"""Segmentation, forecasting and scoring models trained on bronze trades."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tradestrata.models import behaviour, forecast, mispricing, segments
from tradestrata.queries.workspace import bronze_trades
from tradestrata.sources.datasets import load

# Default cutoffs between the training period and the forecast or scoring period.
FIRST_FORECAST_DAY = date(2025, 12, 3)
SCORING_START_TIME = datetime(2025, 10, 1, tzinfo=UTC)


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traders into five segments by activity, buying bias and price level."""
    return segments.trader_segments(bronze_trades(spark, data_dir))


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast four weeks of daily volume per exchange and return it alongside the actuals."""
    return forecast.forecast_volume(bronze_trades(spark, data_dir), first_day)


def bad_trade_classifier(
    spark: SparkSession, data_dir: str, since: datetime = SCORING_START_TIME
) -> DataFrame:
    """Train a mispricing classifier on analyst labels and score the newer reviews."""
    reviews_df = load(spark, data_dir, "trade_reviews")
    return mispricing.score_reviews(reviews_df, bronze_trades(spark, data_dir), since)


def unusual_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traders by how far their timing, symbols and prices deviate from the market."""
    return behaviour.unusual_traders(bronze_trades(spark, data_dir))
