"""Purge trades that analysts have flagged as erroneous from every layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradestrata.functions.trades import all_not_null
from tradestrata.operators.upsert import latest_per_key
from tradestrata.plans.gold import run_gold
from tradestrata.plans.layers import Lakehouse
from tradestrata.schemas import TRADE_SCHEMA
from tradestrata.sources.scratch import stage


def find_erroneous_trades(reviews: DataFrame) -> DataFrame:
    """Return each ``operation_id`` whose latest completed review flags it as an error."""
    completed_reviews = reviews.filter(all_not_null("operation_id", "is_error"))
    latest_reviews = latest_per_key(
        completed_reviews, ["operation_id"], ["opened_at", "review_id"]
    )
    return latest_reviews.filter(col("is_error")).select("operation_id")


def run_purge(reviews: DataFrame, lakehouse: Lakehouse) -> None:
    """Delete all copies of erroneous trades from bronze and silver, then recompute gold.

    Each layer is updated in one atomic write, so a failed run loses no other rows and a rerun
    completes the purge. Bronze's history is reset because old versions still contain the trades.
    """
    spark = reviews.sparkSession
    erroneous_ids = stage(find_erroneous_trades(reviews))
    lakehouse.bronze.open(spark).delete(erroneous_ids)
    lakehouse.silver.open(spark, TRADE_SCHEMA).table.delete(erroneous_ids)
    run_gold(spark, lakehouse.gold)
