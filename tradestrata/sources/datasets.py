"""Readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata import schemas

INPUT_SCHEMAS = {
    "trade_outbox": schemas.OUTBOX_SCHEMA,
    "trade_messages": schemas.MESSAGE_SCHEMA,
    "trade_feed": schemas.FEED_SCHEMA,
    "bronze_trades": schemas.TRADE_SCHEMA,
    "silver_sales": schemas.TRADE_SCHEMA,
    "silver_purchases": schemas.TRADE_SCHEMA,
    "exchange_info": schemas.EXCHANGE_INFO_SCHEMA,
    "listings": schemas.LISTING_SCHEMA,
    "trade_reviews": schemas.REVIEW_SCHEMA,
}


def get_input_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of an input table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def load_silver(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both silver tables, keyed by trade side."""
    return {side: load(spark, data_dir, f"silver_{side}") for side in schemas.SIDES}
