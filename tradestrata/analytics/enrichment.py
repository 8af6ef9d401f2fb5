"""Trade enrichment from the symbol and exchange lookup tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead

from tradestrata.functions.times import SECONDS_PER_MINUTE, add_seconds, utc_day
from tradestrata.operators.skew import broadcast_if_small
from tradestrata.operators.upsert import latest_per_key


def local_time() -> Column:
    """Shift the trade timestamp by ``utc_offset_minutes`` so UTC functions return local time."""
    return add_seconds(
        "timestamp", col("utc_offset_minutes").cast("long") * SECONDS_PER_MINUTE
    )


def with_listing(df: DataFrame, listings: DataFrame, as_of_date: Column) -> DataFrame:
    """Add the ``company_name`` and ``sector`` of each row's symbol as of the given date.

    Listings are first converted to non-overlapping validity periods, so the join cannot fan out.
    """
    next_start = lead("valid_from").over(
        Window.partitionBy("symbol").orderBy("valid_from")
    )
    periods = latest_per_key(listings, ["symbol", "valid_from"], ["listing_id"]).select(
        col("symbol").alias("listed_symbol"),
        "valid_from",
        next_start.alias("valid_before"),
        "company_name",
        "sector",
    )
    join_condition = (
        (col("symbol") == col("listed_symbol"))
        & (as_of_date >= col("valid_from"))
        & (col("valid_before").isNull() | (as_of_date < col("valid_before")))
    )
    joined = df.join(broadcast_if_small(periods), join_condition, "left")
    return joined.select(*df.columns, "company_name", "sector")


def enrich(
    trades: DataFrame, listings: DataFrame, exchange_info: DataFrame
) -> DataFrame:
    """Add each trade's company and sector as of its UTC date, its exchange area and local date."""
    exchanges = broadcast_if_small(
        exchange_info.select("exchange", "area", "utc_offset_minutes")
    )
    enriched = with_listing(trades, listings, utc_day("timestamp"))
    return enriched.join(exchanges, "exchange", "left").select(
        *enriched.columns, "area", utc_day(local_time()).alias("local_date")
    )
