"""Profiling, cleansing and enrichment of bronze trades."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tradestrata import schemas
from tradestrata.analytics import quality
from tradestrata.analytics.enrichment import enrich
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries.shared_sql import BRONZE_CTE, HAS_SIDE, LISTINGS_CTE
from tradestrata.queries.workspace import bronze_trades
from tradestrata.sources.datasets import load


def _lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _upper_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def _normalise_spaces_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace(raw.{column}, ' +', ' ', 'g'), ' '), '')"


UNROUTED_OPERATIONS_SQL = f"""
    SELECT exchange, operation, count(*) AS trades,
           CASE {_lower_sql("trim(operation, ' ')")}
               WHEN 'sale' THEN 'sale' WHEN 'purchase' THEN 'purchase' END AS likely_operation
    FROM bronze_trades WHERE ({HAS_SIDE}) IS NOT TRUE GROUP BY exchange, operation
"""


def unrouted_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows dropped by silver routing and identify case or whitespace mismatches."""
    return quality.unrouted_operations(bronze_trades(spark, data_dir))


CLEANSED_TRADES_SQL = f"""
    WITH {BRONZE_CTE}, cleansed AS (
        SELECT operation_id, {_normalise_spaces_sql("person_name")} AS person_name,
               {_upper_sql(_normalise_spaces_sql("symbol"))} AS symbol, timestamp,
               coalesce((
                   SELECT min(info.exchange) FROM exchange_info AS info
                   WHERE {_lower_sql("info.exchange")} = {_lower_sql(_normalise_spaces_sql("exchange"))}
               ), {_normalise_spaces_sql("exchange")}) AS exchange,
               {_upper_sql(_normalise_spaces_sql("currency"))} AS currency, price,
               {_lower_sql(_normalise_spaces_sql("operation"))} AS operation,
               [raw.person_name, raw.symbol, raw.exchange, raw.currency, raw.operation] AS texts
        FROM bronze AS raw
    )
    SELECT * EXCLUDE texts,
           texts IS DISTINCT FROM [person_name, symbol, exchange, currency, operation] AS changed
    FROM cleansed
"""


def cleanse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise case and whitespace in bronze trades and write them to a silver table."""
    exchange_info_df = load(spark, data_dir, "exchange_info")
    cleansed_df = quality.cleanse(bronze_trades(spark, data_dir), exchange_info_df)
    return Lakehouse.in_scratch(spark).store(cleansed_df, "silver", "cleansed_trades")


ENRICHED_TRADES_SQL = f"""
    WITH {BRONZE_CTE}, {LISTINGS_CTE}
    SELECT bronze.*, company_name, sector, area,
           (timestamp + to_minutes(utc_offset_minutes))::DATE AS local_date
    FROM bronze
    ASOF LEFT JOIN listed ON bronze.symbol = listed.symbol AND timestamp::DATE >= valid_from
    LEFT JOIN exchange_info ON bronze.exchange = exchange_info.exchange
"""


def enrich_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver table of trades enriched with company, sector, area and local date."""
    enriched_df = enrich(
        bronze_trades(spark, data_dir),
        load(spark, data_dir, "listings"),
        load(spark, data_dir, "exchange_info"),
    )
    return Lakehouse.in_scratch(spark).store(enriched_df, "silver", "enriched_trades")


COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{field.name}' AS column_name,
           coalesce(sum(n) FILTER (entry IS NULL), 0)::BIGINT AS null_rows,
           count(entry) AS distinct_values,
           coalesce(max(n) FILTER (entry IS NOT NULL), 0) AS top_value_rows,
           {"max(length(entry))" if field.dataType == schemas.STRING else "NULL"} AS max_length
    FROM (SELECT {field.name} AS entry, count(*) AS n FROM bronze_trades GROUP BY ALL)
    """ for field in schemas.TRADE_SCHEMA)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column for nulls, cardinality and skew."""
    return quality.column_profile(bronze_trades(spark, data_dir))


DOUBLE_BOOKINGS_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT person_name, symbol, timestamp, exchange, price, operation,
           count(DISTINCT operation_id) AS bookings, min(operation_id) AS first_id
    FROM bronze WHERE person_name IS NOT NULL AND symbol IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL HAVING bookings >= 2
"""


def double_booked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades booked more than once under different IDs."""
    return quality.double_bookings(bronze_trades(spark, data_dir))
