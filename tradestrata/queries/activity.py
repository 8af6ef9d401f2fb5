"""Dashboard queries for trading volume by exchange and time period."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata.analytics import activity
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries.shared_sql import (
    BRONZE_CTE,
    HAS_SIDE,
    LISTINGS_CTE,
    HAS_VALID_PRICE,
    QUOTES_CTE,
)
from tradestrata.queries.workspace import bronze_trades
from tradestrata.sources.datasets import load

_DAILY_VOLUME_CTE = f"""{BRONZE_CTE}, volume AS (
    SELECT exchange, timestamp::DATE AS day, count(*) AS trades FROM bronze
    WHERE exchange IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)"""

TRADE_TRENDS_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT *, lag(day) OVER days AS previous_day, trades - lag(trades) OVER days AS trades_change,
           mean_price / nullif(lag(mean_price) OVER days, 0) AS price_ratio
    FROM (
        SELECT exchange, timestamp::DATE AS day, count(*) AS trades,
               avg(price) FILTER (isfinite(price)) AS mean_price
        FROM bronze WHERE timestamp IS NOT NULL GROUP BY ALL
    )
    WINDOW days AS (PARTITION BY exchange ORDER BY day)
"""


def trade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exchange's daily trade count and mean price with its previous trading day."""
    return activity.trade_trends(bronze_trades(spark, data_dir))


TRADE_PATTERNS_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT exchange, hour(timestamp)::INT AS hour_of_day,
           count(*) FILTER (operation = 'sale') AS sales,
           count(*) FILTER (operation = 'purchase') AS purchases,
           purchases / (sales + purchases) AS purchase_share
    FROM bronze WHERE timestamp IS NOT NULL AND {HAS_SIDE} GROUP BY 1, 2
"""


def trade_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale and purchase counts and the purchase share per exchange and hour of day."""
    return activity.trade_patterns(bronze_trades(spark, data_dir))


SILENT_DAYS_SQL = f"""
    WITH {_DAILY_VOLUME_CTE}
    SELECT exchange, day + 1 AS first_day,
           lead(day) OVER (PARTITION BY exchange ORDER BY day) - 1 AS last_day,
           last_day - day AS silent_days
    FROM volume QUALIFY silent_days >= 1
"""


def exchange_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an exchange reported no trades."""
    return activity.silent_days(bronze_trades(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
    WITH {_DAILY_VOLUME_CTE}
    SELECT exchange, today.day, today.trades,
           coalesce(sum(past.trades) FILTER (past.day >= today.day - 28), 0) / 28 AS baseline
    FROM volume AS today JOIN volume AS past USING (exchange) WHERE past.day < today.day
    GROUP BY 1, 2, 3
    HAVING min(past.day) <= today.day - 28 AND today.trades >= 10
        AND 28 * today.trades > 3 * (28 * baseline)::BIGINT
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an exchange's volume far exceeded its trailing 28-day average."""
    return activity.volume_spikes(bronze_trades(spark, data_dir))


OFF_HOURS_SQL = f"""
    WITH {BRONZE_CTE}, shifted AS (
        SELECT *, timestamp + to_minutes(utc_offset_minutes) AS clock,
               60 * hour(clock) + minute(clock) AS minute_of_day,
               minute_of_day >= opens_minute AND minute_of_day < closes_minute AS is_open
        FROM bronze JOIN exchange_info USING (exchange)
        WHERE clock IS NOT NULL AND opens_minute IS NOT NULL AND closes_minute IS NOT NULL
    )
    SELECT exchange, date_trunc('month', clock)::DATE AS month, count(*) AS trades,
           count(*) FILTER (isodow(clock) >= 6) AS weekend_trades,
           count(*) FILTER (isodow(clock) < 6 AND NOT is_open) AS off_hours_trades
    FROM shifted GROUP BY ALL
"""


def off_hours_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades made on weekends or outside an exchange's local trading hours."""
    exchange_info = load(spark, data_dir, "exchange_info")
    return activity.count_off_hours_trades(
        bronze_trades(spark, data_dir), exchange_info
    )


TURNOVER_CUBE_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT grouping(month, exchange, operation)::INT AS level, month, exchange, operation,
           count(*) AS trades, count(DISTINCT person_name) AS traders,
           coalesce(sum(price) FILTER ({HAS_VALID_PRICE}), 0) AS turnover
    FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month FROM bronze WHERE {HAS_SIDE})
    GROUP BY CUBE (month, exchange, operation) HAVING trades > 0
"""


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gold cube that aggregates turnover by month, exchange and side."""
    cube = activity.turnover_cube(bronze_trades(spark, data_dir))
    return Lakehouse.in_scratch(spark).store(cube, "gold", "turnover_cube")


SECTOR_SHARE_SQL = f"""
    WITH {QUOTES_CTE}, {LISTINGS_CTE}
    SELECT *, turnover / sum(turnover) OVER (PARTITION BY month) AS turnover_share FROM (
        SELECT date_trunc('month', timestamp)::DATE AS month, sector, count(*) AS trades,
               sum(price) AS turnover
        FROM quotes
        ASOF LEFT JOIN listed ON quotes.symbol = listed.symbol AND timestamp::DATE >= valid_from
        GROUP BY ALL
    )
"""


def sector_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of monthly turnover."""
    listings = load(spark, data_dir, "listings")
    return activity.compute_sector_monthly_share(
        bronze_trades(spark, data_dir), listings
    )


TOP_SYMBOLS_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT exchange, month, (row_number() OVER (tile ORDER BY trades DESC, symbol))::INT AS place,
           symbol, trades, trades / sum(trades) OVER tile AS trade_share
    FROM (
        SELECT exchange, date_trunc('month', timestamp)::DATE AS month, symbol, count(*) AS trades
        FROM bronze WHERE symbol IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
    )
    WINDOW tile AS (PARTITION BY exchange, month) QUALIFY place <= 10
"""


def top_symbols_per_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most traded symbols per exchange and month."""
    return activity.top_symbols(bronze_trades(spark, data_dir))
