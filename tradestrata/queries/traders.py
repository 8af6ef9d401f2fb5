"""Trader queries: activity, positions, realized gains and coordinated trading."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata.analytics import surveillance, traders
from tradestrata.queries.shared_sql import (
    BRONZE_CTE,
    HAS_SIDE,
    HAS_VALID_PRICE,
    QUOTES_CTE,
)
from tradestrata.queries.workspace import bronze_trades

TOP_TRADERS_SQL = f"""
    WITH named AS (SELECT * FROM bronze_trades WHERE person_name IS NOT NULL AND {HAS_SIDE})
    SELECT (row_number() OVER (ORDER BY trades DESC, person_name))::INT AS place, *, (
        SELECT symbol FROM named WHERE named.person_name = totals.person_name AND symbol IS NOT NULL
        GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
    ) AS top_symbol
    FROM (
        SELECT person_name, count(*) AS trades,
               coalesce(sum(price) FILTER ({HAS_VALID_PRICE}), 0) AS turnover,
               count(DISTINCT symbol) AS symbols
        FROM named GROUP BY person_name
    ) AS totals
    QUALIFY place <= 100
"""


def top_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 traders by trade count, with their turnover and most traded symbol."""
    return traders.top_traders(bronze_trades(spark, data_dir))


POSITIONS_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT *, (sum(bought - sold) OVER (PARTITION BY person_name, symbol ORDER BY day))::BIGINT
        AS net_position
    FROM (
        SELECT person_name, symbol, timestamp::DATE AS day,
               count(*) FILTER (operation = 'purchase') AS bought,
               count(*) FILTER (operation = 'sale') AS sold
        FROM bronze
        WHERE person_name IS NOT NULL AND symbol IS NOT NULL AND day IS NOT NULL AND {HAS_SIDE}
        GROUP BY ALL
    )
"""


def trader_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running net position per trader and symbol."""
    return traders.positions(bronze_trades(spark, data_dir))


REALIZED_GAINS_SQL = f"""
    WITH {QUOTES_CTE}, lots AS (
        SELECT *, row_number() OVER (
            PARTITION BY person_name, symbol, operation ORDER BY timestamp, price
        ) AS lot
        FROM quotes
    )
    SELECT person_name, symbol, lot, bought.timestamp AS bought_at, sold.timestamp AS sold_at,
           sold.price - bought.price AS gain, sold_at < bought_at AS short_sale
    FROM lots AS bought JOIN lots AS sold USING (person_name, symbol, lot)
    WHERE bought.operation = 'purchase' AND sold.operation = 'sale'
"""


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchases to sales in FIFO order and compute the gain on each closed position."""
    return traders.realized_gains(bronze_trades(spark, data_dir))


COHORTS_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT *, active_traders / first(active_traders) OVER (
        PARTITION BY cohort_month ORDER BY months_since
    ) AS retention
    FROM (
        SELECT date_trunc('month', debut)::DATE AS cohort_month,
               date_diff('month', debut, timestamp)::INT AS months_since,
               count(DISTINCT person_name) AS active_traders
        FROM (SELECT *, min(timestamp) OVER (PARTITION BY person_name) AS debut FROM bronze)
        WHERE person_name IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
    )
"""


def trader_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, grouping traders by the month of their first trade."""
    return traders.cohorts(bronze_trades(spark, data_dir))


def symbol_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by how strongly traders tend to switch to them from other symbols."""
    return traders.symbol_flow_rank(bronze_trades(spark, data_dir))


def copy_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of traders with near-identical trading activity."""
    return surveillance.copy_traders(bronze_trades(spark, data_dir))


TRADER_GROUPS_SQL = f"""
    WITH RECURSIVE {QUOTES_CTE}, sides AS (SELECT * FROM quotes WHERE {HAS_SIDE}), links AS (
        SELECT a.person_name AS one, b.person_name AS other
        FROM sides AS a JOIN sides AS b USING (symbol, exchange, timestamp, price)
        WHERE a.operation <> b.operation AND a.person_name <> b.person_name
        GROUP BY 1, 2 HAVING count(DISTINCT (symbol, exchange, timestamp, price)) >= 2
    ), reach AS (
        SELECT one AS person_name, one AS reached FROM links
        UNION SELECT other, reached FROM reach JOIN links ON one = person_name WHERE reached < other
    )
    SELECT *, count(*) OVER (PARTITION BY ring) AS ring_size
    FROM (SELECT person_name, min(reached) AS ring FROM reach GROUP BY person_name)
"""


def find_trader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of traders who repeatedly take opposite sides of identical trades."""
    return surveillance.trader_rings(bronze_trades(spark, data_dir))
