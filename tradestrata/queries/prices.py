"""Price series, risk metrics and price anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from tradestrata.analytics import anomalies, prices
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries.shared_sql import BRONZE_CTE, HAS_SIDE, QUOTES_CTE
from tradestrata.queries.workspace import bronze_trades

_CLOSES_CTE = f"""{QUOTES_CTE}, closes AS (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) AS price_ratio FROM (
        SELECT symbol, timestamp::DATE AS day, last(price ORDER BY timestamp, price) AS close
        FROM quotes GROUP BY ALL
    )
)"""


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.compute_daily_closes(bronze_trades(spark, data_dir))


DAILY_BARS_SQL = f"""
    WITH {QUOTES_CTE}
    SELECT symbol, timestamp::DATE AS day, first(price ORDER BY timestamp, price) AS open,
           max(price) AS high, min(price) AS low, last(price ORDER BY timestamp, price) AS close,
           count(*) AS trades, sum(price) AS turnover
    FROM quotes GROUP BY ALL
"""


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of daily open, high, low and close prices."""
    bars_df = prices.daily_bars(bronze_trades(spark, data_dir))
    return Lakehouse.in_scratch(spark).store(bars_df, "gold", "daily_bars")


MOVING_AVERAGES_SQL = f"""
    WITH {_CLOSES_CTE}
    SELECT symbol, today.day, today.close,
           avg(past.close) FILTER (today.day - past.day < 7) AS average_7,
           avg(past.close) AS average_30, count(*) AS closes_30
    FROM closes AS today JOIN closes AS past USING (symbol)
    WHERE today.day - past.day BETWEEN 0 AND 29 GROUP BY ALL
"""


def moving_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day and 30-day moving averages of each symbol's closing price."""
    return prices.compute_moving_averages(_load_daily_closes(spark, data_dir))


SMOOTHED_PRICES_SQL = f"""
    WITH {_CLOSES_CTE}
    SELECT symbol, day, close,
           list_reduce(history, lambda mean, x: 2 / 13 * x + 11 / 13 * mean) AS fast,
           list_reduce(history, lambda mean, x: 2 / 27 * x + 25 / 27 * mean) AS slow
    FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY day) AS history FROM closes)
"""


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's closing price."""
    return prices.with_exponential_averages(_load_daily_closes(spark, data_dir))


SYMBOL_RISK_SQL = f"""
    WITH {_CLOSES_CTE}
    SELECT symbol, count(*) AS traded_days, stddev_samp(ln(price_ratio)) AS volatility,
           min(of_peak) AS trough_ratio, first(day ORDER BY of_peak, day) AS trough_day
    FROM (
        SELECT *, close / max(close) OVER (PARTITION BY symbol ORDER BY day) AS of_peak FROM closes
    )
    GROUP BY symbol
"""


def symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility and maximum drawdown."""
    return prices.compute_risk_metrics(_load_daily_closes(spark, data_dir))


TOP_MOVERS_SQL = f"""
    WITH {_CLOSES_CTE}
    SELECT day, 'gain' AS direction,
           (row_number() OVER (PARTITION BY day ORDER BY price_ratio DESC, symbol))::INT AS place,
           symbol, close, price_ratio
    FROM closes WHERE price_ratio > 1 QUALIFY place <= 5
    UNION ALL
    SELECT day, 'loss',
           (row_number() OVER (PARTITION BY day ORDER BY price_ratio, symbol))::INT AS place,
           symbol, close, price_ratio
    FROM closes WHERE price_ratio < 1 QUALIFY place <= 5
"""


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's five biggest gainers and losers."""
    return prices.rank_top_movers(_load_daily_closes(spark, data_dir))


RETURN_CORRELATION_SQL = f"""
    WITH {_CLOSES_CTE}, moves AS (
        SELECT symbol, day, ln(price_ratio) AS gain FROM closes WHERE price_ratio IS NOT NULL
    )
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
           CASE WHEN min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)
                THEN corr(a.gain, b.gain) END AS correlation
    FROM moves AS a JOIN moves AS b ON a.day = b.day AND a.symbol < b.symbol
    GROUP BY 1, 2 HAVING common_days >= 10
"""


def symbol_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily log returns between symbols."""
    return prices.compute_return_correlation(_load_daily_closes(spark, data_dir))


TREND_FIT_SQL = f"""
    WITH {_CLOSES_CTE}
    SELECT symbol, count(*) AS traded_days, max(day) AS last_day,
           exp(regr_slope(ln(close), x)) AS daily_factor,
           exp(regr_intercept(ln(close), x)) AS projected_price
    FROM (SELECT *, day - max(day) OVER (PARTITION BY symbol) - 7 AS x FROM closes)
    GROUP BY symbol HAVING traded_days >= 10
"""


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend to each symbol's closing prices and project it one week ahead."""
    return prices.fit_trend(_load_daily_closes(spark, data_dir))


PRICE_HISTOGRAM_SQL = f"""
    SELECT *, trades / sum(trades) OVER (PARTITION BY exchange, operation) AS trade_share FROM (
        SELECT exchange, operation,
               CASE WHEN NOT isfinite(price) OR price < 0 THEN NULL WHEN price >= 2000 THEN 2000
                    ELSE (floor(price / 50) * 50)::INT END AS price_from,
               count(*) AS trades
        FROM bronze_trades WHERE {HAS_SIDE} GROUP BY ALL
    )
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price distribution per exchange and side."""
    return prices.histogram(bronze_trades(spark, data_dir))


PRICE_ANOMALIES_SQL = f"""
    WITH {BRONZE_CTE}
    SELECT *, (price - avg(price) OVER peers) / stddev_samp(price) OVER peers AS z_score
    FROM bronze WHERE symbol IS NOT NULL AND isfinite(price)
    WINDOW peers AS (PARTITION BY symbol)
    QUALIFY min(price) OVER peers < max(price) OVER peers AND abs(z_score) > 3
"""


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced more than three standard deviations from their symbol's mean."""
    trades_df = bronze_trades(spark, data_dir)
    return anomalies.find_z_score_outliers(trades_df, history=trades_df)


ROBUST_OUTLIERS_SQL = f"""
    WITH {QUOTES_CTE}
    SELECT *, median(abs(price - median_price)) OVER peers AS median_deviation FROM (
        SELECT *, median(price) OVER (PARTITION BY symbol, date_trunc('week', timestamp))
            AS median_price
        FROM quotes
    )
    WINDOW peers AS (PARTITION BY symbol, date_trunc('week', timestamp))
    QUALIFY count(*) OVER peers >= 5 AND median_deviation > 0
        AND abs(price - median_price) > 6 * median_deviation
"""


def robust_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely price errors using the median absolute deviation per symbol and week."""
    return anomalies.far_from_weekly_median(bronze_trades(spark, data_dir))


CROSS_EXCHANGE_GAPS_SQL = f"""
    WITH {QUOTES_CTE}, numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM quotes)
    SELECT own.operation_id, own.symbol, own.exchange, own.timestamp, own.price,
           other.exchange AS other_exchange, other.timestamp AS other_timestamp,
           other.price AS other_price
    FROM numbered AS own
    JOIN (SELECT *, timestamp::DATE + unnest([0, 1]) AS day FROM quotes) AS other
    ON own.symbol = other.symbol AND own.timestamp::DATE = other.day
        AND own.exchange <> other.exchange AND other.timestamp < own.timestamp
        AND other.timestamp >= own.timestamp - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY own.line ORDER BY other.timestamp DESC, other.price DESC, other.exchange DESC
    ) = 1 AND (own.price / other.price > 1.02 OR own.price / other.price < 0.98)
"""


def cross_exchange_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced more than 2% from their symbol's previous trade on another exchange."""
    return anomalies.cross_exchange_gaps(bronze_trades(spark, data_dir))
