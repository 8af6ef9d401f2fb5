"""Daily prices per symbol and metrics derived from them.

Trades are first aggregated to one row per symbol and day, so a symbol's window partition is
bounded by the number of days, regardless of trade volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    lag,
    least,
    lit,
    log,
    min_by,
    regr_slope,
    row_number,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from tradestrata.functions.prices import is_finite
from tradestrata.functions.times import utc_day
from tradestrata.functions.trades import all_not_null, has_side, is_quote
from tradestrata.operators.series import exponential_averages, pairwise_correlation


def daily_bars(trades: DataFrame) -> DataFrame:
    """Compute OHLC bars per symbol and UTC day, breaking timestamp ties by price."""
    tick = struct("timestamp", "price")
    return (
        trades.filter(is_quote())
        .groupBy("symbol", utc_day("timestamp").alias("day"))
        .agg(
            F.min(tick)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(tick)["price"].alias("close"),
            count("*").alias("trades"),
            F.sum("price").alias("turnover"),
        )
    )


def compute_daily_closes(trades: DataFrame) -> DataFrame:
    """Return the closing price per symbol and UTC day, the input to the reports below."""
    return daily_bars(trades).select("symbol", "day", "close")


def compute_moving_averages(
    closes: DataFrame, short_days: int = 7, long_days: int = 30
) -> DataFrame:
    """Add short and long moving averages of each symbol's closes over trailing calendar days."""
    short_window, long_window = (
        _symbol_day_window().rangeBetween(1 - days, 0)
        for days in (short_days, long_days)
    )
    return closes.withColumns(
        {
            f"average_{short_days}": avg("close").over(short_window),
            f"average_{long_days}": avg("close").over(long_window),
            f"closes_{long_days}": count("close").over(long_window),
        }
    )


def with_exponential_averages(
    closes: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Add ``fast`` and ``slow`` exponential moving averages, with spans in trading days."""
    alphas = {"fast": 2 / (fast_span + 1), "slow": 2 / (slow_span + 1)}
    return exponential_averages(closes, "symbol", "day", "close", alphas)


def compute_risk_metrics(closes: DataFrame) -> DataFrame:
    """Compute each symbol's log-return volatility and maximum drawdown (trough-to-peak ratio)."""
    daily = closes.withColumns(
        {
            "log_return": log(_price_ratio()),
            "of_peak": col("close") / F.max("close").over(_symbol_day_window()),
        }
    )
    return daily.groupBy("symbol").agg(
        count("*").alias("traded_days"),
        stddev_samp("log_return").alias("volatility"),
        F.min("of_peak").alias("trough_ratio"),
        min_by("day", struct("of_peak", "day")).alias("trough_day"),
    )


def rank_top_movers(closes: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each day's biggest gainers and losers against their previous close."""
    ratio = col("price_ratio")
    sort_key = when(ratio > 1, ratio).otherwise(-ratio)
    rank_window = Window.partitionBy("day", "direction").orderBy(
        sort_key.desc(), "symbol"
    )
    return (
        closes.withColumn("price_ratio", _price_ratio())
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "gain").otherwise("loss"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("day", "direction", "place", "symbol", "close", "price_ratio")
    )


def compute_return_correlation(
    closes: DataFrame, min_common_days: int = 10
) -> DataFrame:
    """Correlate the daily log returns of all symbol pairs sharing at least ``min_common_days``."""
    log_returns = closes.select(
        col("symbol").alias("name"),
        unix_date("day").alias("step"),
        log(_price_ratio()).alias("value"),
    )
    pairs = pairwise_correlation(
        log_returns.filter(all_not_null("value")), min_common_days
    )
    return pairs.toDF("symbol_a", "symbol_b", "common_days", "correlation")


def fit_trend(closes: DataFrame, min_days: int = 10, days_ahead: int = 7) -> DataFrame:
    """Fit a log-linear trend to each symbol's closes by least squares and extrapolate the price."""
    day = unix_date("day")
    log_close = log("close")
    slope = regr_slope(log_close, day)
    projected_log_close = avg(log_close) + slope * (F.max(day) + days_ahead - avg(day))
    trends = closes.groupBy("symbol").agg(
        count("*").alias("traded_days"),
        F.max("day").alias("last_day"),
        exp(slope).alias("daily_factor"),
        exp(projected_log_close).alias("projected_price"),
    )
    return trends.filter(col("traded_days") >= min_days)


def histogram(trades: DataFrame, width: int = 50, top_band: int = 2_000) -> DataFrame:
    """Count trades per exchange, side and price bin. Invalid prices go in the null bin."""
    price = col("price")
    bin_start = floor(least(price, lit(top_band)) / width) * width
    price_from = when(is_finite(price) & (price >= 0), bin_start).cast("int")
    side_total = F.sum("trades").over(Window.partitionBy("exchange", "operation"))
    return (
        trades.filter(has_side())
        .groupBy("exchange", "operation", price_from.alias("price_from"))
        .agg(count("*").alias("trades"))
        .withColumn("trade_share", col("trades") / side_total)
    )


def _symbol_day_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy(unix_date("day"))


def _price_ratio() -> Column:
    return col("close") / lag("close").over(_symbol_day_window())
