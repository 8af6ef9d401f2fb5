"""Reports computed from the bronze layer and stored as gold tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradestrata.analytics import (
    activity,
    anomalies,
    prices,
    quality,
    surveillance,
    traders,
)
from tradestrata.models import behaviour, segments
from tradestrata.plans.layers import Lakehouse

# Reports whose only input is the trades DataFrame, keyed by gold table name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "unrouted_operations": quality.unrouted_operations,
    "column_profile": quality.column_profile,
    "double_bookings": quality.double_bookings,
    "trends": activity.trade_trends,
    "patterns": activity.trade_patterns,
    "silent_days": activity.silent_days,
    "volume_spikes": activity.volume_spikes,
    "turnover_cube": activity.turnover_cube,
    "top_symbols": activity.top_symbols,
    "daily_bars": prices.daily_bars,
    "price_histogram": prices.histogram,
    "price_anomalies": lambda trades: anomalies.find_z_score_outliers(
        trades, history=trades
    ),
    "price_outliers": anomalies.far_from_weekly_median,
    "cross_exchange_gaps": anomalies.cross_exchange_gaps,
    "top_traders": traders.top_traders,
    "positions": traders.positions,
    "realized_gains": traders.realized_gains,
    "cohorts": traders.cohorts,
    "symbol_flow_rank": traders.symbol_flow_rank,
    "copy_traders": surveillance.copy_traders,
    "trader_rings": surveillance.trader_rings,
    "trader_segments": segments.trader_segments,
    "unusual_traders": behaviour.unusual_traders,
}


def run_report(
    spark: SparkSession, lakehouse: Lakehouse, report_name: str
) -> DataFrame:
    """Overwrite a report's gold table from the current bronze rows, and return it."""
    trades = lakehouse.bronze.open(spark).read()
    return lakehouse.store(REPORTS[report_name](trades), "gold", report_name)
