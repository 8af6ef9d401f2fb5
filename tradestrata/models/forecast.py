"""Daily trade count forecasts per exchange."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tradestrata.analytics.activity import compute_daily_volume


def forecast_volume(
    trades: DataFrame, start_date: date, horizon_days: int = 28, lookback_days: int = 84
) -> DataFrame:
    """Return forecast and actual volume for ``horizon_days`` days starting at ``start_date``.

    Forecasts use only earlier trades. Each is the exchange's mean volume on that weekday over its
    full history, scaled to the level of the last ``lookback_days`` days. One-off spikes are clipped
    before either is estimated, since they are poor predictors of future volume.
    """
    daily_volume = _fill_missing_days(
        compute_daily_volume(trades), start_date, horizon_days
    )
    exchange_window = Window.partitionBy("exchange")
    weekday_window = Window.partitionBy("exchange", weekday("day"))
    is_past = col("day") < start_date
    is_recent = is_past & (col("day") >= start_date - timedelta(lookback_days))

    past_volume = when(is_past, col("trades"))
    # The upper quartile is robust to spikes of any size; the recent one tracks sustained growth.
    quartiles = (
        percentile(volume, 0.75).over(weekday_window)
        for volume in (past_volume, when(is_recent, past_volume))
    )
    upper_quartile = greatest(*quartiles)
    upper_bound = 1.5 * upper_quartile + sqrt(upper_quartile) + 1
    recent_volume, recent_baseline = (
        F.sum(when(is_recent, col(name))).over(exchange_window)
        for name in ("clipped", "usual")
    )
    return (
        daily_volume.withColumn(
            "clipped", when(is_past, least(past_volume, upper_bound))
        )
        .withColumn("usual", avg("clipped").over(weekday_window))
        .withColumn(
            "forecast", col("usual") * try_divide(recent_volume, recent_baseline)
        )
        .filter(~is_past)
        .select(
            "exchange",
            "day",
            col("trades").alias("actual_trades"),
            zeroifnull("forecast").alias("forecast_trades"),
        )
    )


def _fill_missing_days(
    volume: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Zero-fill days without trades for each exchange that traded before ``start_date``."""
    date_spine = explode(
        sequence("opened", lit(start_date + timedelta(horizon_days - 1)))
    )
    return (
        volume.filter(col("day") < start_date)
        .groupBy("exchange")
        .agg(F.min("day").alias("opened"))
        .select("exchange", date_spine.alias("day"))
        .join(volume, ["exchange", "day"], "left")
        .fillna({"trades": 0})
        .repartition("exchange")
    )
