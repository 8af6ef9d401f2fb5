"""Reports on trading volume and turnover by exchange, sector, symbol and time period.

Every report aggregates first, so window functions run over days, months or symbols rather than
individual trades.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lit,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tradestrata.analytics.enrichment import local_time, with_listing
from tradestrata.functions.prices import is_finite
from tradestrata.functions.times import (
    SECONDS_PER_MINUTE,
    is_weekend,
    second_of_day,
    utc_day,
    utc_hour,
    utc_month,
    utc_week,
)
from tradestrata.functions.trades import (
    all_not_null,
    has_side,
    is_purchase,
    is_quote,
    is_sale,
    turnover,
)
from tradestrata.operators.skew import broadcast_if_small

_GRAINS = {"day": utc_day, "week": utc_week, "month": utc_month}


def trade_trends(trades: DataFrame, grain: str = "day") -> DataFrame:
    """Compute trade count, mean price and their changes per exchange and day, week or month."""
    finite_price = when(is_finite(col("price")), col("price"))
    period_stats = (
        trades.filter(all_not_null("timestamp"))
        .groupBy("exchange", _GRAINS[grain]("timestamp").alias(grain))
        .agg(count("*").alias("trades"), avg(finite_price).alias("mean_price"))
    )
    exchange_window = Window.partitionBy("exchange").orderBy(grain)
    return period_stats.withColumns(
        {
            f"previous_{grain}": lag(grain).over(exchange_window),
            "trades_change": col("trades") - lag("trades").over(exchange_window),
            "price_ratio": try_divide(
                "mean_price", lag("mean_price").over(exchange_window)
            ),
        }
    )


def trade_patterns(trades: DataFrame) -> DataFrame:
    """Count each exchange's sales and purchases by UTC hour of day."""
    return (
        trades.filter(all_not_null("timestamp") & has_side())
        .groupBy("exchange", utc_hour("timestamp").alias("hour_of_day"))
        .agg(
            count_if(is_sale()).alias("sales"),
            count_if(is_purchase()).alias("purchases"),
            (count_if(is_purchase()) / count("*")).alias("purchase_share"),
        )
    )


def compute_daily_volume(trades: DataFrame) -> DataFrame:
    """Count ``trades`` per non-null exchange and UTC ``day``, omitting days with no trades."""
    valid_trades = trades.filter(all_not_null("exchange", "timestamp"))
    grouped_by_day = valid_trades.groupBy("exchange", utc_day("timestamp").alias("day"))
    return grouped_by_day.agg(count("*").alias("trades"))


def silent_days(trades: DataFrame) -> DataFrame:
    """Find gaps of one or more days without trades between each exchange's active days."""
    previous_day = lag("day").over(Window.partitionBy("exchange").orderBy("day"))
    gaps = compute_daily_volume(trades).select(
        "exchange",
        date_add(previous_day, 1).alias("first_day"),
        date_sub("day", 1).alias("last_day"),
        (datediff("day", previous_day) - 1).cast("long").alias("silent_days"),
    )
    return gaps.filter("silent_days > 0")


def volume_spikes(
    trades: DataFrame, factor: int = 3, days: int = 28, min_trades: int = 10
) -> DataFrame:
    """Find days when an exchange's volume exceeds ``factor`` times its trailing daily average."""
    exchange_window = Window.partitionBy("exchange").orderBy(unix_date("day"))
    daily_stats = compute_daily_volume(trades).withColumns(
        {
            "before": zeroifnull(
                F.sum("trades").over(exchange_window.rangeBetween(-days, -1))
            ),
            "age": datediff("day", F.min("day").over(exchange_window)),
        }
    )
    volume = col("trades")
    is_spike = (volume >= min_trades) & (volume * days > col("before") * factor)
    return daily_stats.filter(is_spike & (col("age") >= days)).select(
        "exchange", "day", "trades", (col("before") / days).alias("baseline")
    )


def count_off_hours_trades(trades: DataFrame, exchange_info: DataFrame) -> DataFrame:
    """Count weekend and weekday off-hours trades per exchange and local month."""
    schedule_columns = ("utc_offset_minutes", "opens_minute", "closes_minute")
    trading_hours = broadcast_if_small(
        exchange_info.filter(all_not_null(*schedule_columns)).select(
            "exchange", *schedule_columns
        )
    )
    minute_of_day = floor(second_of_day(local_time()) / SECONDS_PER_MINUTE)
    on_weekend = is_weekend(local_time())
    is_closed = (minute_of_day < col("opens_minute")) | (
        minute_of_day >= col("closes_minute")
    )
    return (
        trades.filter(all_not_null("timestamp"))
        .join(trading_hours, "exchange")
        .groupBy("exchange", utc_month(local_time()).alias("month"))
        .agg(
            count("*").alias("trades"),
            count_if(on_weekend).alias("weekend_trades"),
            count_if(is_closed & ~on_weekend).alias("off_hours_trades"),
        )
    )


def turnover_cube(trades: DataFrame) -> DataFrame:
    """Build a cube of trade count, distinct traders and turnover by month, exchange and side.

    ``level`` is a grouping ID bitmask of the rolled-up dimensions (month = 4, exchange = 2,
    side = 1), which distinguishes subtotals from null dimension values.
    """
    dimensions = ("month", "exchange", "operation")
    trader_totals = (
        trades.filter(has_side())
        .withColumn("month", utc_month("timestamp"))
        .groupBy(*dimensions, "person_name")
        .agg(count("*").alias("trades"), turnover().alias("turnover"))
    )
    # After repartitioning by trader, the per-trader grouping sets need no further shuffle. The
    # built-in cube with a distinct count would shuffle every row eight times.
    grouping_columns = (
        when(bit_get("level", lit(len(dimensions) - position)) == 0, col(name)).alias(
            name
        )
        for position, name in enumerate(dimensions, 1)
    )
    return (
        trader_totals.repartition("person_name")
        .withColumn("level", explode(lit(list(range(2 ** len(dimensions))))))
        .groupBy("person_name", "level", *grouping_columns)
        .agg(F.sum("trades").alias("trades"), F.sum("turnover").alias("turnover"))
        .groupBy("level", *dimensions)
        .agg(
            F.sum("trades").alias("trades"),
            count("person_name").alias("traders"),
            F.sum("turnover").alias("turnover"),
        )
    )


def compute_sector_monthly_share(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each sector's monthly trade count, turnover and share of total turnover."""
    daily_totals = (
        trades.filter(is_quote())
        .groupBy("symbol", utc_day("timestamp").alias("day"))
        .agg(count("*").alias("trades"), F.sum("price").alias("turnover"))
    )
    month_total = F.sum("turnover").over(Window.partitionBy("month"))
    return (
        with_listing(daily_totals, listings, col("day"))
        .groupBy(trunc("day", "month").alias("month"), "sector")
        .agg(F.sum("trades").alias("trades"), F.sum("turnover").alias("turnover"))
        .withColumn("turnover_share", col("turnover") / month_total)
    )


def top_symbols(trades: DataFrame, places: int = 10) -> DataFrame:
    """Rank the most traded symbols per exchange and month."""
    exchange_month_window = Window.partitionBy("exchange", "month")
    counts = (
        trades.filter(all_not_null("symbol", "timestamp"))
        .groupBy("exchange", utc_month("timestamp").alias("month"), "symbol")
        .agg(count("*").alias("trades"))
    )
    ranked = counts.select(
        "exchange",
        "month",
        row_number()
        .over(exchange_month_window.orderBy(desc("trades"), "symbol"))
        .alias("place"),
        "symbol",
        "trades",
        (col("trades") / F.sum("trades").over(exchange_month_window)).alias(
            "trade_share"
        ),
    )
    return ranked.filter(col("place") <= places)
