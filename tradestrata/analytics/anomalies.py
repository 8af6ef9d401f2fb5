"""Price anomaly detection for trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnan,
    lag,
    lit,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tradestrata.functions.prices import is_finite
from tradestrata.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    time_bucket_index,
    utc_week,
)
from tradestrata.functions.trades import all_not_null, is_quote
from tradestrata.operators.quantiles import median_and_deviation, value_counts
from tradestrata.operators.skew import (
    broadcast_if_small,
    build_hot_key_predicate,
    join_lookup,
)
from tradestrata.sources.scratch import checkpoint

Z_SCORE_THRESHOLD = 3.0

_BUCKET_KEYS = ("symbol", "span")
_TICK_COLUMNS = ("timestamp", "price", "exchange")


def find_z_score_outliers(
    trades: DataFrame, history: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return batch or streaming trades whose absolute ``z_score`` exceeds ``threshold``.

    Each price is scored against its symbol's prices in ``history``.
    """
    is_valid = all_not_null("symbol") & is_finite(col("price"))
    price_stddev = when(F.min("price") < F.max("price"), stddev_samp("price"))
    symbol_stats = (
        history.filter(is_valid)
        .groupBy("symbol")
        .agg(avg("price").alias("mean"), price_stddev.alias("spread"))
    )
    z_score = try_divide(col("price") - col("mean"), "spread")
    return (
        trades.filter(is_valid)
        .join(broadcast_if_small(symbol_stats), "symbol")
        .select(*trades.columns, z_score.alias("z_score"))
        .filter((F.abs("z_score") > threshold) & ~isnan("z_score"))
    )


def far_from_weekly_median(
    trades: DataFrame, limit: float = 6, min_trades: int = 5
) -> DataFrame:
    """Return trades over ``limit`` median absolute deviations from their symbol's weekly median."""
    group_keys = ["symbol", "week"]
    quotes = trades.filter(is_quote()).withColumn("week", utc_week("timestamp"))
    weekly_stats = median_and_deviation(
        value_counts(quotes, group_keys, col("price")), group_keys
    )
    valid_stats = weekly_stats.filter(
        (col("count") >= min_trades) & (col("deviation") > 0)
    )
    return (
        join_lookup(quotes, valid_stats, group_keys)
        .filter(F.abs(col("price") - col("median")) > limit * col("deviation"))
        .select(*trades.columns, "median", "deviation")
        .withColumnsRenamed({"median": "median_price", "deviation": "median_deviation"})
    )


def cross_exchange_gaps(
    trades: DataFrame,
    lowest: float = 0.98,
    highest: float = 1.02,
    within_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Find trades priced outside a band around their symbol's last trade on another exchange.

    Each symbol is partitioned into time buckets the length of the lookback period. For hot buckets
    too large for one task, only the highest price per exchange and timestamp is sorted.
    """
    quotes = trades.filter(is_quote() & all_not_null("exchange")).select(
        "operation_id",
        "symbol",
        *_TICK_COLUMNS,
        time_bucket_index("timestamp", within_seconds).alias("span"),
    )
    next_bucket = (col("span") + 1).alias("span")
    carryover_ticks = checkpoint(
        quotes.groupBy("symbol", next_bucket, "exchange")
        .agg(F.max(struct(*_TICK_COLUMNS)).alias("tick"))
        .select(*_BUCKET_KEYS, "tick.*")
    )
    is_hot = build_hot_key_predicate(quotes, _BUCKET_KEYS)
    if is_hot is None:
        paired_quotes = _with_previous_cross_exchange_tick(quotes, carryover_ticks)
    else:
        hot_quotes = quotes.filter(is_hot)
        tick_keys = [*_BUCKET_KEYS, "exchange", "timestamp"]
        hot_ticks = hot_quotes.groupBy(*tick_keys).agg(F.max("price").alias("price"))
        hot_lookup = _with_previous_cross_exchange_tick(
            hot_ticks, carryover_ticks.filter(is_hot)
        ).drop("price")
        non_hot_pairs = _with_previous_cross_exchange_tick(
            quotes.filter(~is_hot), carryover_ticks.filter(~is_hot)
        )
        paired_quotes = non_hot_pairs.unionByName(
            join_lookup(hot_quotes, hot_lookup, tick_keys)
        )

    is_recent = col("other.timestamp") >= add_seconds("timestamp", -within_seconds)
    is_outside_band = ~(col("price") / col("other.price")).between(lowest, highest)
    output_columns = ("exchange", "timestamp", "price")
    return paired_quotes.filter(is_recent & is_outside_band).select(
        "operation_id",
        "symbol",
        *output_columns,
        *(col(f"other.{c}").alias(f"other_{c}") for c in output_columns),
    )


def _with_previous_cross_exchange_tick(
    ticks: DataFrame, carryover_ticks: DataFrame
) -> DataFrame:
    """Add an ``other`` column with the symbol's latest earlier tick on a different exchange.

    ``carryover_ticks`` holds each exchange's last tick from the previous time bucket, so no window
    has to cross a bucket boundary. The latest earlier tick is used unless it is from the row's own
    exchange, in which case the tick preceding that exchange's consecutive run of ticks is used.
    """
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    ordered_window = bucket_window.orderBy("micros", "price", "exchange")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = bucket_window.orderBy("micros").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tick = struct(*_TICK_COLUMNS)
    previous = col("previous")
    exchange = col("exchange")
    tick_before_run = F.last(
        when(previous.exchange != exchange, previous), ignorenulls=True
    )
    last = col("last")
    cross_exchange_tick = when(last.tick.exchange != exchange, last.tick).otherwise(
        last.before_run
    )
    return (
        ticks.unionByName(
            carryover_ticks.withColumn("opens", lit(True)), allowMissingColumns=True
        )
        .withColumn("micros", unix_micros("timestamp"))
        .withColumn("previous", lag(tick).over(ordered_window))
        .withColumn("before_run", tick_before_run.over(running_window))
        .withColumn(
            "last",
            F.max(struct(tick.alias("tick"), "before_run")).over(preceding_window),
        )
        .filter(col("opens").isNull())
        .select(*ticks.columns, cross_exchange_tick.alias("other"))
    )
