"""Exact quantiles of groups that may be far too large to sort in one task.

Rows are first aggregated with `value_counts`. A fine-grained histogram then locates the bucket
containing each requested position, and only the values in those buckets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    floor,
    lit,
    log1p,
    percentile,
    signum,
    when,
)

from tradestrata.operators.skew import broadcast_if_small, build_hot_key_predicate
from tradestrata.sources.scratch import stage

# Buckets per natural-log unit, which makes each about 0.02 percent wide.
_BUCKETS_PER_LOG_UNIT = 4_096

PositionFn = Callable[[Column], Column]


def value_bucket(value: Column) -> Column:
    """Map finite values to narrow log-scale buckets whose ids are non-decreasing in the value."""
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def percentile_position(percent: int) -> PositionFn:
    """Return a function computing the position ``ceil(percent * n / 100)`` with integer division."""
    return lambda count: call_function("div", count * percent + 99, lit(100))


def value_counts(df: DataFrame, key_cols: Sequence[str], value: Column) -> DataFrame:
    """Return the ``count`` of each distinct ``value`` per key, scanning the input only once."""
    return stage(df.groupBy(*key_cols, value.alias("value")).count())


def order_statistics(
    counts: DataFrame, key_cols: Sequence[str], positions: Mapping[str, PositionFn]
) -> DataFrame:
    """Return each key's values at the requested positions in ascending sort order.

    Each entry of ``positions`` names an output column and maps the key's value count to a 1-based
    position. Null values are ignored, and keys without values are omitted.
    """
    value, count = col("value"), col("count")
    bucketed = counts.filter(value.isNotNull()).withColumn(
        "_range", value_bucket(value)
    )
    histogram = (
        bucketed.groupBy(*key_cols, "_range")
        .agg(F.sum(count).alias("count"))
        .withColumn("_total", F.sum(count).over(Window.partitionBy(*key_cols)))
        .withColumn("_before", _count_before(key_cols, "_range"))
    )
    is_target_bucket = array_contains(
        array(*map(_contains_position, positions.values())), True
    )
    target_buckets = broadcast_if_small(
        histogram.filter(is_target_bucket).drop("count")
    )

    join_condition = [
        col(f"v.{c}").eqNullSafe(col(f"r.{c}")) for c in (*key_cols, "_range")
    ]
    return (
        bucketed.alias("v")
        .join(target_buckets.alias("r"), join_condition)
        .select("v.*", "_total", "_before")
        .repartition(*key_cols)
        .withColumn(
            "_before", col("_before") + _count_before([*key_cols, "_range"], "value")
        )
        .groupBy(*key_cols)
        .agg(
            *(
                F.max(when(_contains_position(position), value)).alias(name)
                for name, position in positions.items()
            )
        )
    )


def median_and_deviation(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the ``count``, ``median`` and median absolute ``deviation`` (MAD) per key.

    For an even count, the median is the mean of the two middle values. Key columns must not be
    null. Keys whose distinct values fit into one task use Spark's built-in ``percentile``.
    """
    is_hot = build_hot_key_predicate(counts, key_cols)
    if is_hot is None:
        return _median_and_mad_local(counts, key_cols)
    cold_key_stats = _median_and_mad_local(counts.filter(~is_hot), key_cols)
    return cold_key_stats.unionByName(
        _median_and_mad_distributed(counts.filter(is_hot), key_cols)
    )


def _median_and_mad_local(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    median = percentile("value", 0.5, col("count")).over(Window.partitionBy(*key_cols))
    deviation = percentile(_absolute_deviation(), 0.5, col("count"))
    grouped = counts.withColumn("median", median).groupBy(*key_cols, "median")
    return grouped.agg(F.sum("count").alias("count"), deviation.alias("deviation"))


def _median_and_mad_distributed(
    counts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    with_median = counts.join(
        broadcast_if_small(_median(counts, key_cols, "median")), list(key_cols)
    )
    deviations = _median(
        with_median.withColumn("value", _absolute_deviation()),
        [*key_cols, "median"],
        "deviation",
    )
    return deviations.join(
        counts.groupBy(*key_cols).agg(F.sum("count").alias("count")), list(key_cols)
    )


def _median(counts: DataFrame, key_cols: Sequence[str], output_col: str) -> DataFrame:
    median_position = percentile_position(50)
    median_bounds = order_statistics(
        counts,
        key_cols,
        {"low": median_position, "high": lambda count: median_position(count + 1)},
    )
    return median_bounds.select(
        *key_cols, (col("low") / 2 + col("high") / 2).alias(output_col)
    )


def _absolute_deviation() -> Column:
    return F.abs(col("value") - col("median"))


def _count_before(key_cols: Sequence[str], order_by: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*key_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(cumulative_window) - col("count")


def _contains_position(position: PositionFn) -> Column:
    """Test whether a position falls in the interval ``(_before, _before + count]``."""
    target_position = position(col("_total"))
    return (target_position > col("_before")) & (
        target_position <= col("_before") + col("count")
    )
