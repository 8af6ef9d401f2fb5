"""Deterministic stratified sampling with a fixed sample size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    expm1,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tradestrata.operators.skew import broadcast_if_small

_MANTISSA_BITS = 52

# Each row is identified by a 96-bit fingerprint made of two hashes.
_FINGERPRINT_COLUMNS = ["_hash", "_check"]


def sample_per_group(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping smaller groups in full.

    ``weight`` is the number of input rows each sampled row represents. Each row gets a random
    arrival time, and the earliest are selected. Times are derived from content hashes, so row
    order and task retries do not affect the sample. Duplicate rows are separate candidates.
    """
    hash_inputs = [lit(seed), *df.columns, *(col(name).isNull() for name in df.columns)]
    hashed = df.withColumns(
        {"_hash": xxhash64(*hash_inputs), "_check": F.hash(*hash_inputs)}
    )
    sampled = broadcast_if_small(
        _sample_fingerprints(hashed.select(key, *_FINGERPRINT_COLUMNS), key, size)
    )
    matched = hashed.join(sampled, _FINGERPRINT_COLUMNS, "left_semi").distinct()
    return matched.join(sampled, _FINGERPRINT_COLUMNS).select(*df.columns, "weight")


def _sample_fingerprints(fingerprints: DataFrame, key: str, size: int) -> DataFrame:
    """Sample row fingerprints, which are much cheaper to shuffle than full rows."""
    group_counts = fingerprints.groupBy(col(key).alias("group")).agg(
        count("*").alias("total")
    )

    # Prefilter to an expected 2 * size + 100 rows per group to keep the final sort small. The
    # probability that fewer than `size` rows pass is below 1e-34 for any size.
    within_cutoff = -expm1(-col("time")) <= (2 * size + 100) / col("total")

    return (
        fingerprints.groupBy(key, *_FINGERPRINT_COLUMNS)
        .count()
        .join(broadcast_if_small(group_counts), col(key).eqNullSafe(col("group")))
        .withColumn(
            "time",
            explode(_exponential_order_statistics(col("_hash"), col("count"), size)),
        )
        .filter(within_cutoff)
        .withColumn(
            "place", row_number().over(Window.partitionBy(key).orderBy("time", "_hash"))
        )
        .filter(col("place") <= size)
        .select(
            *_FINGERPRINT_COLUMNS,
            (col("total") / least("total", lit(size))).alias("weight")
        )
    )


def _exponential_order_statistics(
    row_hash: Column, row_count: Column, limit: int
) -> Column:
    """Return the smallest ``limit`` of ``row_count`` exponential variates, in ascending order.

    With ``n`` variates remaining, the spacing to the next is an exponential variate divided by
    ``n``. The smallest can therefore be generated without the rest, which could never be sampled.
    """

    def draw_spacing(index: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(row_hash, index), 64 - _MANTISSA_BITS)
        return -log((bits + 0.5) / 2.0**_MANTISSA_BITS) / (row_count - index)

    def append_next_time(times: Column, index: Column) -> Column:
        return array_append(times, element_at(times, -1) + draw_spacing(index))

    initial_times = array(draw_spacing(lit(0).cast("long")))
    last_index = least(row_count, lit(limit)) - 1
    all_times = aggregate(sequence(lit(1), last_index), initial_times, append_next_time)
    return when(last_index > 0, all_times).otherwise(initial_times)
