"""Joins and window operations that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tradestrata.sources.scratch import checkpoint, stage

# Session config keys and their defaults: the maximum size in bytes of a broadcast lookup table,
# and the maximum number of rows of one key that a single task should process.
BROADCAST_BYTES = "spark.tradestrata.broadcastBytes"
ROWS_PER_TASK = "spark.tradestrata.rowsPerTask"
_DEFAULTS = {BROADCAST_BYTES: 128 * 1024 * 1024, ROWS_PER_TASK: 500_000}

KEY_BUCKETS = 65_536
_BYTES_PER_VALUE = 16
_SKEW_FACTOR = 4


def get_session_limit(spark: SparkSession, config_key: str) -> int:
    """Read a limit from the session config, falling back to its default."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


def get_limit(df: DataFrame, config_key: str) -> int:
    """Read a limit from the config of the DataFrame's session."""
    return get_session_limit(df.sparkSession, config_key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the small side of a join and add a join hint based on its size.

    Within the broadcast limit, it is broadcast to avoid shuffling the large side. Otherwise a
    sort-merge join reshuffles both sides, the only plan shape in which adaptive query execution
    (AQE) splits a hot key across tasks.
    """
    checkpointed = checkpoint(df)
    return checkpointed.hint("broadcast" if _fits_broadcast(checkpointed) else "merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that grows with the data.

    The lookup is broadcast if it fits the limit. Otherwise only its hot keys are broadcast, which
    avoids shuffling their rows, and the rest use a sort-merge join. ``how`` must be an inner join
    or one of the left join types.
    """
    key, checkpointed = list(key), checkpoint(lookup)
    if _fits_broadcast(checkpointed):
        return df.join(checkpointed.hint("broadcast"), key, how)
    is_hot = build_hot_key_predicate(df, key)
    if is_hot is None:
        return df.join(checkpointed.hint("merge"), key, how)
    hot_joined = df.filter(is_hot).join(
        broadcast_if_small(checkpointed.filter(is_hot)), key, how
    )
    return (
        df.filter(~is_hot).join(checkpointed.hint("merge"), key, how).union(hot_joined)
    )


def key_bucket(key: Sequence[str], n_buckets: int = KEY_BUCKETS) -> Column:
    """Hash a key into a bucket."""
    return pmod(xxhash64(*key), lit(n_buckets))


def count_rows_per_bucket(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row count (``load``) of each hash ``bucket``, along with the overall ``total``.

    A bucket's count is an upper bound for each of its keys, and the result stays small regardless
    of key cardinality.
    """
    bucket_counts = df.groupBy(key_bucket(key).alias("bucket")).agg(
        count("*").alias("load")
    )
    return bucket_counts.withColumn("total", F.sum("load").over(Window.partitionBy()))


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching all keys over the per-task row limit, or None if there are none.

    It also matches the few small keys that share a bucket with a hot key. If the mean bucket size
    approaches the limit, rows are recounted with enough buckets to keep the mean well below it.
    """
    limit = get_limit(df, ROWS_PER_TASK)
    bucket = key_bucket(key)
    hot_buckets = count_rows_per_bucket(df, key).filter(col("load") > limit).collect()
    if (
        hot_buckets
        and (n_buckets := _SKEW_FACTOR * hot_buckets[0].total // limit) > KEY_BUCKETS
    ):
        bucket = key_bucket(key, n_buckets)
        bucket_counts = df.groupBy(bucket.alias("bucket")).count()
        hot_buckets = bucket_counts.filter(col("count") > limit).collect()
    return bucket.isin([row.bucket for row in hot_buckets]) if hot_buckets else None


def number_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], slice_by: Column, name: str
) -> DataFrame:
    """Compute a 1-based ``row_number`` per key, distributing hot keys across tasks.

    Returns the key and order columns, which must be non-null, and the row number.
    ``slice_by`` splits a hot key into slices and must be non-decreasing in the sort order.
    """
    df = df.select(*key, *order)
    row_number = (
        F.row_number().over(Window.partitionBy(*key).orderBy(*order)).cast("long")
    )
    is_hot = build_hot_key_predicate(df, key)
    if is_hot is None:
        return df.withColumn(name, row_number)
    hot_numbered = number_rows_by_slice(df.filter(is_hot), key, order, slice_by, name)
    return df.filter(~is_hot).withColumn(name, row_number).unionByName(hot_numbered)


def number_rows_by_slice(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    name: str,
) -> DataFrame:
    """Number rows within each slice of a key, offset by the row count of the preceding slices.

    Duplicates are collapsed into one row with a count and expanded at the end. ``key`` may be empty.
    """
    deduped = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    sliced = stage(deduped.withColumn("_slice", slice_by))
    slice_counts = sliced.groupBy(*key, "_slice").agg(F.sum("_copies").alias("_copies"))
    offsets = slice_counts.select(
        *key, "_slice", _copies_before(key, ["_slice"]).alias("_offset")
    )
    with_offsets = sliced.join(
        broadcast_if_small(offsets), [*key, "_slice"]
    ).withColumn("_before", col("_offset") + _copies_before([*key, "_slice"], order))
    numbered = explode_range(
        with_offsets, col("_before") + 1, col("_before") + col("_copies"), name
    )
    return numbered.select(*df.columns, name)


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row over the integers in ``[first, last]``, splitting long ranges across tasks."""
    chunk_size = get_limit(df, ROWS_PER_TASK)
    is_long_range = last - first >= chunk_size
    short_ranges = df.filter(~is_long_range).withColumn("_from", first)
    chunk_starts = explode(sequence(first, last, lit(chunk_size)))
    chunks = df.filter(is_long_range).withColumn("_from", chunk_starts)
    all_ranges = short_ranges.unionByName(
        chunks.repartition(get_shuffle_partitions(df), "_from")
    )
    numbers = sequence("_from", least(col("_from") + chunk_size - 1, last))
    return all_ranges.withColumn(name, explode(numbers)).drop("_from")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    AQE coalesces partitions by data size, so a stage that does heavy work on a small input must
    request an explicit partition count.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _copies_before(key: Sequence[str], order: Sequence[Column | str]) -> Column:
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_copies").over(window) - col("_copies")


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(_estimate_bytes(struct("*"), df.schema))).first()[0] or 0
    return size_bytes <= get_limit(df, BROADCAST_BYTES)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate an upper bound on a value's in-memory size in a Spark row."""
    base_size = lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        total = aggregate(
            value, base_size, lambda acc, item: acc + _estimate_bytes(item, item_type)
        )
        return coalesce(total, base_size)
    if isinstance(data_type, StringType | BinaryType):
        return base_size + coalesce(octet_length(value), lit(0))
    return base_size
