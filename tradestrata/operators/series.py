"""Operators over many time series. Each series' length is bounded by its calendar range."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tradestrata.functions.kernels import correlate_tile, compute_ema_sorted
from tradestrata.operators.skew import get_shuffle_partitions
from tradestrata.schemas import DOUBLE, LONG, STRING, build_schema
from tradestrata.sources.scratch import checkpoint

SERIES_PER_BLOCK = 256


def exponential_averages(
    df: DataFrame, key: str, order_col: str, value_col: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Add an exponential moving average, ``a * value + (1 - a) * previous``, per alpha ``a``.

    Each average is seeded with the key's first value. Window functions cannot be recursive, so the
    sorted rows are streamed through pandas in batches of bounded size.
    """
    schema = build_schema(df.schema, **dict.fromkeys(alphas, DOUBLE))
    sorted_df = df.repartition(key).sortWithinPartitions(key, order_col)
    return sorted_df.mapInPandas(
        lambda pdfs: compute_ema_sorted(pdfs, key, value_col, alphas), schema
    )


def pairwise_correlation(
    points: DataFrame, min_periods: int, series_per_block: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Correlate all pairs of series, given rows of ``name``, integer ``step`` and finite ``value``.

    Returns ``name_a``, ``name_b``, the number of ``common`` steps and the Pearson ``correlation``
    over those steps, which is null if either series is constant over them.

    A self-join on step would shuffle every pair once per step. Instead, series are hashed into
    blocks, and each pair of blocks is computed as one matrix product of bounded size.
    """
    series = checkpoint(
        points.groupBy("name")
        .agg(collect_list(struct("step", "value")).alias("points"))
        .where(size("points") >= min_periods)
        .select(
            "name",
            col("points.step").alias("steps"),
            col("points.value").alias("values"),
        )
    )
    n_blocks = max(math.ceil(series.count() / series_per_block), 1)
    tile_cols = {
        "left_block": least("block", "partner"),
        "right_block": greatest("block", "partner"),
    }
    pairs = (
        series.withColumn("block", pmod(xxhash64("name"), lit(n_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(tile_cols)
        .repartition(get_shuffle_partitions(points), *tile_cols)
        .groupBy(*tile_cols)
        .applyInPandas(
            lambda pdf: correlate_tile(pdf, min_periods),
            build_schema(one=STRING, other=STRING, common=LONG, correlation=DOUBLE),
        )
    )
    return pairs.select(
        least("one", "other").alias("name_a"),
        greatest("one", "other").alias("name_b"),
        "common",
        "correlation",
    )
