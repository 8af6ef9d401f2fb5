"""Bin packing of document chunks into as few training sequences as possible.

Chunks of equal length are interchangeable, so the plan is computed from the length histogram alone.
Spark then ranks the chunks within each length, and each rank maps to a slot in the plan.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tradestrata.llm.packing_plan import PackingPlan, plan_sequences
from tradestrata.operators.skew import broadcast_if_small, get_shuffle_partitions
from tradestrata.sources.scratch import stage

# A run of slots for one length: ``each`` adjacent slots from ``offset``, in consecutive sequences.
_RUN_TYPE = pa.struct(
    dict.fromkeys(("first_rank", "first_sequence", "each", "offset"), pa.int64())
)
_MIN_SLICE_ROWS = 128
_SLICES_PER_TASK = 4


def pack_sequences(
    chunks: DataFrame,
    capacity: int = 2048,
    id_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` based on its ``length``.

    Sequence ids start at 0. Each sequence holds at most ``capacity`` tokens, contiguous from offset
    0. A hash of ``id_cols`` partitions and orders equal-length chunks, for a deterministic result.

    Duplicate rows and rows with null ids each get their own slot. A chunk with a null or
    non-positive length uses no capacity and gets nulls; one longer than ``capacity`` raises
    ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are overwritten and all other
    columns are preserved. Empty input returns an empty result.
    """
    input_df = chunks.drop("sequence_id", "offset")
    staged = stage(
        input_df.select(
            struct("*").alias("row"),
            greatest(col("length").cast("long"), lit(0)).alias("length"),
            xxhash64(*id_cols).alias("draw"),
        )
    )
    clipped_length = least("length", lit(capacity + 1)).alias("length")
    histogram = dict(staged.groupBy(clipped_length).count().collect())
    if capacity + 1 in histogram:
        raise ValueError(f"Some pieces are longer than {capacity} tokens")

    short_histogram = {
        size: count for size, count in histogram.items() if 0 < size < capacity
    }
    plan = plan_sequences(short_histogram, capacity)
    plan[((capacity, 1),)] = histogram.get(capacity, 0)
    # Safe to broadcast: the plan's size is bounded by the capacity, not by the number of chunks.
    runs = broadcast(chunks.sparkSession.createDataFrame(_group_runs_by_length(+plan)))

    ranked = _rank_within_length(staged, histogram, capacity).join(
        runs, "length", "left"
    )
    n_started_runs = F.size(
        F.filter("first_ranks", lambda first_rank: first_rank <= col("rank"))
    )
    assigned = ranked.select(
        "row", "length", "rank", get("runs", n_started_runs - 1).alias("run")
    )
    rank_in_run = col("rank") - col("run.first_rank")
    slots_per_sequence = col("run.each")
    return assigned.select(
        "row.*",
        (col("run.first_sequence") + floor(rank_in_run / slots_per_sequence)).alias(
            "sequence_id"
        ),
        (col("run.offset") + rank_in_run % slots_per_sequence * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into one row per sequence, with their ``doc_ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _rank_within_length(
    df: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Rank rows from 0 within each length, salting frequent lengths across tasks to avoid skew."""
    target_rows = sum(histogram.values()) // (
        _SLICES_PER_TASK * get_shuffle_partitions(df)
    )
    slice_rows = max(_MIN_SLICE_ROWS, target_rows)
    slice_counts = ",".join(
        str(histogram.get(size, 0) // slice_rows + 1) for size in range(capacity + 1)
    )
    n_slices = expr(f"array({slice_counts})")[col("length").cast("int")]
    salted = df.withColumn("slice", pmod("draw", n_slices))

    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "slice").count().withColumn("start", preceding_rows)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw")
    )
    numbered = salted.withColumn("number", row_number).join(
        broadcast_if_small(offsets), ["length", "slice"]
    )
    return numbered.select(
        "row", "length", (col("start") + col("number") - 1).alias("rank")
    )


def _group_runs_by_length(plan: PackingPlan) -> pa.Table:
    runs = defaultdict(list)
    next_ranks = Counter()
    next_sequence_id = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            runs[length].append((next_ranks[length], next_sequence_id, copies, offset))
            next_ranks[length] += copies * count
            offset += copies * length
        next_sequence_id += count
    first_ranks = [[run[0] for run in length_runs] for length_runs in runs.values()]
    return pa.table(
        {
            "length": pa.array(runs, pa.int64()),
            "first_ranks": pa.array(first_ranks, pa.list_(pa.int64())),
            "runs": pa.array(runs.values(), pa.list_(_RUN_TYPE)),
        }
    )
