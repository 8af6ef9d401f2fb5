"""Near-duplicate embedding detection using a pivot-permutation index (Tellez et al., 2011).

A vector's signature lists its nearest pivots in order, and the vector is added to the posting lists
of the first few. Two vectors in a list are a candidate pair if their signatures share enough
pivots, and form an edge if their cosine similarity meets the threshold. Long lists are split into
blocks, and each pair of blocks (a tile) is compared independently, so no list is truncated. Tasks
emit edge counts and spanning edges, never the full set of pairs.

The vectors very close to a pivot form its core. By the triangle inequality they all match each
other and no member of another core, so their edges are counted without pairwise comparison. A large
cluster of near-duplicates shifts a pivot to its centroid, making its cost linear, not quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    mode,
    pmod,
    shiftleft,
    sign,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tradestrata.llm import arrays
from tradestrata.llm.columns import index_range
from tradestrata.operators.graph import connected_components
from tradestrata.operators.skew import join_lookup, get_shuffle_partitions
from tradestrata.sources.scratch import stage

_HASH_KEY_COLUMNS = ["high", "low"]
_MAX_SCORES_PER_BATCH = 2**21
_SUBTILE_ROWS = 1024
# Lower bound on the block size when shrinking blocks to spread work across all tasks.
_MIN_BLOCK_ROWS = 256
_BLOCK_BITS = 20
# Safety margin, well above the float32 rounding error of a vector-to-pivot cosine similarity.
_COSINE_MARGIN = 1e-4


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    The pivot sample size is ``pivots_per_root`` times the square root of the distinct vector count,
    capped at ``max_pivot_values`` floats in total. Each pivot moves to the centroid of its
    near-duplicates in the sample. Pivots more similar than ``max_pivot_cosine`` are then pruned,
    since they would split a cluster of near-duplicates. A signature has ``described`` pivots, the
    vector is indexed under the first ``posted``, and candidate pairs share at least ``min_shared``.
    A task holds two blocks of up to ``block_rows`` rows. A vector is shuffled once per block of
    each of its posting lists, so blocks should be as large as memory allows.
    """

    pivots_per_root: float = 8
    max_pivot_values: int = 2**24
    max_pivot_cosine: float = 0.8
    described: int = 16
    posted: int = 6
    min_shared: int = 4
    block_rows: int = 8192


def cluster_embeddings(
    vectors_df: DataFrame, min_cosine: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    The result has one row per input row. Two rows share an edge if the index finds the pair and the
    double-precision cosine similarity of their ``embedding`` is at least ``min_cosine``. Each
    connected component is labelled with its smallest id, and only that id is marked ``kept``.

    Vectors that are null, empty, zero or contain a null or non-finite value have no edges, and
    vectors of different dimensions never match. Duplicate rows count as matches of each other, and
    rows with the same id share a component. A row with a null id is kept, with no edges or
    component. Other columns are ignored, and empty input produces an empty result.
    """
    keyed_df = _with_hash_key(vectors_df)
    distinct_df = stage(
        keyed_df.filter(col("high").isNotNull())
        .groupBy(*_HASH_KEY_COLUMNS)
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    pivots = _select_pivots(distinct_df, min_cosine, index)
    signatures_df = stage(
        _assign_pivots(
            distinct_df, pivots, _core_cosine_threshold(min_cosine, index), index
        )
    )
    tile_matches_df = _search_tiles(
        _assign_tiles(signatures_df, index), min_cosine, index
    )
    matches_df = stage(tile_matches_df.unionByName(_count_core_edges(signatures_df)))

    duplicates_df = distinct_df.filter("copies > 1").select(
        *_HASH_KEY_COLUMNS, "first_id", col("copies") - 1
    )
    counts_df = matches_df.select(*_HASH_KEY_COLUMNS, "first_id", "n_links").union(
        duplicates_df
    )
    totals_df = counts_df.groupBy(*_HASH_KEY_COLUMNS, "first_id").agg(
        F.sum("n_links").alias("n_links")
    )
    degrees_df = stage(
        join_lookup(
            keyed_df.drop("embedding"), totals_df, _HASH_KEY_COLUMNS, "left"
        ).drop(*_HASH_KEY_COLUMNS)
    )

    edges_df = matches_df.select("first_id", "reaches").union(
        degrees_df.select("vec_id", "first_id")
    )
    labelled_df = degrees_df.join(
        connected_components(edges_df), col("vec_id") == col("node"), "left"
    )
    component = coalesce("component", "vec_id")
    return labelled_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_hash_key(vectors_df: DataFrame) -> DataFrame:
    """Add a 128-bit embedding hash, which is null for rows with a null id or an invalid vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors_df.select(
        col("vec_id").cast("long"),
        "embedding",
        when(is_valid, xxhash64("embedding")).alias("high"),
        when(is_valid, xxhash64(lit(1), "embedding")).alias("low"),
    )


def _select_pivots(
    distinct_df: DataFrame, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    n_vectors, dim = distinct_df.agg(count("*"), mode(size("embedding"), True)).first()
    if not n_vectors:
        return np.ones((1, 1), np.float32)
    max_pivots = index.max_pivot_values / dim
    n_pivots = math.ceil(min(index.pivots_per_root * math.sqrt(n_vectors), max_pivots))
    sample_df = (
        distinct_df.filter(pmod("low", lit(n_vectors)) < 2 * n_pivots)
        .orderBy("high")
        .limit(n_pivots)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    unit_vectors = _normalize_embeddings(sample, dim).astype(np.float32)
    batches = _get_batch_slices(len(sample), len(sample))
    neighbour_sums = np.concatenate(
        [
            (unit_vectors[batch] @ unit_vectors.T > min_cosine) @ unit_vectors
            for batch in batches
        ]
    )
    pivots = _normalize_embeddings(
        arrays.matrix_to_list_array(unit_vectors + neighbour_sums), dim
    ).astype(np.float32)

    is_redundant = np.zeros(len(pivots), bool)
    for batch in batches:
        is_close = pivots[batch] @ pivots[: batch.stop].T > index.max_pivot_cosine
        is_redundant[batch] = np.tril(is_close, batch.start - 1).any(axis=1)
    return pivots[~is_redundant]


def _core_cosine_threshold(min_cosine: float, index: PivotIndex) -> float:
    """Return the pivot similarity that guarantees matches within a core and none across cores."""
    match_angle, pivot_angle = np.arccos(
        np.clip([min_cosine, index.max_pivot_cosine], -1, 1)
    )
    return (
        math.cos(max(min(match_angle, pivot_angle - match_angle), 0) / 2)
        + _COSINE_MARGIN
    )


def _assign_pivots(
    distinct_df: DataFrame, pivots: np.ndarray, core_cosine: float, index: PivotIndex
) -> DataFrame:
    """Add each vector's ``pivots``, nearest first, and an ``in_core`` flag for the nearest."""
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(pivots)
    top_k = min(index.described, len(pivots))
    dim = pivots.shape[1]

    def compute_batch_signatures(embeddings: pa.Array) -> pa.Array:
        distances = (
            -_normalize_embeddings(embeddings, dim).astype(np.float32)
            @ broadcast_pivots.value.T
        )
        nearest = np.argpartition(distances, top_k - 1)[:, :top_k]
        order = np.argsort(np.take_along_axis(distances, nearest, 1), kind="stable")
        signatures = arrays.matrix_to_list_array(
            np.take_along_axis(nearest, order, 1).astype(np.int32)
        )
        has_pivot_dim = pc.list_value_length(embeddings).to_numpy() == dim
        in_core = has_pivot_dim & (-distances.min(axis=1) >= core_cosine)
        return pa.StructArray.from_arrays([signatures, in_core], ["pivots", "in_core"])

    @arrow_udf("struct<pivots:array<int>, in_core:boolean>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        batches = _get_batch_slices(len(embeddings), len(broadcast_pivots.value))
        return pa.concat_arrays(
            [compute_batch_signatures(embeddings[batch]) for batch in batches]
        )

    return distinct_df.withColumn("own", compute_signatures("embedding")).select(
        *distinct_df.columns, "own.*"
    )


def _count_core_edges(signatures_df: DataFrame) -> DataFrame:
    """Count each vector's edges within its core and connect it to the core's smallest id."""
    members_df = signatures_df.filter("in_core").withColumn("core", col("pivots")[0])
    # Safe to broadcast: there is at most one row per pivot, and the pivot count is capped.
    cores_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("n_rows"), F.min("first_id").alias("reaches")
    )
    n_links = (col("n_rows") - col("copies")).alias("n_links")
    counts_df = members_df.join(broadcast(cores_df), "core").select(
        *_HASH_KEY_COLUMNS, "first_id", n_links, "reaches"
    )
    return counts_df.filter("n_links > 0")


def _assign_tiles(signatures_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Assign each vector to one block per posting list and replicate it to that block's tiles.

    If a list's core members exceed one block, they get dedicated blocks that are paired only with
    the regular blocks.
    """
    postings_df = signatures_df.withColumn(
        "list", explode(F.slice("pivots", 1, index.posted))
    )
    rows_per_partition = (
        signatures_df.count() * index.posted // get_shuffle_partitions(signatures_df)
    )
    block_rows = min(index.block_rows, max(rows_per_partition, _MIN_BLOCK_ROWS))
    n_core_rows = count_if("in_core")
    n_isolated_rows = when(n_core_rows > block_rows, n_core_rows).otherwise(0)
    # Safe to broadcast: there is one row per pivot, and the pivot count is capped.
    block_counts_df = postings_df.groupBy("list").agg(
        ceil((count("*") - n_isolated_rows) / block_rows).alias("n_ordinary"),
        ceil(n_isolated_rows / block_rows).alias("n_apart"),
    )
    n_regular_blocks = col("n_ordinary")
    n_core_blocks = col("n_apart")
    other_block = col("other")

    def when_core_block(core_value: Column, regular_value: Column) -> Column:
        return when(col("in_core") & (n_core_blocks > 0), core_value).otherwise(
            regular_value
        )

    block = when_core_block(
        n_regular_blocks + pmod("high", n_core_blocks), pmod("high", n_regular_blocks)
    )
    other_blocks = index_range(
        when_core_block(n_regular_blocks, n_regular_blocks + n_core_blocks)
    )
    paired_df = postings_df.join(broadcast(block_counts_df), "list").withColumn(
        "other", explode(other_blocks)
    )
    tile_id = col("list").cast("long")
    for block_id in (least(block, other_block), greatest(block, other_block)):
        tile_id = shiftleft(tile_id, _BLOCK_BITS) + block_id
    side = sign(block - other_block).cast("byte")
    return paired_df.select(
        *signatures_df.columns, "list", tile_id.alias("tile"), side.alias("side")
    )


def _search_tiles(
    tiles_df: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in arrays.group_sorted_batches(batches, "tile"):
            dims = pc.list_value_length(tile["embedding"]).to_numpy()
            for dim in np.unique(dims):
                yield _search_tile(tile.filter(dims == dim), dim, min_cosine, index)

    sorted_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df), "tile"
    ).sortWithinPartitions("tile")
    schema = "high long, low long, first_id long, n_links long, reaches long"
    return sorted_df.mapInArrow(search_partition, schema)


def _search_tile(
    tile: pa.RecordBatch, dim: int, min_cosine: float, index: PivotIndex
) -> pa.RecordBatch:
    """Count each vector's edges within a tile and connect it to its local component's root."""
    copies = tile["copies"].to_numpy()
    unit_vectors = _normalize_embeddings(tile["embedding"], dim)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_candidate in _iter_candidates(tile, index):
        is_edge = is_candidate & (
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )
        n_links[left] += is_edge @ copies[right]
        n_links[right] += copies[left] @ is_edge
        left_idx, right_idx = np.nonzero(is_edge)
        roots = _update_component_labels(
            roots, np.stack([left[left_idx], right[right_idx]])
        )
    result = tile.select([*_HASH_KEY_COLUMNS, "first_id"]).append_column(
        "n_links", pa.array(n_links)
    )
    return result.append_column("reaches", tile["first_id"].take(roots)).filter(
        n_links > 0
    )


def _iter_candidates(
    tile: pa.RecordBatch, index: PivotIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left row indices, right row indices and candidate pair mask of each subtile."""
    sides = tile["side"].to_numpy()
    pivots = arrays.list_array_to_matrix(tile["pivots"])
    in_core = tile["in_core"].to_numpy(zero_copy_only=False)
    min_shared = min(index.min_shared, pivots.shape[1])
    is_self_join = not sides.any()
    # To avoid double counting, a pair in several posting lists counts only in the lowest list id.
    list_ids = pivots[:, : index.posted]
    is_earlier = list_ids < tile["list"][0].as_py()
    earlier_left, earlier_right = (
        np.where(is_earlier, list_ids, sentinel) for sentinel in (-1, -2)
    )

    def chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[start : start + _SUBTILE_ROWS]
            for start in range(0, len(rows), _SUBTILE_ROWS)
        ]

    for left, right in product(
        *(chunk_rows(np.flatnonzero(mask)) for mask in (sides <= 0, sides >= 0))
    ):
        if is_self_join and left[0] > right[0]:
            continue
        is_candidate = _count_shared_pivots(pivots[left], pivots[right]) >= min_shared
        is_candidate &= (
            _count_shared_pivots(earlier_left[left], earlier_right[right]) == 0
        )
        is_candidate &= ~np.outer(in_core[left], in_core[right])
        if is_self_join:
            is_candidate &= left[:, None] < right
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        yield left[row_mask], right[column_mask], is_candidate[row_mask][:, column_mask]


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each left/right pair by summing rows of a membership matrix."""
    pivot_ids, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(pivot_ids), len(right)), np.uint8)
    membership[codes[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(membership[column] for column in codes[: len(left)].T)


def _update_component_labels(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components joined by new edges, labelling each with its smallest row index."""
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, labels[edges].max(axis=0), labels[edges].min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _normalize_embeddings(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` dimensions and scale them to unit length."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(sizes), dim))
    values = embeddings.flatten().to_numpy()
    matrix[np.arange(dim) < sizes[:, None]] = values[
        arrays.positions_in_segments(sizes) < dim
    ]
    # Rescaling by a power of two is exact and prevents overflow and underflow in the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _get_batch_slices(n_rows: int, n_pivots: int) -> list[slice]:
    """Split rows into batches whose similarity scores against all pivots fit in memory."""
    batch_size = max(1, _MAX_SCORES_PER_BATCH // n_pivots)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]
