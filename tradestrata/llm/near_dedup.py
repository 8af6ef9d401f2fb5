"""Near-duplicate detection using min-max hash LSH, verified against full shingle sets.

1. Identical shingle sets are deduplicated, so each group of exact duplicates is searched once.
2. Buckets with the same minimum document id form a group. Each group is partitioned into blocks of
   bounded weight. A task compares a block's same-bucket documents and emits only a spanning forest.
3. An oversized (multi-block) group may still contain several clusters. Members outside the largest
   cluster are then compared, by block pair, with every document sharing a bucket. If there are
   many, as with shared boilerplate, those with too many exclusive shingles are pruned first.

Buckets are never capped, candidate pairs are never materialized, and pruning loses no true matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tradestrata.llm import arrays
from tradestrata.llm.columns import text_or_empty
from tradestrata.llm.min_max_hash import MinMaxHash
from tradestrata.operators.graph import connected_components
from tradestrata.operators.skew import (
    broadcast_if_small,
    join_lookup,
    get_shuffle_partitions,
)
from tradestrata.sources.scratch import stage

_SLICE_BYTES = 256 * 1024
# A document's weight is its shingle count plus this overhead, which also bounds documents per block.
_BASE_WEIGHT = 250
# A block fits about this many documents of any length; otherwise few pairs would be compared.
_MIN_BLOCK_DOCS = 8
# Blocks shrink by at most this factor to spread the work across all tasks.
_MAX_SHRINK_FACTOR = 8
_EITHER_SIDE = -1


def cluster_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    hasher: MinMaxHash = MinMaxHash(),
    block_weight: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are connected if the Jaccard similarity of their ASCII-lower-cased word shingles is at
    least ``min_percent``. Each component is identified by its smallest id, the only one kept.

    Texts are never truncated. A text shorter than the shingle size yields one shingle; a null text
    or one without words yields none and matches nothing. Rows that share an id are one document,
    which can match through any of its texts. A row with a null id is kept and has no component.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = stage(_compute_sketches(texts, hasher, with_sets=False))

    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    with_leaders = join_lookup(
        valid_sketches,
        _find_group_leaders(valid_sketches, "digest"),
        ["digest"],
        "left",
    )
    is_exact_duplicate = coalesce(col("leader") != col("doc_id"), lit(False))
    members = _get_group_members(with_leaders.filter(~is_exact_duplicate))

    candidate_texts = texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    shingle_sets = stage(_compute_sketches(candidate_texts, hasher, with_sets=True))
    edges = _find_near_duplicate_edges(members, shingle_sets, min_percent, block_weight)
    components = connected_components(
        edges.union(with_leaders.filter(is_exact_duplicate).select("doc_id", "leader"))
    )

    labelled = sketches.join(components, col("doc_id") == col("node"), "left")
    component = coalesce("component", "doc_id")
    is_kept = component.eqNullSafe(col("doc_id")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by `cluster_near_duplicates`, with all their columns."""
    duplicate_ids = broadcast_if_small(
        cluster_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, hasher: MinMaxHash, with_sets: bool
) -> DataFrame:
    """Compute each text's shingle count, digest, band keys and, optionally, shingle set.

    Shingle sets are larger than the texts, so they are recomputed for candidates only.
    """
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, shingles array<long>"

    def sketch_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = hasher.shingle_sets(rows["text"])
        prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
        np.cumsum([shingles, arrays.mix64(shingles)], axis=1, out=prefix_sums[:, 1:])
        digests = np.diff(prefix_sums[:, offsets]).T.ravel()
        shingle_sets = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": arrays.to_binary_array(digests, 2 * np.arange(len(offsets))),
                "bands": arrays.matrix_to_list_array(
                    hasher.band_keys(hasher.signatures(shingles, offsets))
                ),
                "shingles": (
                    shingle_sets
                    if with_sets
                    else pa.nulls(len(rows), shingle_sets.type)
                ),
            }
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                sketch_batch(batch[row_slice])
                for row_slice in arrays.iter_text_slices(batch["text"], _SLICE_BYTES)
            )

    return texts.mapInArrow(sketch_partition, schema)


def _find_group_leaders(rows: DataFrame, key: str) -> DataFrame:
    """Return the minimum ``doc_id`` as ``leader`` for each key with more than one row."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), count("*").alias("n_rows")
    )
    return key_stats.filter(col("n_rows") > 1).select(key, "leader")


def _get_group_members(sketches: DataFrame) -> DataFrame:
    """Pair each document with each distinct ``leader`` of the LSH buckets it shares."""
    weight = (col("n_shingles") + _BASE_WEIGHT).alias("weight")
    bucket_entries = sketches.select("doc_id", weight, explode("bands").alias("bucket"))
    collisions = join_lookup(
        bucket_entries, _find_group_leaders(bucket_entries, "bucket"), ["bucket"]
    )
    return stage(collisions.select("leader", "doc_id", "weight").distinct())


def _find_near_duplicate_edges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_weight: int
) -> DataFrame:
    """Return edges spanning each cluster, comparing within blocks and then across block pairs."""
    weight_per_partition = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(members)
    limit = min(
        block_weight, max(weight_per_partition, block_weight // _MAX_SHRINK_FACTOR)
    )
    members = members.withColumn(
        "weight", least("weight", lit(limit // _MIN_BLOCK_DOCS + 1))
    )
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum("weight") / limit).alias("n_blocks")
    )
    oversized_groups = broadcast_if_small(block_counts.filter(col("n_blocks") > 1))
    edges = _compare_tiles(
        _assign_initial_blocks(members.join(oversized_groups, "leader", "left")),
        shingle_sets,
        min_percent,
    )
    if not oversized_groups.count():
        return edges
    clusters = connected_components(edges).toDF("doc_id", "class")
    clustered = members.join(oversized_groups, "leader").join(
        clusters, "doc_id", "left"
    )
    clustered = stage(clustered.withColumn("class", coalesce("class", "doc_id")))
    groups_to_prune = broadcast_if_small(
        _compute_group_stats(clustered, limit)
        .filter(col("n_outside") > 1)
        .select("leader")
    )
    if groups_to_prune.count():
        candidates = _prune_unmatchable_members(
            clustered.join(groups_to_prune, "leader"), shingle_sets, min_percent
        )
        clustered = stage(
            clustered.join(groups_to_prune, "leader", "left_anti").unionByName(
                candidates
            )
        )
    return clusters.union(
        _compare_tiles(_block_pairs(clustered, limit), shingle_sets, min_percent)
    )


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Hash each group into blocks, using two salts for oversized groups so that blocks overlap."""
    salts = when(col("n_blocks").isNull(), lit([0])).otherwise(lit([0, 1]))
    block = pmod(xxhash64("leader", "doc_id", "deal"), coalesce("n_blocks", lit(1)))
    return members.withColumn("deal", explode(salts)).select(
        xxhash64("leader", "deal", block).alias("tile"),
        "doc_id",
        col("doc_id").alias("class"),
        lit(_EITHER_SIDE).alias("side"),
    )


def _compute_group_stats(members: DataFrame, limit: int) -> DataFrame:
    """Return each group's ``largest`` cluster and the block counts inside and outside it."""
    cluster_weights = members.groupBy("leader", "class").agg(
        F.sum("weight").alias("weight")
    )
    return cluster_weights.groupBy("leader").agg(
        F.max(struct("weight", "class"))["class"].alias("largest"),
        ceil(F.max("weight") / limit).alias("n_inside"),
        ceil((F.sum("weight") - F.max("weight")) / limit).alias("n_outside"),
    )


def _prune_unmatchable_members(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop members with too many cluster-exclusive shingles to match another cluster.

    The Jaccard upper bound assumes a match that contains all of the member's other shingles and
    has the group's minimum number of exclusive shingles.
    """
    text_keys = ["doc_id", "digest", "n_shingles"]
    member_sets = shingle_sets.join(
        broadcast_if_small(members.select("doc_id", "class").distinct()), "doc_id"
    )
    doc_shingles = member_sets.select(
        *text_keys, "class", explode("shingles").alias("shingle")
    )
    shared_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("class") < F.max("class")).alias("is_shared")
    )
    flagged_shingles = join_lookup(
        doc_shingles, shared_flags.filter("is_shared"), ["shingle"], "left"
    )
    # Use a fraction of the rows so that repeated texts do not inflate the count.
    n_exclusive = count_if(isnull("is_shared")) * col("n_shingles") / count("*")
    exclusive_counts = flagged_shingles.groupBy(*text_keys).agg(
        n_exclusive.alias("n_own")
    )

    with_counts = stage(members.join(exclusive_counts, "doc_id"))
    group_minimums = with_counts.groupBy("leader").agg(F.min("n_own").alias("fewest"))
    n_shingles = col("n_shingles")
    can_match = 100 * (n_shingles - col("n_own")) >= min_percent * (
        n_shingles + col("fewest")
    )
    return (
        with_counts.join(broadcast_if_small(group_minimums), "leader")
        .filter(can_match)
        .select(*members.columns)
    )


def _block_pairs(members: DataFrame, limit: int) -> DataFrame:
    """Pair each block outside a group's largest cluster with every block in that group."""
    group_stats = _compute_group_stats(members, limit).filter(col("n_outside") > 0)
    unresolved_members = members.join(broadcast_if_small(group_stats), "leader")

    def choose_by_cluster(if_largest: Column, otherwise: Column) -> Column:
        return when(col("class") == col("largest"), if_largest).otherwise(otherwise)

    n_inside = col("n_inside")
    n_outside = col("n_outside")
    doc_hash = xxhash64("doc_id")
    block = choose_by_cluster(
        n_outside + pmod(doc_hash, n_inside), pmod(doc_hash, n_outside)
    )
    paired_blocks = sequence(
        lit(0), choose_by_cluster(n_outside, n_outside + n_inside) - 1
    )
    other_block = col("other")
    return unresolved_members.withColumn("other", explode(paired_blocks)).select(
        xxhash64(
            "leader", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        "doc_id",
        "class",
        when(block == other_block, _EITHER_SIDE)
        .otherwise((block < other_block).cast("int"))
        .alias("side"),
    )


def _compare_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _merge_clusters(tile, min_percent)
            for tile in arrays.group_sorted_batches(batches, "tile")
        )

    tiles = shingle_sets.join(broadcast_if_small(assignments), "doc_id").repartition(
        get_shuffle_partitions(shingle_sets), "tile"
    )
    return tiles.sortWithinPartitions("tile").mapInArrow(
        process_partition, "class long, merged_into long"
    )


def _merge_clusters(tile: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Compare same-bucket documents across a tile's sides and return the resulting cluster merges.

    Pairs already in the same cluster are skipped.
    """
    initial_labels, sides, sizes = (
        tile[name].to_numpy() for name in ("class", "side", "n_shingles")
    )
    labels = initial_labels.copy()
    bands = np.ascontiguousarray(arrays.list_array_to_matrix(tile["bands"]).T)
    shingles = tile["shingles"].flatten().to_numpy()
    _, shingle_ids, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    starts = arrays.sizes_to_offsets(sizes)[:-1]
    shingle_sets = np.split(shingle_ids, starts[1:])
    in_current_doc = np.zeros(len(doc_frequencies), bool)
    max_overlap = np.add.reduceat(
        doc_frequencies[shingle_ids] > 1, starts, dtype=np.int64
    )

    def meets_threshold(
        overlap: np.ndarray, row: int, other_rows: np.ndarray | slice
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[row] + sizes[other_rows] - overlap)

    for row in range(1, len(tile)):
        is_eligible = meets_threshold(
            np.minimum(max_overlap[row], max_overlap[:row]), row, slice(row)
        )
        is_eligible &= labels[:row] != labels[row]
        if sides[row] != _EITHER_SIDE:
            is_eligible &= sides[:row] != sides[row]
        if not is_eligible.any():
            continue
        candidates = np.flatnonzero(
            is_eligible & (bands[:, :row] == bands[:, row, None]).any(axis=0)
        )
        in_current_doc[shingle_sets[row]] = True
        # One match merges a whole cluster, so check candidates in batches that start small.
        batch_size = 4
        while len(candidates):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            is_shared = in_current_doc[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in batch.tolist()]
                )
            ]
            overlap = np.add.reduceat(
                is_shared, arrays.sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            for matched_label in set(
                labels[batch[meets_threshold(overlap, row, batch)]].tolist()
            ):
                labels[labels == max(matched_label, labels[row])] = min(
                    matched_label, labels[row]
                )
            candidates = candidates[labels[candidates] != labels[row]]
            batch_size = 8 * batch_size
        in_current_doc[shingle_sets[row]] = False

    is_merged = labels != initial_labels
    return pa.record_batch(
        {"class": initial_labels[is_merged], "merged_into": labels[is_merged]}
    )
