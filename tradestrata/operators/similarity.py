"""Set similarity join using MinHash LSH, which avoids comparing all owners of each item."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tradestrata.operators.skew import (
    ROWS_PER_TASK,
    join_lookup,
    get_limit,
    get_shuffle_partitions,
)
from tradestrata.operators.upsert import latest_per_key
from tradestrata.sources.scratch import checkpoint, stage

HASHES_PER_BAND = 4

# False negative rate for a pair exactly at the threshold; it is lower for more similar pairs.
MISS_RATE = 0.002


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``memberships`` has ``owner`` and ``item`` columns. Returns ``owner_a``, ``owner_b``, their
    ``shared`` item count and their ``similarity``.

    Candidate pairs come from MinHash bands and are verified by exact counts, so false negatives
    are possible but false positives are not. Identical sets are deduplicated before comparison.
    Items are identified by a 64-bit hash.
    """
    # Cluster items by owner so that the wide signature is shuffled once per owner, not per item.
    items = memberships.select("owner", xxhash64("item").alias("item")).distinct()
    items = stage(items.hint("rebalance", "owner").sortWithinPartitions("owner"))
    owners = stage(signatures(items, threshold).filter(col("size") >= min_size))
    unique_sets = stage(latest_per_key(owners, ["set"], ["owner"]))

    overlaps = _count_shared_items(
        find_candidate_pairs(unique_sets, items, threshold), items
    )
    representatives = (
        owners.select("set", "owner")
        .join(unique_sets.select("set", "owner"), "set")
        .drop("set")
    )
    similar_pairs = _expand_representative_pairs(
        overlaps.filter(col("similarity") >= threshold), representatives
    )
    identical_pairs = _pair_within_buckets(
        _drop_singleton_buckets(owners.withColumnRenamed("set", "bucket"))
    )
    return similar_pairs.union(identical_pairs.select("a", "b", "size_a", lit(1.0)))


def signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Compute each owner's set ``size``, MinHash ``bands`` and ``set`` fingerprint."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    band_miss_rate = 1 - threshold**HASHES_PER_BAND
    n_bands = (
        math.ceil(math.log(MISS_RATE) / math.log(band_miss_rate))
        if band_miss_rate
        else 1
    )
    hashes = [xxhash64("item", lit(seed)) for seed in range(n_bands * HASHES_PER_BAND)]
    min_hashes = [F.min(hash_col) for hash_col in hashes]
    return items.groupBy("owner").agg(
        count("*").alias("size"),
        struct(bit_xor(hashes[0]), bit_xor(hashes[1])).alias("set"),
        array(*(xxhash64(*min_hashes[band::n_bands]) for band in range(n_bands))).alias(
            "bands"
        ),
    )


def find_candidate_pairs(
    sets: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Find owner pairs (``a``, ``b``) with a matching `signatures` band and compatible set sizes.

    A few frequent items can fill an LSH bucket with owners that share nothing else. Oversized
    buckets are therefore split by their owners' rarest items (prefix filtering), with no loss of
    recall.
    """
    entries = _drop_singleton_buckets(sets.withColumn("bucket", explode("bands")))
    is_oversized = col("count") > _tile_size(sets)
    oversized = entries.filter(is_oversized)
    if not oversized.isEmpty():
        prefix_items = _select_prefix_items(
            oversized.select("owner", "size").distinct(), items, threshold
        )
        rebucketed = oversized.join(prefix_items, "owner").withColumn(
            "bucket", xxhash64("bucket", "item")
        )
        entries = entries.filter(~is_oversized).unionByName(
            _drop_singleton_buckets(rebucketed)
        )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    return _pair_within_buckets(entries).filter(size_ratio >= threshold).distinct()


def _select_prefix_items(
    owners: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Select a rarest-first prefix of each set, long enough that similar sets' prefixes overlap."""
    owner_items = items.join(owners, "owner")
    with_counts = join_lookup(
        owner_items, owner_items.groupBy("item").count(), ["item"]
    )
    n_rarer_items = (
        row_number().over(Window.partitionBy("owner").orderBy("count", "item")) - 1
    )
    max_similarity = (col("size") - n_rarer_items) / col("size")
    prefix_items = with_counts.withColumn(
        "is_needed", max_similarity >= threshold
    ).filter("is_needed")
    return prefix_items.select("owner", "item")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop each ``bucket`` that has only one owner, and add the bucket size as ``count``."""
    counts = entries.groupBy("bucket").count().filter("count > 1")
    return checkpoint(
        join_lookup(entries.select("bucket", "owner", "size"), counts, ["bucket"])
    )


def _tile_size(df: DataFrame) -> int:
    return math.isqrt(get_limit(df, ROWS_PER_TASK))


def _pair_within_buckets(entries: DataFrame) -> DataFrame:
    """Generate all owner pairs within each bucket, with ``a < b``.

    Large buckets are split into tiles, each producing about as many pairs as the per-task limit.
    """
    n_blocks = ceil(col("count") / _tile_size(entries))
    owner_block = pmod(xxhash64("owner"), n_blocks)
    partner_block = explode(sequence(lit(0), n_blocks - 1))
    replicated = entries.select("bucket", "owner", "size", owner_block, partner_block)
    tile_cols = ["bucket", "row", "column"]
    n_partitions = get_shuffle_partitions(entries)
    left = replicated.toDF("bucket", "a", "size_a", "row", "column").repartition(
        n_partitions, *tile_cols
    )
    right = replicated.toDF("bucket", "b", "size_b", "column", "row").repartition(
        n_partitions, *tile_cols
    )
    return left.join(right.hint("merge"), tile_cols).filter("a < b").drop(*tile_cols)


def _count_shared_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each pair's intersection size and similarity, using joins to avoid collecting sets."""
    candidates = checkpoint(candidates)
    candidate_owners = candidates.select(
        explode(array("a", "b")).alias("owner")
    ).distinct()
    items = join_lookup(items, candidate_owners, ["owner"], "left_semi")
    intersection_size = count("*")
    union_size = col("size_a") + col("size_b") - intersection_size
    return (
        candidates.join(items.toDF("a", "item"), "a")
        .join(items.toDF("b", "item"), ["b", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(
            intersection_size.alias("shared"),
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _expand_representative_pairs(
    pairs: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Expand each pair of representatives into all pairs of the owners they represent."""
    return (
        pairs.join(representatives.toDF("one", "a"), "a")
        .repartition(get_shuffle_partitions(pairs), "one")
        .join(representatives.toDF("other", "b"), "b")
        .select(
            least("one", "other").alias("owner_a"),
            greatest("one", "other").alias("owner_b"),
            "shared",
            "similarity",
        )
    )
