"""Tests for the pivot index against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, randn

from tests.builders import create_df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tradestrata.llm.embedding_dedup import PivotIndex, cluster_embeddings


def table(spark, rows, element_type="float"):
    return with_conflicting_columns(
        create_df_from_tuples(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        )
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Return randomly rotated unit vectors with the given cosine similarity to the originals."""
    base = normalize_vectors(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def build_adjacency_matrix(vectors):
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def assert_matches_brute_force(spark, vectors, block_rows=70):
    adjacency = build_adjacency_matrix(vectors)
    component_ids = brute_force_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    df = table(spark, enumerate(vectors.tolist()))
    assert_rows_equal(
        cluster_embeddings(df, index=PivotIndex(block_rows=block_rows)),
        [
            (vec_id, int(adjacency[vec_id].sum()), min_id, vec_id == min_id)
            for vec_id, min_id in component_ids.items()
        ],
    )


@pytest.mark.parametrize("shift", [0, 1])
def test_high_recall_and_no_false_positives_near_threshold(spark, shift):
    rng = np.random.default_rng(1)
    base = rng.normal(shift, size=(3_000, 64))
    above = rotate_vectors(rng, base[:1_000], 0.951)
    below = rotate_vectors(rng, base[-500:], 0.949)
    vectors = np.vstack([base, above, below])
    result = (
        cluster_embeddings(table(spark, enumerate(vectors.tolist())))
        .toArrow()
        .sort_by("vec_id")
    )
    degrees = result["n_links"].to_numpy()
    expected_degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum() > 0


def test_dense_cluster_spanning_many_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(1, 32))
    chain = [rng.normal(size=(1, 32))]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.97))
    cluster = rotate_vectors(rng, centre.repeat(300, axis=0), 0.977)
    duplicates = cluster[:1].repeat(200, axis=0)
    vectors = np.vstack([cluster, duplicates, *chain, rng.normal(size=(500, 32))])
    assert_matches_brute_force(spark, rng.permutation(vectors))


def test_blocks_with_multiple_sub_blocks_match_brute_force(spark):
    rng = np.random.default_rng(4)
    cluster = rotate_vectors(rng, rng.normal(size=(1, 32)).repeat(2_600, axis=0), 0.95)
    assert_matches_brute_force(spark, cluster, block_rows=1_400)


@pytest.mark.parametrize("between_centres", [0.79, 0.95])
def test_tight_clusters_with_border_points_match_brute_force(spark, between_centres):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(1, 8))
    centres = np.vstack([centre, rotate_vectors(rng, centre, between_centres)])
    counts_by_cosine = {0.999: 150, 0.988: 40, 0.97: 15, 0.94: 15}
    groups = [
        rotate_vectors(rng, centres.repeat(n, axis=0), cosine)
        for cosine, n in counts_by_cosine.items()
    ]
    assert_matches_brute_force(
        spark, rng.permutation(np.vstack([*groups, groups[0][:20]]))
    )


def test_tight_cluster_skips_pairwise_block_comparison(spark):
    """With two rows per block, an all-pairs comparison would need hundreds of millions of tiles."""
    n_vectors = 40_000
    near_duplicate = array(*(1 + randn(seed) / 50 for seed in range(16))).alias(
        "embedding"
    )
    df = spark.range(n_vectors).select(col("id").alias("vec_id"), near_duplicate)
    clusters_df = cluster_embeddings(df, index=PivotIndex(block_rows=2))
    assert_rows_equal(
        clusters_df.groupBy("n_links", "component_id").count(),
        [(n_vectors - 1, 0, n_vectors)],
    )


def test_handles_edge_case_rows(spark, any_limits):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    similar_2d = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-310, 1e-310]),
    ]
    similar_3d = [(30, [1.0, 1.0, 0.0]), (31, [2.0, 2.0, 0.1])]
    rows = [
        *enumerate(invalid_vectors),
        *similar_2d,
        *similar_3d,
        (40, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 40, None]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_2d]
    expected += [(vec_id, 1, 30, vec_id == 30) for vec_id, _ in similar_3d]
    assert_rows_equal(cluster_embeddings(table(spark, rows, "double")), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert_rows_equal(
        cluster_embeddings(table(spark, rows)), [(1, 0, 1, True)] * len(rows)
    )
