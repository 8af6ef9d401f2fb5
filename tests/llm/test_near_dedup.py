"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    brute_force_components,
    generate_text,
    split_words,
)
from tradestrata.llm import near_dedup, queries
from tradestrata.llm.min_max_hash import MinMaxHash
from tradestrata.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates


def get_shingles(text):
    words = split_words(ascii_lower(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_duplicate_clusters(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 175 * len(a & b) >= 75 * (len(a) + len(b))
    )
    component_ids = brute_force_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def generate_near_duplicate_texts():
    """Generate duplicates, near-threshold variants, a long chain and texts sharing a passage."""
    rng = Random(1)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    chain_words = generate_text(rng, 700).split(" ")
    variants = [
        apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(250)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(rng, rng.randint(10, 40))}" for _ in range(150)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)
    ]
    boundary_texts = [
        "a b c d e f g",
        "A B C D E F G h",
        "k l m n o p",
        "k l m n o p q",
    ]
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *shared_passage_texts,
        *chain_texts,
        *boundary_texts,
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 900)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_weight", [400_000, 6_000])
def test_clusters_match_brute_force_on_edge_cases(spark, block_weight):
    rows = list(enumerate(generate_near_duplicate_texts(), -7))
    rows += [*rows[:9], (None, "one"), (9_000, "one"), (9_000, "a b c d e f g")]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), block_weight=block_weight
    )
    assert_rows_equal(clusters_df, reference_duplicate_clusters(rows))


def test_shared_passage_does_not_trigger_pairwise_block_comparison(spark, monkeypatch):
    rng = Random(3)
    original_block_pairs = near_dedup._block_pairs
    paired_ids = set()

    def spy_block_pairs(members, limit):
        paired_ids.update(row.doc_id for row in members.collect())
        return original_block_pairs(members, limit)

    monkeypatch.setattr(near_dedup, "_block_pairs", spy_block_pairs)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 25)}" for _ in range(1_000)]
    docs = create_documents_df(spark, enumerate([*texts, f"{texts[7]} more"]))
    dropped_df = cluster_near_duplicates(docs, block_weight=20_000).filter("NOT kept")
    assert_rows_equal(dropped_df.select("doc_id", "component_id"), [(1_000, 7)])
    assert len(paired_ids) < 10


def test_keeps_one_document_per_cluster_and_preserves_columns(spark, any_limits):
    docs = create_documents_df(
        spark, [(3, "a b"), (2, "A  b"), (1, None), (0, None), (None, "a b")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (1,), (0,), (None,)])


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher, rng = MinMaxHash(), Random(2)
    originals = [generate_text(rng, 204) for _ in range(400)]
    truncated = [" ".join(text.split(" ")[:154]) for text in originals]
    shingle_sets = (
        hasher.shingle_sets(pa.array(texts)) for texts in (originals, truncated)
    )
    original_sigs, truncated_sigs = (
        hasher.signatures(*shingles) for shingles in shingle_sets
    )
    min_matches, max_matches = np.split(original_sigs == truncated_sigs, 2, axis=1)
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.75, 0.75], abs=0.01
    )
    assert (original_sigs == truncated_sigs).mean(
        axis=1
    ).var() < 0.65 * min_matches.mean(axis=1).var()
    collisions = hasher.band_keys(original_sigs) == hasher.band_keys(truncated_sigs)
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.75**5, abs=0.015
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(sample_dir("sf0.001"), "documents")
    ]
    assert_rows_equal(
        queries.minhash_near_dedup(spark, sample_dir("sf0.001")),
        reference_duplicate_clusters(rows),
    )
