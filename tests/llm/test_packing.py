"""Tests for tokenization and sequence packing, using exact round trips and known optima."""

import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import read_table, create_df_from_tuples
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_dicts,
    with_conflicting_columns,
)
from tradestrata.llm import queries
from tradestrata.llm.packing import assemble_sequences, pack_sequences
from tradestrata.llm.packing_plan import (
    best_fit_decreasing,
    compute_knapsack_values,
    plan_sequences,
)
from tradestrata.llm.tokens import WordEncoder, tokenize_and_chunk


def reference_token_chunks(definition, rows, max_length):
    tokenizer = Tokenizer.from_str(definition)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        ):
            start = max(end - max_length, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def get_sequence_lengths(packed_rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_cached_word_encoding_matches_tokenizer(definition, monkeypatch):
    monkeypatch.setattr("tradestrata.llm.tokens._MAX_REMEMBERED_BYTES", 30_000)
    rng = Random(1)
    tokenizer = Tokenizer.from_str(definition)
    encoder = WordEncoder(definition)
    fragments = [*"    \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000a1.é«€\U0001f600"]
    fragments += ["'s", "the", "<|endoftext|>"]
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packing_round_trips_token_ids_on_edge_cases(spark, definition):
    rng = Random(2)
    texts = [generate_text(rng, rng.randrange(30)) for _ in range(200)]
    boundary_texts = [" a" * count for count in (62, 63, 64, 127)]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, *boundary_texts, generate_text(rng, 20_000)]
        )
    )
    rows += [(None, "x")] * 2
    packed_df = pack_sequences(
        tokenize_and_chunk(create_documents_df(spark, rows), max_length=64), capacity=64
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        reference_token_chunks(definition, rows, 64),
    )

    packed_rows = collect_dicts(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert 4 * sum(get_sequence_lengths(packed_rows, 64)) == sum(
        map(len, sequences.values())
    )
    for row in packed_rows:
        assert sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])


def test_handles_skewed_and_invalid_lengths(spark, any_limits):
    lengths = [*[3] * 3_000, *[7] * 2_000, *[4] * 500, 0, -1, None]
    rows = ((i // 2, 0, length, 9) for i, length in enumerate(lengths))
    chunks_df = with_conflicting_columns(
        create_df_from_tuples(
            spark, rows, "doc_id long, piece int, length long, offset int"
        )
    )
    packed_rows = collect_dicts(pack_sequences(chunks_df, capacity=10))
    assert {row["length"] for row in packed_rows if row["sequence_id"] is None} == {
        0,
        -1,
        None,
    }
    assigned_rows = [row for row in packed_rows if row["offset"] is not None]
    assert get_sequence_lengths(assigned_rows, 10) == [10] * 2_500
    with pytest.raises(ValueError, match="longer than 5"):
        pack_sequences(chunks_df, capacity=5)


def test_handles_empty_input(spark, definition):
    assert pack_sequences(tokenize_and_chunk(create_documents_df(spark, []))).isEmpty()


def test_knapsack_matches_brute_force():
    lengths = np.array([3, 5, 8])
    prices = np.array([0.2, 0.45, 0.7])
    item_counts = np.array(list(product(range(8), repeat=3)))
    expected = [
        (item_counts @ prices)[item_counts @ lengths <= capacity].max()
        for capacity in range(22)
    ]
    assert compute_knapsack_values(lengths, prices, 21) == pytest.approx(expected)


@pytest.mark.parametrize("copies", [100, 10**11])
def test_plan_is_near_optimal_on_best_fit_worst_case(copies):
    histogram = {51: 6 * copies, 27: 6 * copies, 26: 6 * copies, 23: 12 * copies}
    assert best_fit_decreasing(histogram, 100).total() == 11 * copies
    assert plan_sequences(histogram, 100).total() <= 9.01 * copies


@pytest.mark.parametrize("seed", range(12))
def test_plan_covers_length_histogram_exactly(seed):
    rng = Random(seed)
    sizes = rng.sample(range(1, 129), rng.choice([0, 1, 3, 40, 128]))
    histogram = {size: int(10 ** rng.uniform(0, 9)) for size in sizes}
    plan = plan_sequences(histogram, 128)
    planned_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert sum(size * n_chunks for size, n_chunks in pattern) <= 128
        planned_counts.update(
            {size: n_chunks * n_sequences for size, n_chunks in pattern}
        )
    assert (
        planned_counts == histogram
        and plan.total() <= best_fit_decreasing(histogram, 128).total()
    )


def test_planner_memory_is_bounded_with_many_tiny_chunks():
    histogram = {1: 50_000, 2: 5_000} | dict.fromkeys(range(100, 2048, 100), 3_000)
    tracemalloc.start()
    plan_sequences(histogram, 2048)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 30_000_000


def test_query_wastes_less_than_two_sequences_of_capacity(
    spark, sample_dir, definition
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(sample_dir("sf0.01"), "documents")
    ]
    packed_df = queries.best_fit_packing(spark, sample_dir("sf0.01"))
    expected = [
        (*chunk_fields, zlib.crc32(ids))
        for *chunk_fields, ids in reference_token_chunks(definition, rows, 2048)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        sum(
            2048 - length
            for length in get_sequence_lengths(collect_dicts(packed_df), 2048)
        )
        < 2 * 2048
    )
