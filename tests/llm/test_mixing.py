"""Tests for raking to target marginals and sampling with the calibrated probabilities."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import create_df_from_tuples
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import collect_dicts, with_conflicting_columns
from tradestrata.llm import queries, recipe
from tradestrata.llm.mixing import Marginal, calibrate_sampling, sample_mixture
from tradestrata.operators.skew import ROWS_PER_TASK
from tradestrata.sources.scratch import stage

DOCUMENTS_DDL = "doc_id long, source string, lang string, topic int, size long"
TARGET_WEIGHTS = {
    "source": {"big": 0.4, "small": 0.35, None: 0.25},
    "lang": {"en": 0.5, "fr": 0.5},
    "topic": {"0": 0.3, "1": 0.7},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)

    def make_row(doc_id):
        source = rng.choice(["big", "big", "big", "small", None])
        lang = "en" if rng.random() < (0.8 if source == "big" else 0.4) else "fr"
        max_size = 300 if lang == "en" else 99
        return doc_id, source, lang, rng.randrange(2), rng.randrange(max_size)

    return with_conflicting_columns(
        stage(create_df_from_tuples(spark, map(make_row, range(30_000)), DOCUMENTS_DDL))
    )


def make_marginals():
    return [
        Marginal(name, col(name), weights) for name, weights in TARGET_WEIGHTS.items()
    ]


def sum_tokens_by(rows, group_col, weight_col):
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_col]] += row["n_tokens"] * row[weight_col]
    return token_counts


def compute_shares(token_counts):
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def collect_calibrated_rows(calibrated_df):
    return collect_dicts(
        calibrated_df.select("classes.*", "n_tokens", "probability", "sampled")
    )


def test_expected_and_sampled_shares_match_target_marginals(docs):
    rows = collect_calibrated_rows(
        calibrate_sampling(docs, make_marginals(), col("size"), token_share=0.15)
    )
    for name, target in TARGET_WEIGHTS.items():
        expected_tokens = sum_tokens_by(rows, name, "probability")
        assert expected_tokens.total() == pytest.approx(
            0.15 * sum(row["n_tokens"] for row in rows)
        )
        assert compute_shares(expected_tokens) == pytest.approx(target, abs=1e-5)
        assert compute_shares(sum_tokens_by(rows, name, "sampled")) == pytest.approx(
            target, abs=0.025
        )


def test_rare_class_is_fully_sampled_and_unlisted_class_is_excluded(docs):
    source_marginal = Marginal("source", col("source"), {"small": 9, "big": 1})
    rows = collect_calibrated_rows(
        calibrate_sampling(docs, [source_marginal], col("size"), token_share=0.5)
    )
    probabilities = {row["source"]: row["probability"] for row in rows}
    assert (probabilities["small"], probabilities[None]) == (pytest.approx(1), 0)
    total_tokens = sum(row["n_tokens"] for row in rows)
    assert sum_tokens_by(rows, "source", "probability").total() == pytest.approx(
        total_tokens / 2
    )


def test_sample_depends_on_seed_but_not_partitioning(docs):
    def sample_doc_ids(df, seed):
        sampled_df = sample_mixture(df, make_marginals(), col("size"), 0.01, seed)
        assert sampled_df.columns == docs.columns
        return collect_sorted_rows(sampled_df.select("doc_id"))

    assert (
        sample_doc_ids(docs.repartition(5), 0)
        == sample_doc_ids(docs, 0)
        != sample_doc_ids(docs, 1)
    )


def test_high_cardinality_marginal_preserves_all_rows(docs):
    host_marginal = Marginal("host", col("doc_id") % 5_000, exponent=1)
    rows = collect_calibrated_rows(
        calibrate_sampling(docs, [host_marginal], col("size"), token_share=0.5)
    )
    assert [row["probability"] for row in rows] == pytest.approx([0.5] * 30_000)


@pytest.mark.parametrize("name", ["source", "lang"])
def test_many_equal_sized_classes_get_same_probability(spark, any_limits, name):
    columns = {"text": lit("two words"), "source": lit("web"), "lang": lit("en")}
    uniform_df = (
        spark.range(2_000).toDF("doc_id").withColumns(columns | {name: col("doc_id")})
    )
    rows = collect_calibrated_rows(
        calibrate_sampling(uniform_df, **recipe.get_mixture_config())
    )
    assert [row["probability"] for row in rows] == pytest.approx([0.6] * 2_000)


def test_long_tail_sources_are_upweighted_by_individual_size(spark, any_limits):
    sizes = [400] * 1_000 + [100] * 1_000 + [1] * 1_000
    host_rows = [
        (i, f"host{i}" if i else None, "en", 0, size) for i, size in enumerate(sizes)
    ]
    source_marginal = Marginal("source", col("source"), exponent=0.5)
    rows = collect_calibrated_rows(
        calibrate_sampling(
            create_df_from_tuples(spark, host_rows, DOCUMENTS_DDL),
            [source_marginal],
            col("size"),
            token_share=0.5,
        )
    )
    # The smallest sources are fully sampled; the others split the remaining token budget 20:10.
    scale = (250_500 - 1_000) / 30_000
    expected = {400: scale / 20, 100: scale / 10, 1: 1}
    assert len(rows) == len(sizes)
    assert all(
        row["probability"] == pytest.approx(expected[row["n_tokens"]]) for row in rows
    )


def test_source_target_takes_precedence_over_conflicting_language_target(
    spark, any_limits
):
    host_rows = [(i, f"host{i}", "fr" if i < 2 else "en", 0, 100) for i in range(12)]
    weights = {"host0": 9, "host1": 1} | {f"host{i}": 5 for i in range(2, 12)}
    marginals = [Marginal("source", col("source"), weights), make_marginals()[1]]
    rows = collect_calibrated_rows(
        calibrate_sampling(
            create_df_from_tuples(spark, host_rows, DOCUMENTS_DDL),
            marginals,
            col("size"),
            token_share=0.5,
        )
    )
    expected = {source: weight / 10 for source, weight in weights.items()}
    assert {row["source"]: row["probability"] for row in rows} == pytest.approx(
        expected
    )


def test_probabilities_are_unchanged_when_cells_exceed_task_limit(spark, configure):
    sizes_by_source = {"big": (900, 800, 50), None: (500, 600, 50), "small": (20, 1, 0)}
    cells = [
        (0, source, lang, 0, size)
        for source, sizes in sizes_by_source.items()
        for lang, size in zip(("en", None, "fr"), sizes, strict=True)
    ]
    cells_df = stage(create_df_from_tuples(spark, cells, DOCUMENTS_DDL).coalesce(1))
    lang_marginal = Marginal("lang", col("lang"), {"en": 3, None: 2})
    marginals = [Marginal("source", col("source")), lang_marginal]

    def compute_probabilities():
        rows = collect_calibrated_rows(
            calibrate_sampling(cells_df, marginals, col("size"), token_share=0.4)
        )
        return {(row["source"], row["lang"]): row["probability"] for row in rows}

    single_task_result = compute_probabilities()
    assert (single_task_result["small", None], single_task_result["big", "fr"]) == (
        pytest.approx(1),
        0,
    )
    configure({ROWS_PER_TASK: 2})
    assert compute_probabilities() == pytest.approx(single_task_result)


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2 + [(1, "", "", 0, -3)]])
def test_handles_input_without_tokens(spark, rows):
    marginals = [Marginal(name, col(name)) for name in TARGET_WEIGHTS]
    assert_rows_equal(
        sample_mixture(
            create_df_from_tuples(spark, rows, DOCUMENTS_DDL),
            marginals,
            col("size"),
            token_share=1,
        ),
        rows,
    )


def test_query_applies_temperature_sampling_to_source_language_and_topic(
    spark, sample_dir
):
    rows = [
        row | {"all": 1}
        for row in collect_dicts(queries.source_mixing(spark, sample_dir("sf0.01")))
    ]
    for name, exponent in [("source", 0.5), ("lang", 0.8), ("topic", 0.9)]:
        target = compute_shares(
            {
                value: n**exponent
                for value, n in sum_tokens_by(rows, name, "all").items()
            }
        )
        assert len(target) > 1
        assert compute_shares(
            sum_tokens_by(rows, name, "probability")
        ) == pytest.approx(target, abs=1e-4)
