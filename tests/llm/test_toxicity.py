"""Tests for the toxicity model on holdout data. All insults here are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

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
from tradestrata.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    ftrl_proximal,
    score_toxicity,
)
from tradestrata.sources.datasets import get_input_path


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_df_from_tuples(spark, rows, "doc_id long, toxic int")
    )


def generate_examples(seed, count):
    """Generate labelled texts that are separable only by a unigram, bigram or skip-gram."""
    rng = Random(seed)

    def make_text(is_toxic):
        gap_word = f"w{rng.random()}".replace(".", "")
        insult = rng.choice(["“Grobnik!”", "wet sock", f"go {gap_word} away"])
        benign_text = f"sock {generate_text(rng, 3)} away {generate_text(rng, 3)} wet {generate_text(rng, 3)} go"
        return f"{benign_text} {generate_text(rng, 30)} {insult * is_toxic} {generate_text(rng, 30)}"

    labels = [int(rng.random() < 0.2) for _ in range(count)]
    return list(map(make_text, labels)), labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_examples(1, 1_500)
    edge_case_labels = [(None, 1), (0, None), (-1, 1), (1, labels[1])]
    docs = create_documents_df(
        spark, [*enumerate(texts), (None, "x"), (2, texts[2]), (3, None)]
    )
    return fit_toxicity(
        docs, create_labels_df(spark, [*enumerate(labels), *edge_case_labels])
    )


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    texts, labels = generate_examples(2, 500)
    docs = create_documents_df(spark, enumerate(texts))
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and len(model.weights) < 100
    assert_rows_equal(
        non_toxic_df.select("doc_id"),
        [(doc_id,) for doc_id, is_toxic in enumerate(labels) if not is_toxic],
    )


def test_detects_unseen_insult_variants_by_stem(spark, model):
    rng = Random(6)
    words = ["grobniks", "Grobnikish", "grocer", "grow"]
    docs = create_documents_df(
        spark, enumerate(f"{generate_text(rng, 30)} {word}, {word}!" for word in words)
    )
    assert_rows_equal(drop_toxic(docs, model).select("doc_id"), [(2,), (3,)])


def test_training_examples_are_deduplicated_by_doc_id(spark):
    texts, _ = generate_examples(7, 300)
    labels_df = create_labels_df(spark, [(1, 1)])
    multi_text_model, single_text_model = (
        fit_toxicity(
            create_documents_df(spark, [(1, text) for text in training_texts]),
            labels_df,
        )
        for training_texts in (texts, [max(texts)])
    )
    assert multi_text_model.bias == single_text_model.bias


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = generate_text(Random(3), 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (None, long_text),
        (7, long_text + " grobnik" * 4_000),
    ]
    *edge_case_scores, benign_score, duplicate_score, toxic_score = (
        row["score"]
        for row in collect_dicts(
            score_toxicity(create_documents_df(spark, rows), model)
        )
    )
    assert (
        len(edge_case_scores) == len(EDGE_CASE_TEXTS)
        and len(set(edge_case_scores)) == 1
        and 0 < edge_case_scores[0] < THRESHOLD
    )
    assert benign_score == duplicate_score < THRESHOLD < toxic_score <= 1
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    no_positives_model = fit_toxicity(docs, create_labels_df(spark, labels))
    assert drop_toxic(docs, no_positives_model).count() == len(EDGE_CASE_TEXTS)


def test_l1_regularization_zeroes_most_noise_weights():
    rng = np.random.default_rng(4)
    labels = rng.random(600) < 0.3
    examples = [
        (np.array([int(y), 2 + i % 300]), np.ones(2), y) for i, y in enumerate(labels)
    ]
    sparse_weights, dense_weights = (
        ftrl_proximal(examples, 302, TrainingConfig(l1=l1))[0] for l1 in (1, 0)
    )
    assert sparse_weights[0] < -1 < 1 < sparse_weights[1]
    assert np.count_nonzero(sparse_weights[2:]) < 10 and dense_weights[2:].all()


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    texts, _ = generate_examples(5, 400)
    labels = [
        int(is_held_out(doc_id) and "Grobnik" in text)
        for doc_id, text in enumerate(texts)
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        get_input_path(str(tmp_path), "documents")
    )
    create_labels_df(spark, enumerate(labels)).write.parquet(
        get_input_path(str(tmp_path), "labels")
    )
    assert sum(labels) > 3
    assert (
        len(
            {
                row["score"]
                for row in collect_dicts(queries.toxicity(spark, str(tmp_path)))
            }
        )
        == 1
    )


def test_query_meets_precision_and_recall_targets_on_holdout(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity(spark, sample_dir("sf0.1")))
    }
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in results_by_id.items()
    )
    labels = read_table(sample_dir("sf0.1"), "labels")
    labelled_rows = [(results_by_id[row["doc_id"]], row["toxic"]) for row in labels]
    predicted, actual = np.array(
        [(row["predicted"], y) for row, y in labelled_rows if row["held_out"]]
    ).T
    assert predicted @ actual >= max(0.97 * predicted.sum(), 0.88 * actual.sum())
