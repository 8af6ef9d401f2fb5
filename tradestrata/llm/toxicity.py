"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, prefix stems, bigrams and skip-grams. Each has its own learning rate,
and L1 regularisation keeps the weights sparse, so the broadcast model is small. Training uses a
bounded sample of labelled rows, and scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tradestrata.llm import arrays
from tradestrata.llm.arrays import HashedWords
from tradestrata.llm.columns import valid_utf8_text

THRESHOLD = 0.3

# Offset between the two words of a pair: 1 is a bigram and 2 a skip-gram.
_WORD_PAIR_OFFSETS = (1, 2)
# Prefix lengths used as stems, so that inflected forms of a word share features.
_STEM_BYTES = (5, 7)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_SLICE_BYTES = 512 * 1024
_FILTER_BITS = 22
# Smooths length normalisation, so that one word in a very short text does not get extreme weight.
_LENGTH_PRIOR = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    At most ``max_rows`` labelled documents are sampled by a hash of their id. Sampling stops early
    once ``max_words`` is reached; texts are never truncated. A feature is selected if it is more
    common in toxic documents with a G statistic of at least ``min_evidence``. The remaining fields
    are FTRL's learning rate ``alpha``, smoothing ``beta``, L1/L2 penalties and number of epochs.
    """

    max_rows: int = 16_000
    max_words: int = 12_000_000
    min_evidence: float = 12.0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 5


class ToxicityModel(NamedTuple):
    """Sparse linear model: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of documents with a ``toxic`` label (0 or 1) in ``labels``.

    Labels with a null id or value are ignored. Texts are deduplicated, and a text is toxic if any
    of its labels is. An id with several texts contributes only the lexicographic maximum, which
    keeps the sample within its size limit. Without a toxic example, every score is close to 0.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("is_toxic")
    ).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "is_toxic").limit(config.max_rows)
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    text, is_toxic = (F.max(name).alias(name) for name in ("text", "is_toxic"))
    labelled_docs = (
        texts.join(broadcast(sample), "doc_id").groupBy("doc_id").agg(text, is_toxic)
    )
    examples = labelled_docs.repartition(1).groupBy("text").agg(is_toxic)
    model_df = examples.sortWithinPartitions(xxhash64("text")).mapInArrow(
        lambda batches: _fit_partition(batches, config),
        "features array<long>, weights array<double>, bias double",
    )
    ((features, weights, bias),) = model_df.collect() or [([], [], _prior_bias(0, 0))]
    return ToxicityModel(np.array(features, np.uint32), np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    A null or empty text is scored from the bias alone. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", _build_score_column(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def ftrl_proximal(
    examples: list[tuple[np.ndarray, np.ndarray, bool]],
    n_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to sparse ``(feature indices, values, label)`` examples.

    The bias is an extra coordinate, initialised to the labels' log-odds, with no L1 penalty.
    """
    prior = _prior_bias(sum(label for *_, label in examples), len(examples))
    examples = [
        (np.append(indices, n_features), np.append(x, 1.0), y)
        for indices, x, y in examples
    ]
    z, grad_sq_sum = np.zeros((2, n_features + 1))
    l1 = np.append(np.full(n_features, config.l1), 0)

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        denominator = (
            config.beta + np.sqrt(grad_sq_sum[indices])
        ) / config.alpha + config.l2
        return (
            -np.sign(z[indices])
            * np.maximum(np.abs(z[indices]) - l1[indices], 0)
            / denominator
        )

    for indices, values, label in examples * config.epochs:
        weights = compute_weights(indices)
        old_sum = grad_sq_sum[indices]
        gradient = (_sigmoid(prior + weights @ values) - label) * values
        grad_sq_sum[indices] = new_sum = old_sum + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_sum) - np.sqrt(old_sum)) / config.alpha * weights
        )
    weights = compute_weights(slice(None))
    return weights[:-1], prior + float(weights[-1])


class _Vocabulary:
    """Sorted feature hashes with a lookup-table prefilter that rejects most unknown hashes."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[features >> (32 - _FILTER_BITS)] = True

    def find(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, feature index and sqrt(normalised frequency) of each match."""
        doc_indices, features = _extract_features(words)
        is_candidate = self._may_hold[features >> (32 - _FILTER_BITS)]
        pairs, counts = np.unique(
            doc_indices[is_candidate] << 32 | features[is_candidate], return_counts=True
        )
        doc_indices = pairs >> 32
        features = pairs.astype(np.uint32)
        feature_indices = np.minimum(
            np.searchsorted(self.features, features), len(self.features) - 1
        )
        in_vocabulary = self.features[feature_indices] == features
        values = np.sqrt(
            counts * _LENGTH_PRIOR / (words.counts[doc_indices] + _LENGTH_PRIOR)
        )
        return (
            doc_indices[in_vocabulary],
            feature_indices[in_vocabulary],
            values[in_vocabulary],
        )


def _iter_word_batches(texts: pa.Array) -> Iterator[tuple[slice, HashedWords]]:
    for row_slice in arrays.iter_text_slices(texts, _SLICE_BYTES):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts[row_slice]), _UNICODE_PUNCTUATION, " "
        )
        yield row_slice, arrays.hash_words(normalised, _IS_WORD_BYTE)


def _extract_features(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and 32-bit hash of every feature occurrence."""
    word_to_doc = np.repeat(np.arange(len(words.counts)), words.counts)
    doc_indices = [word_to_doc]
    hashes = [words.hashes]
    for n_bytes in _STEM_BYTES:
        word_indices, stems = arrays.hash_prefixes(words, n_bytes)
        doc_indices.append(word_to_doc[word_indices])
        hashes.append(stems)
    for offset in _WORD_PAIR_OFFSETS:
        is_same_doc = word_to_doc[:-offset] == word_to_doc[offset:]
        pairs = arrays.combine_hashes(
            words.hashes[:-offset] + offset, words.hashes[offset:]
        )
        doc_indices.append(word_to_doc[offset:][is_same_doc])
        hashes.append(pairs[is_same_doc])
    return np.concatenate(doc_indices), (np.concatenate(hashes) >> 32).astype(np.uint32)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _predict_probabilities(ToxicityModel(*broadcast_model.value), texts)
        )

    return score(valid_utf8_text())


def _predict_probabilities(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    vocabulary = _Vocabulary(model.features)
    margins = np.full(len(texts), model.bias)
    for row_slice, words in _iter_word_batches(texts):
        doc_indices, feature_indices, values = vocabulary.find(words)
        margins[row_slice] += np.bincount(
            doc_indices, model.weights[feature_indices] * values, len(words.counts)
        )
    return _sigmoid(margins)


def _fit_partition(
    batches: Iterator[pa.RecordBatch], config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    sample, n_words = [], 0
    for batch in batches:
        for row_slice, words in _iter_word_batches(batch["text"]):
            if n_words >= config.max_words:
                break
            sample.append(
                (words, batch["is_toxic"][row_slice].to_numpy(zero_copy_only=False))
            )
            n_words += len(words.hashes)
    if not sample:
        return

    features, scales = _select_features(sample, config.min_evidence)
    vocabulary, examples = _Vocabulary(features), []
    for words, labels in sample:
        doc_indices, feature_indices, values = vocabulary.find(words)
        boundaries = np.searchsorted(doc_indices, np.arange(1, len(labels)))
        columns = (
            np.split(feature_indices, boundaries),
            np.split(values * scales[feature_indices], boundaries),
            labels.tolist(),
        )
        examples += zip(*columns, strict=True)
    weights, bias = ftrl_proximal(examples, len(features), config)
    is_nonzero = weights != 0
    yield pa.record_batch(
        {
            "features": [features[is_nonzero].astype(np.int64)],
            "weights": [(weights * scales)[is_nonzero]],
            "bias": [bias],
        }
    )


def _select_features(
    sample: list[tuple[HashedWords, np.ndarray]], min_g_statistic: float
) -> tuple[np.ndarray, ...]:
    """Select features by G-test and return them with their toxic-to-clean log ratios as scales.

    A few hundred examples contain millions of features, and most of those that separate the classes
    do so by chance. Filtering on significance first limits overfitting.
    """
    toxic_features = []
    for words, labels in sample:
        doc_indices, features = _extract_features(words)
        pairs = (doc_indices << 32 | features)[labels[doc_indices]]
        toxic_features.append(np.unique(pairs, return_counts=True)[0].astype(np.uint32))
    features, n_toxic = np.unique(np.concatenate(toxic_features), return_counts=True)
    candidates = _Vocabulary(features[n_toxic > 1])
    n_toxic = n_toxic[n_toxic > 1]
    feature_indices = np.concatenate(
        [candidates.find(words)[1].astype(np.int32) for words, _ in sample]
    )
    n_total = np.bincount(feature_indices, minlength=len(n_toxic))

    labels = np.concatenate([labels for _, labels in sample])
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    n_clean = n_total - n_toxic
    g_statistic = 2 * (
        n_toxic * np.log(n_toxic / (n_total * base_rate))
        + n_clean * np.log(np.maximum(n_clean, 1) / (n_total * (1 - base_rate)))
    )
    log_ratio = np.log((n_toxic / base_rate + 2) / (n_clean / (1 - base_rate) + 2))
    is_selected = (g_statistic >= min_g_statistic) & (log_ratio > 0)
    return candidates.features[is_selected], log_ratio[is_selected]


def _prior_bias(n_toxic: int, n_examples: int) -> float:
    return math.log((n_toxic + 0.01) / (n_examples - n_toxic + 1))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
