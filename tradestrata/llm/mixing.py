"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Documents are grouped into cells, one per combination of classes such as source, language and
topic. Cell token counts are raked until every marginal meets its target, then each document is
sampled with its cell's probability. The number of classes is unbounded: a small cell table is
raked in a single task, and a larger one runs the same algorithm as aggregations and joins.
"""

import math
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tradestrata.operators.skew import (
    ROWS_PER_TASK,
    broadcast_if_small,
    join_lookup,
    get_limit,
)
from tradestrata.sources.folders import Folder
from tradestrata.sources.scratch import new_scratch_path, stage

_MAX_SWEEPS = 2_000
_TOLERANCE = 1e-7
_MAX_FACTOR = math.exp(200)
_RANDOM_BITS = 53


@dataclass(frozen=True, eq=False)
class Marginal:
    """Target token distribution over the values of one expression, compared as strings.

    ``weights`` maps values to relative weights, and all unlisted values share the weight
    ``others``. Without ``weights``, a value's weight is its token count raised to ``exponent``: 1
    keeps the natural distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    name: str
    value: Column
    weights: Mapping[str | None, float] | None = None
    others: float = 0.0
    exponent: float = 0.5

    def __post_init__(self) -> None:
        if min([self.others, *(self.weights or {}).values()]) < 0:
            raise ValueError(f"The weights of {self.name} must not be negative")


def calibrate_sampling(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    token_share: float,
    seed: int = 0,
) -> DataFrame:
    """Return each row as a ``doc`` struct with its sampling ``probability`` and ``sampled`` flag.

    In expectation, the sample contains ``token_share`` of all tokens, distributed according to the
    marginals. Sampling is without replacement: a class too small for its target is fully included
    and the shortfall is redistributed. If targets conflict, the earlier marginal takes precedence.
    The result also has ``n_tokens`` and a ``classes`` struct with each marginal's value.

    The random draw depends only on ``doc_id`` and the seed, so it is the same across retries and
    for rows that share an id, including null. Null or negative token counts are treated as 0. Input
    columns may have any names, and empty input produces an empty result.
    """
    if not 0 <= token_share <= 1:
        raise ValueError("token_share must lie between 0 and 1")
    classified_docs = docs.select(
        struct("*").alias("doc"),
        struct(*(m.value.cast("string").alias(m.name) for m in marginals)).alias(
            "classes"
        ),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    classified_docs = classified_docs.withColumn(
        "cell", struct(*(_assign_class(m).alias(m.name) for m in marginals))
    )
    cells = stage(
        classified_docs.groupBy("cell").agg(
            F.sum("n_tokens").cast("double").alias("supply")
        )
    )
    fit = (
        _rake_in_one_task
        if cells.count() <= get_limit(cells, ROWS_PER_TASK)
        else _rake_by_joins
    )
    probabilities = fit(cells, marginals, token_share)

    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc.doc_id"), 64 - _RANDOM_BITS
    )
    is_sampled = random_bits / 2**_RANDOM_BITS < col("probability")
    with_probabilities = join_lookup(classified_docs, probabilities, ["cell"])
    return with_probabilities.select(
        "doc", "classes", "n_tokens", "probability", is_sampled.alias("sampled")
    )


def sample_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    token_share: float,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `calibrate_sampling`, with all their columns."""
    return (
        calibrate_sampling(docs, marginals, tokens, token_share, seed)
        .filter("sampled")
        .select("doc.*")
    )


def rake(
    token_counts: np.ndarray,
    classes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    initial_factor: float,
) -> np.ndarray:
    """Fit each cell's sampling probability as a product of per-class factors, capped at 1.

    For each marginal, ``classes`` holds each cell's class and ``targets`` each class's token target.

    Updates for the first marginal account for the cap, which gives it precedence: a class's entire
    shortfall is assigned to its cells below the cap. In the final sweeps, a class whose capped
    cells alone exceed its target is scaled as if uncapped; doing so earlier could oscillate.
    """
    factors = np.full(len(token_counts), float(initial_factor))

    def sweep(marginal_indices: Sequence[int]) -> bool:
        prev_probabilities = np.minimum(factors, 1)
        for index in marginal_indices:
            class_ids, target = classes[index], targets[index]
            saturated = np.bincount(
                class_ids, token_counts * (factors >= 1), len(target)
            )
            unsaturated = np.bincount(
                class_ids, token_counts * factors * (factors < 1), len(target)
            )
            scale = np.divide(
                target,
                saturated + unsaturated,
                out=np.ones(len(target)),
                where=saturated + unsaturated > 0,
            )
            if len(marginal_indices) == 1:
                uncapped = np.bincount(class_ids, token_counts * factors, len(target))
                np.divide(
                    target,
                    uncapped,
                    out=scale,
                    where=saturated > target * (1 + _TOLERANCE),
                )
            if index == 0:
                np.divide(
                    target - saturated,
                    unsaturated,
                    out=scale,
                    where=(unsaturated > 0) & (target > saturated),
                )
            factors[:] = np.minimum(
                factors * np.minimum(scale, _MAX_FACTOR)[class_ids], _MAX_FACTOR
            )
        return np.allclose(
            prev_probabilities, np.minimum(factors, 1), rtol=0, atol=_TOLERANCE
        )

    _sweep_until_converged(sweep, len(classes))
    return np.minimum(factors, 1)


def assign_keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]], otherwise: str
) -> Column:
    """Return the first topic with a keyword in the text, for corpora without topic labels."""

    def match_topic(topic: str) -> Column:
        return coalesce(*(when(text.contains(word), topic) for word in keywords[topic]))

    return coalesce(*map(match_topic, keywords), lit(otherwise))


def _assign_class(marginal: Marginal) -> Column:
    """Return a row's class: its value, or its 1-based index in explicit weights (0 if unlisted)."""
    value = col("classes")[marginal.name]
    if marginal.weights is None:
        return value
    listed_values = list(marginal.weights)
    null_class = listed_values.index(None) + 1 if None in listed_values else 0
    position = array_position(lit(listed_values).cast("array<string>"), value)
    return coalesce(position, lit(null_class)).cast("int")


def _get_explicit_weights(marginal: Marginal) -> list[float] | None:
    if marginal.weights is None:
        return None
    return [float(weight) for weight in (marginal.others, *marginal.weights.values())]


def _sweep_until_converged(
    sweep: Callable[[Sequence[int]], bool], n_marginals: int
) -> None:
    """Sweep all marginals to convergence, then only the first so that it takes precedence."""
    for marginal_indices in (range(n_marginals)[::-1], [0]):
        if not any(sweep(marginal_indices) for _ in range(_MAX_SWEEPS)):
            warnings.warn(
                "The raking has not settled, so some targets may be missed",
                stacklevel=2,
            )


def _rake_in_one_task(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float
) -> DataFrame:
    """Fit cell probabilities with `rake` in one task, avoiding several Spark jobs per sweep."""
    weight_specs = [
        (_get_explicit_weights(marginal), marginal.exponent) for marginal in marginals
    ]

    def fit(table: pa.Table) -> pa.Table:
        # Sort the cells so that floating-point sums, and therefore the sample, are deterministic.
        cell_keys = table.select(["cell"]).flatten()
        table = table.take(
            pc.sort_indices(
                cell_keys, [(n, "ascending") for n in cell_keys.column_names]
            )
        )
        token_counts = table["supply"].to_numpy()
        classes = []
        targets = []
        for values, (explicit_weights, exponent) in zip(
            table["cell"].flatten(), weight_specs, strict=True
        ):
            encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
            classes.append(encoded.indices.to_numpy())
            class_totals = np.bincount(classes[-1], token_counts)
            weights = (
                np.array(explicit_weights)[encoded.dictionary.to_numpy()]
                if explicit_weights
                else class_totals**exponent
            )
            targets.append(_compute_class_targets(weights, class_totals, token_share))
        probabilities = rake(token_counts, classes, targets, token_share)
        return pa.table({"cell": table["cell"], "probability": probabilities})

    schema = cells.select("cell", col("supply").alias("probability")).schema
    return cells.groupBy().applyInArrow(fit, schema)


def _rake_by_joins(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float
) -> DataFrame:
    """Fit cell probabilities with a distributed version of `rake`, without collecting the cells."""
    spark, probability = cells.sparkSession, least("factor", lit(1.0))
    targets = [
        _build_targets_df(cells, marginal, token_share) for marginal in marginals
    ]
    fitted = cells.withColumn("factor", lit(float(token_share)))
    # Alternate between two folders so that scratch usage does not grow with the number of sweeps.
    scratch, subfolders = Folder(spark, new_scratch_path(spark, "raking")), cycle(
        ("even", "odd")
    )

    def sweep(marginal_indices: Sequence[int]) -> bool:
        nonlocal fitted
        fitted, is_final_phase = (
            fitted.withColumn("before", probability),
            len(marginal_indices) == 1,
        )
        for index in marginal_indices:
            scaled = _rescale_factors(
                fitted, marginals[index], targets[index], index == 0, is_final_phase
            )
            checkpoint_path = f"{scratch.path}/{next(subfolders)}"
            scaled.write.parquet(checkpoint_path, mode="overwrite")
            fitted = spark.read.schema(scaled.schema).parquet(checkpoint_path)
        return fitted.filter(F.abs(probability - col("before")) > _TOLERANCE).isEmpty()

    try:
        _sweep_until_converged(sweep, len(marginals))
        return stage(fitted.select("cell", probability.alias("probability")))
    finally:
        scratch.remove()


def _rescale_factors(
    cells: DataFrame,
    marginal: Marginal,
    targets: DataFrame,
    is_first_marginal: bool,
    is_final_phase: bool,
) -> DataFrame:
    """Rescale the cell factors towards the targets of one marginal."""
    factor = col("factor")
    token_count = col("supply")
    target = col("target")
    keyed_cells = cells.withColumn("class", _class_key(marginal))
    class_totals = keyed_cells.groupBy("class").agg(
        F.sum(when(factor >= 1, token_count).otherwise(0)).alias("full"),
        F.sum(when(factor < 1, token_count * factor).otherwise(0)).alias("free"),
        F.sum(token_count * factor).alias("uncapped"),
    )
    saturated = col("full")
    unsaturated = col("free")
    scale = when(
        saturated + unsaturated > 0, target / (saturated + unsaturated)
    ).otherwise(1)
    if is_final_phase:
        scale = when(
            saturated > target * (1 + _TOLERANCE), target / col("uncapped")
        ).otherwise(scale)
    if is_first_marginal:
        scale = when(
            (unsaturated > 0) & (target > saturated), (target - saturated) / unsaturated
        ).otherwise(scale)
    max_factor = lit(_MAX_FACTOR)
    class_scales = class_totals.join(targets, "class").select(
        "class", least(scale, max_factor).alias("step")
    )
    with_scales = keyed_cells.join(broadcast_if_small(class_scales), "class")
    return with_scales.withColumn(
        "factor", least(factor * col("step"), max_factor)
    ).select(cells.columns)


def _class_key(marginal: Marginal) -> Column:
    """Wrap a cell's class in a struct to make a null-safe join key."""
    return struct(col("cell")[marginal.name].alias("value"))


def _build_targets_df(
    cells: DataFrame, marginal: Marginal, token_share: float
) -> DataFrame:
    """Compute the ``target`` per ``class`` like `_compute_class_targets`, without collecting them.

    Uses water-filling: tokens per unit of weight increase until no further class is exhausted.
    """
    token_count = col("supply")
    weight = col("weight")
    explicit_weights = _get_explicit_weights(marginal)
    class_totals = cells.groupBy(_class_key(marginal).alias("class")).agg(
        F.sum(token_count).alias("supply")
    )
    class_weight = (
        lit(explicit_weights)[col("class.value")]
        if explicit_weights
        else token_count**marginal.exponent
    )
    classes = stage(class_totals.withColumn("weight", class_weight))
    budget = token_share * classes.agg(F.sum(token_count)).first()[0]
    tokens_per_weight = 0.0
    while True:
        is_exhausted = token_count <= tokens_per_weight * weight
        allocated_tokens, remaining_weight = classes.agg(
            F.sum(when(is_exhausted, token_count).otherwise(0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if (
            not remaining_weight
            or (
                next_tokens_per_weight := (budget - allocated_tokens) / remaining_weight
            )
            <= tokens_per_weight
        ):
            return classes.select(
                "class", least(token_count, tokens_per_weight * weight).alias("target")
            )
        tokens_per_weight = next_tokens_per_weight


def _compute_class_targets(
    weights: np.ndarray, token_counts: np.ndarray, token_share: float
) -> np.ndarray:
    """Allocate the token budget by weight, redistributing any class's shortfall to the others."""
    targets = np.zeros(len(token_counts))
    budget = token_share * token_counts.sum()
    active_classes = np.flatnonzero(weights > 0)
    allocation_order = active_classes[
        np.argsort(token_counts[active_classes] / weights[active_classes])
    ]
    remaining_weights = np.cumsum(weights[allocation_order][::-1])[::-1]
    for class_id, remaining_weight in zip(
        allocation_order, remaining_weights, strict=True
    ):
        targets[class_id] = min(
            token_counts[class_id], budget * weights[class_id] / remaining_weight
        )
        budget -= targets[class_id]
    return targets
