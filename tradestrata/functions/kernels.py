"""NumPy and pandas kernels that run on executors, on chunks already bounded in size by Spark."""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A variance below this fraction of the sum of squares has lost too much precision to cancellation.
_MIN_STABLE_VARIANCE_RATIO = 1e-4


def compute_ema_sorted(
    batches: Iterator[pd.DataFrame], key: str, value: str, alphas: Mapping[str, float]
) -> Iterator[pd.DataFrame]:
    """Add EMA columns to rows sorted by key and time, carrying state across batches."""
    last_row = None
    for batch in batches:
        for name, alpha in alphas.items():
            inputs = batch[[key, value]]
            if last_row is not None:
                previous_ema = last_row[[key, name]].rename(columns={name: value})
                inputs = pd.concat([previous_ema, inputs], ignore_index=True)
            ewm = inputs.groupby(key, sort=False)[value].ewm(alpha=alpha, adjust=False)
            batch[name] = ewm.mean().to_numpy()[-len(batch) :]
        last_row = batch.tail(1)
        yield batch


def correlate_tile(tile: pd.DataFrame, min_overlap: int) -> pd.DataFrame:
    """Compute pairwise correlations between a tile's two blocks, using each pair's shared steps."""
    steps, columns = np.unique(
        np.concatenate(tile["steps"].to_numpy()), return_inverse=True
    )
    values = np.full((len(tile), len(steps)), np.nan)
    rows = np.repeat(np.arange(len(tile)), tile["steps"].map(len))
    values[rows, columns] = np.concatenate(tile["values"].to_numpy())

    left = np.flatnonzero(tile["block"] == tile["left_block"])
    right = np.flatnonzero(tile["block"] == tile["right_block"])
    overlap, correlation, is_unstable = _correlate_by_sums(values[left], values[right])
    pair_mask = overlap >= min_overlap
    if np.array_equal(left, right):
        pair_mask = np.triu(pair_mask, 1)
    for row, recompute_mask in enumerate(pair_mask & is_unstable):
        if recompute_mask.any():
            correlation[row, recompute_mask] = _correlate_two_pass(
                values[left[row]], values[right[recompute_mask]]
            )

    names, (row, column) = tile["name"].to_numpy(), np.nonzero(pair_mask)
    return pd.DataFrame(
        {
            "one": names[left[row]],
            "other": names[right[column]],
            "common": overlap[pair_mask].astype(np.int64),
            "correlation": np.clip(correlation[pair_mask], -1, 1),
        }
    )


def contract_edges(
    batches: Iterator[pd.DataFrame], max_edges: int
) -> Iterator[pd.DataFrame]:
    """Contract each chunk of edges so nodes point to the minimum node of their local component."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= max_edges:
            yield _to_star_edges(pd.concat(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _to_star_edges(pd.concat(buffer))


def _correlate_by_sums(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return pairwise overlap counts, correlations and a mask of numerically unstable results."""
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, 1, keepdims=True))
        for side in (left, right)
    )
    overlap = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
        variance_ratio = np.minimum(sq_dev_x / sum_sq_x, sq_dev_y / sum_sq_y)
    return overlap, correlation, ~(variance_ratio > _MIN_STABLE_VARIANCE_RATIO)


def _correlate_two_pass(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate one series with several in two passes; return NaN where either is constant."""
    deviations = []
    for side in (series + 0 * others, others + 0 * series):
        shifted = side - np.nanmin(side, 1, keepdims=True)
        deviations.append(shifted - np.nanmean(shifted, 1, keepdims=True))
    x, y = deviations
    with np.errstate(invalid="ignore"):
        return np.nansum(x * y, 1) / np.sqrt(np.nansum(x * x, 1) * np.nansum(y * y, 1))


def _to_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    codes, names = pd.factorize(pd.concat([edges["child"], edges["parent"]]), sort=True)
    endpoints = codes.reshape(2, -1)
    node_ids = np.arange(len(names))
    roots = node_ids.copy()
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pd.DataFrame({"child": names, "parent": names[roots]})[roots != node_ids]
