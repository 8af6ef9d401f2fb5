"""Configuration linear program (LP) for bin packing over a length histogram.

A configuration is a multiset of lengths that fits in one sequence. The LP relaxation minimises the
fractional number of sequences whose configurations cover the histogram. Its size depends only on
the sequence length, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import chain

import numpy as np

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
PackingPlan = Counter[Configuration]

# Inverse temperature of each pricing pass, with configuration value measured in sequences.
_SHARPNESS_SCHEDULE = (30, 90, 270, 800, 2000, 4000)
_UPDATES_PER_PASS = 20
_MAX_NEW_CONFIGURATIONS_PER_PASS = 4_000
# Number of initial traceback steps that also emit a greedy completion, and that add a single chunk.
_ENDING_STEPS, _SINGLE_STEPS = 3, 10
_MAX_ROUNDING_PASSES = 6
_TARGET_APPROXIMATION_RATIO = 1.0005
_MAX_EXPONENT = 100


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return the number of sequences per configuration needed to cover the histogram exactly.

    The LP is solved and rounded, then re-solved for the residual demand. Each partial plan is
    completed with best-fit decreasing, and the plan with the fewest sequences is returned.
    """
    remaining = +Counter(histogram)
    partial_plan = PackingPlan()
    best_plan = best_fit_decreasing(remaining, capacity)
    lower_bound = math.ceil(count_tokens(remaining.items()) / capacity)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_ROUNDING_PASSES):
        if not remaining:
            break
        partial_plan += _round_and_allocate(
            solve_relaxation(remaining, capacity, rng), remaining
        )
        remaining = +remaining
        best_plan = min(
            partial_plan + best_fit_decreasing(remaining, capacity),
            best_plan,
            key=Counter.total,
        )
        if best_plan.total() <= lower_bound * _TARGET_APPROXIMATION_RATIO:
            break
    return best_plan


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, rng: np.random.Generator
) -> dict[Configuration, float]:
    """Solve the LP relaxation with the multiplicative weights method.

    Each length has a weight, the exponential of its price. A configuration is used in proportion
    to the product of its lengths' weights, and each weight is multiplied by a power of its length's
    demand-to-coverage ratio. Each pass retains the most used configurations from the previous pass
    and adds the highest-value knapsack solutions at the current prices (column generation).
    """
    lengths, demand = np.array(sorted(histogram.items())).T
    prices, pool, amounts = lengths / capacity, [], np.zeros(0)
    n_samples = int(
        min(_MAX_NEW_CONFIGURATIONS_PER_PASS, 4 * demand.sum(), 50 * len(lengths))
    )
    for sharpness in _SHARPNESS_SCHEDULE:
        candidates = _generate_candidate_configurations(
            lengths, prices, demand, capacity, sharpness, n_samples, rng
        )
        most_used = (
            pool[i] for i in np.argsort(-amounts, kind="stable")[: len(candidates)]
        )
        pool = list(dict.fromkeys([*most_used, *candidates]))
        config_idx = np.repeat(np.arange(len(pool)), np.fromiter(map(len, pool), int))
        pairs = chain.from_iterable(pool)
        pair_lengths, copies = (
            np.fromiter(chain.from_iterable(pairs), int).reshape(-1, 2).T
        )
        length_idx = np.searchsorted(lengths, pair_lengths)
        n_chunks = np.bincount(config_idx, copies)[config_idx]
        base_amount = (demand @ (lengths / capacity)) / len(pool)
        for _ in range(_UPDATES_PER_PASS):
            exponents = sharpness * (
                np.bincount(config_idx, prices[length_idx] * copies) - 1
            )
            amounts = base_amount * np.exp(
                np.clip(exponents, -_MAX_EXPONENT, _MAX_EXPONENT)
            )
            supply = amounts[config_idx] * copies
            coverage = np.bincount(length_idx, supply)
            # A configuration's prices all update at once, so divide the step by the mean chunk count.
            mean_chunks = np.bincount(length_idx, supply * n_chunks) / coverage
            prices = np.maximum(
                prices + np.log(demand / coverage) / mean_chunks / sharpness, 0
            )
    return dict(zip(pool, amounts.tolist(), strict=True))


def compute_knapsack_values(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the maximum total price for each capacity from 0; ``lengths`` must be ascending."""
    best_values = np.zeros(capacity + 1)
    for space in range(lengths[0], capacity + 1):
        n_fitting = lengths.searchsorted(space, "right")
        best_values[space] = (
            prices[:n_fitting] + best_values[space - lengths[:n_fitting]]
        ).max()
    return best_values


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Assign chunks, longest first, to the fullest sequence they fit in, batching equal lengths."""
    bins_by_space = {capacity: PackingPlan({(): sum(histogram.values())})}
    free_spaces = [capacity]

    def add_bins(configuration: Configuration, count: int) -> None:
        space = capacity - count_tokens(configuration)
        if space not in bins_by_space:
            bins_by_space[space] = PackingPlan()
            insort(free_spaces, space)
        bins_by_space[space][configuration] += count

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(free_spaces, length)
            space = free_spaces[index]
            configuration, count = bins_by_space[space].popitem()
            if not bins_by_space[space]:
                del bins_by_space[space], free_spaces[index]
            copies = min(space // length, remaining)
            n_filled = min(count, remaining // copies)
            add_bins((*configuration, (length, copies)), n_filled)
            if count > n_filled:
                add_bins(configuration, count - n_filled)
            remaining -= copies * n_filled
    return PackingPlan(
        {
            config: n
            for plan in bins_by_space.values()
            for config, n in plan.items()
            if config
        }
    )


def count_tokens(length_counts: Iterable[tuple[int, int]]) -> int:
    """Return the total token count of the given (length, copies) pairs."""
    return sum(length * copies for length, copies in length_counts)


def _generate_candidate_configurations(
    lengths: np.ndarray,
    prices: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    sharpness: float,
    n_samples: int,
    rng: np.random.Generator,
) -> list[Configuration]:
    """Sample optimal and near-optimal solutions by tracing back through the knapsack table.

    Every length seeds at least one traceback. Near ties are broken randomly, weighted by demand,
    since a single solution would keep reusing the same few lengths. After ``_SINGLE_STEPS`` steps,
    each step fills half the remaining space, so that tiny chunks do not cause long tracebacks.
    """
    best_values = compute_knapsack_values(lengths, prices, capacity)
    seed_lengths = [
        *lengths.tolist(),
        *rng.choice(lengths, n_samples, p=demand / demand.sum()).tolist(),
    ]
    configurations = [[(seed_length, 1)] for seed_length in seed_lengths]
    paths_by_space = [[] for _ in range(capacity)]
    for seed_length, steps in zip(seed_lengths, configurations, strict=True):
        paths_by_space[capacity - seed_length].append(steps)
    for space in filter(
        paths_by_space.__getitem__, range(capacity - 1, lengths[0] - 1, -1)
    ):
        n_fitting = lengths.searchsorted(space, "right")
        loss = (
            best_values[space]
            - prices[:n_fitting]
            - best_values[space - lengths[:n_fitting]]
        )
        cum_weights = np.cumsum(
            demand[:n_fitting] * np.exp(-np.minimum(sharpness * loss, _MAX_EXPONENT))
        )
        sampled = lengths[
            cum_weights.searchsorted(
                rng.random(len(paths_by_space[space])) * cum_weights[-1]
            )
        ]
        greedy_step = int(lengths[n_fitting - 1]), 1
        for steps, length in zip(paths_by_space[space], sampled.tolist(), strict=True):
            if len(steps) <= _ENDING_STEPS:
                configurations.append([*steps, greedy_step])
            copies = 1 if len(steps) <= _SINGLE_STEPS else (space // length + 1) // 2
            steps.append((length, copies))
            paths_by_space[space - length * copies].append(steps)
    return list(map(_merge_into_configuration, configurations))


def _merge_into_configuration(steps: list[tuple[int, int]]) -> Configuration:
    totals = {}
    for length, copies in steps:
        totals[length] = totals.get(length, 0) + copies
    return tuple(sorted(totals.items(), reverse=True))


def _round_and_allocate(
    amounts: dict[Configuration, float], remaining: Counter[int]
) -> PackingPlan:
    """Round amounts, carrying remainders forward, and deduct their chunks from ``remaining``."""
    plan, carry = PackingPlan(), 0.5
    for configuration in sorted(amounts, reverse=True):
        rounded, carry = divmod(amounts[configuration] + carry, 1)
        if rounded:
            allocated = min(
                int(rounded),
                *(remaining[length] // copies for length, copies in configuration),
            )
            remaining.subtract(
                {length: allocated * copies for length, copies in configuration}
            )
            plan[configuration] = allocated
    return +plan
