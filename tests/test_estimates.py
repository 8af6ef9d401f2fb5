"""Tests that approximate queries stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.builders import read_table
from tests.comparison import collect_sorted_rows
from tradestrata.queries import estimates


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, sample_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def is_close(estimate, values):
    exact_count = len(set(values) - {None})
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_counts(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table(data_dir):
        if row["timestamp"]:
            groups[row["exchange"], row["timestamp"].date().replace(day=1)].append(row)
    results = collect_sorted_rows(estimates.approx_distinct_traders(spark, data_dir))
    assert {row[:2]: row[2] for row in results} == {
        key: len(rows) for key, rows in groups.items()
    }
    for exchange, month, _, n_traders, n_operations in results:
        assert is_close(
            n_traders, (row["person_name"] for row in groups[exchange, month])
        )
        assert is_close(
            n_operations, (row["operation_id"] for row in groups[exchange, month])
        )


def test_rolling_traders(spark, data_dir):
    traders_by_day = defaultdict(set)
    for row in read_table(data_dir):
        if row["timestamp"] and row["person_name"] is not None:
            traders_by_day[row["timestamp"].toordinal()].add(row["person_name"])
    results = collect_sorted_rows(estimates.approx_rolling_traders(spark, data_dir))
    assert sorted(row[0].toordinal() for row in results) == sorted(traders_by_day)
    for day, *counts in results:
        for estimate, window_days in zip(counts, (1, 7, 30), strict=True):
            daily_traders = (
                traders_by_day.get(day.toordinal() - lag, ())
                for lag in range(window_days)
            )
            assert is_close(estimate, set().union(*daily_traders))


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    for row in read_table(data_dir):
        if (
            row["symbol"] is not None
            and row["price"] is not None
            and math.isfinite(row["price"])
        ):
            prices[row["symbol"]].append(row["price"])
    results = collect_sorted_rows(estimates.approx_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in results} == {
        key: len(rows) for key, rows in prices.items()
    }
    for symbol, count, *values in results:
        sorted_prices = sorted(prices[symbol])
        assert values == sorted(values)
        for value, quantile in zip(values, (0.05, 0.5, 0.95, 0.99), strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in sorted_prices[max(min_rank, 1) - 1 : max_rank]


def test_dashboard_sample_is_representative_of_each_exchange(spark, data_dir):
    population = read_table(data_dir)
    sample = estimates.dashboard_sample(spark, data_dir).toArrow().to_pylist()
    population_sizes, sample_sizes = (
        Counter(row["exchange"] for row in rows) for rows in (population, sample)
    )
    assert sample_sizes == {
        exchange: min(size, 500) for exchange, size in population_sizes.items()
    }
    assert sum(row["weight"] for row in sample) == pytest.approx(len(population))
    for key_fn in (lambda row: row["operation"], lambda row: str(row["timestamp"])[:7]):
        population_counts = Counter(
            (row["exchange"], key_fn(row)) for row in population
        )
        sample_counts = Counter((row["exchange"], key_fn(row)) for row in sample)
        for group, count in population_counts.items():
            assert (
                abs(
                    count / population_sizes[group[0]]
                    - sample_counts[group] / sample_sizes[group[0]]
                )
                <= 0.1
            )
