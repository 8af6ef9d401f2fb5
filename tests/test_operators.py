"""Compare skew-safe operators with brute-force results on their small- and large-data code paths."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tests.builders import (
    timestamp_at,
    create_df,
    read_table,
    make_trade,
    create_df_from_tuples,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tradestrata.analytics.surveillance import trader_rings
from tradestrata.analytics.traders import count_symbol_transitions
from tradestrata.operators import quantiles, series
from tradestrata.operators.graph import connected_components, page_rank
from tradestrata.operators.sampling import sample_per_group
from tradestrata.operators.similarity import (
    find_candidate_pairs,
    signatures,
    find_similar_sets,
)
from tradestrata.operators.skew import ROWS_PER_TASK, number_rows
from tradestrata.queries import traders
from tradestrata.queries.workspace import bronze_trades


def reference_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def reference_similar_pairs(sets, threshold, min_size):
    eligible_sets = sorted(
        (owner, items) for owner, items in sets.items() if len(items) >= min_size
    )
    pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
    )
    return {pair for pair in pairs if pair[3] >= threshold}


def get_sorted_visits(trades):
    visits = ((row["person_name"], row["timestamp"], row["symbol"]) for row in trades)
    return sorted(visit for visit in visits if None not in visit)


def count_transitions(visits):
    return Counter(
        (a[2], b[2]) for a, b in pairwise(visits) if a[0] == b[0] and a[2] != b[2]
    )


def exact_page_rank(nodes, weights):
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)),
            strict=True,
        )
    )


def test_rows_are_numbered_in_order(spark, any_limits):
    rng = Random(1)
    rows = [(rng.choice("aaaabc"), rng.randrange(20)) for _ in range(60)]
    rows += [("a", 7)] * 40 + [("rare", 1)]
    numbered_df = number_rows(
        create_df_from_tuples(spark, rows, "k string, v long"),
        ["k"],
        ["v"],
        floor(col("v") / 6),
        "n",
    )
    sorted_values = {key: sorted(v for k, v in rows if k == key) for key, _ in rows}
    assert_rows_equal(
        numbered_df,
        [(k, v, n) for k in sorted_values for n, v in enumerate(sorted_values[k], 1)],
    )


def test_medians_and_deviations_are_exact(spark, any_limits):
    rng = Random(2)
    groups = {
        "single": [3.0],
        "even": [rng.uniform(-50, 50) for _ in range(40)],
        "narrow": [100 + rng.random() / 1e6 for _ in range(31)],
        "repeats": [float(rng.randrange(15)) for _ in range(200)],
        "wide": [10.0**power for power in range(-200, 200, 20)],
    }
    df = create_df_from_tuples(
        spark, [(k, v) for k in groups for v in groups[k]], "k string, v double"
    )
    stats_df = quantiles.median_and_deviation(
        quantiles.value_counts(df, ["k"], col("v")), ["k"]
    )
    medians = {key: statistics.median(values) for key, values in groups.items()}
    assert set(
        collect_sorted_rows(stats_df.select("k", "count", "median", "deviation"))
    ) == {
        (
            key,
            len(values),
            medians[key],
            statistics.median(abs(v - medians[key]) for v in values),
        )
        for key, values in groups.items()
    }


def test_connected_components_handles_long_chain_star_and_self_loop(spark, any_limits):
    nodes = [f"n{i}" for i in range(80)]
    Random(3).shuffle(nodes)
    edges = [
        *pairwise(nodes),
        *(("hub", f"a{n}") for n in range(30)),
        ("alone", "alone"),
    ]
    edges += [("\U0001f600", "Ａ"), ("Ａ", "\U0001f600"), ("", "z")]
    components_df = connected_components(
        create_df_from_tuples(spark, edges, "one string, other string")
    )
    assert_rows_equal(components_df, [row[:2] for row in reference_components(edges)])


@pytest.mark.parametrize("seed", range(3))
def test_trader_rings_handles_skewed_deals_and_traders(spark, seed):
    rand = Random(seed).random
    deal_sides = {
        (f"p{int(90 * rand() ** 2)}", int(60 * rand() ** 3), rand() < 0.5)
        for _ in range(170)
    }
    deals_by_pair = defaultdict(set)
    for (trader_a, deal_a, is_sale_a), (trader_b, deal_b, is_sale_b) in combinations(
        sorted(deal_sides), 2
    ):
        if deal_a == deal_b and is_sale_a != is_sale_b:
            deals_by_pair[trader_a, trader_b].add(deal_a)
    rows = [
        make_trade(
            person_name=name,
            timestamp=timestamp_at(deal),
            operation="sale" if is_sale else "purchase",
        )
        for name, deal, is_sale in sorted(deal_sides)
    ]
    expected = reference_components(
        pair for pair, deals in deals_by_pair.items() if len(deals) > 1
    )
    assert 5 < len(expected) < 60
    assert_rows_equal(trader_rings(create_df(spark, rows + rows[::5])), expected)


def test_find_similar_sets_handles_many_identical_sets(spark, any_limits):
    rng = Random(4)
    sets = {
        f"p{n}": set(rng.sample(range(11), rng.randrange(3, 10))) for n in range(30)
    }
    sets |= {f"copy{n}": set(range(8)) for n in range(12)}
    members = [(owner, item) for owner, items in sets.items() for item in items]
    actual = collect_sorted_rows(
        find_similar_sets(
            create_df_from_tuples(spark, members * 2, "owner string, item long"), 0.7, 5
        )
    )
    expected = reference_similar_pairs(sets, 0.7, 5)
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)
    assert set(actual) <= expected


def test_items_common_to_all_sets_do_not_inflate_candidate_pairs(spark, configure):
    configure({ROWS_PER_TASK: 100})
    members = [
        (f"p{n}", item) for n in range(2_000) for item in (-1, -2, -3, 2 * n, 2 * n + 1)
    ]
    members += [("copier", item) for item in (-1, -2, -3, -4, 0, 1)]
    items_df = create_df_from_tuples(spark, members, "owner string, item long")
    pairs = collect_sorted_rows(
        find_candidate_pairs(signatures(items_df, 0.7), items_df, 0.7).select("a", "b")
    )
    assert ("copier", "p0") in pairs and len(pairs) < 500


def test_copy_traders_matches_reference_on_sample_data(spark, sample_dir):
    activity_by_trader = defaultdict(set)
    for row in read_table(sample_dir("sf0.01")):
        name = row["person_name"]
        symbol = row["symbol"]
        timestamp = row["timestamp"]
        if None not in (name, symbol, timestamp) and row["operation"] in (
            "sale",
            "purchase",
        ):
            activity_by_trader[name].add((symbol, timestamp.date(), row["operation"]))
    expected = reference_similar_pairs(activity_by_trader, 0.7, 5)
    assert expected
    assert_rows_equal(traders.copy_traders(spark, sample_dir("sf0.01")), expected)


def test_symbol_transition_counts_match_reference(spark, awkward_dir, any_limits):
    expected = count_transitions(get_sorted_visits(read_table(awkward_dir)))
    transitions_df = count_symbol_transitions(bronze_trades(spark, awkward_dir))
    assert_rows_equal(
        transitions_df, [(*edge, weight) for edge, weight in expected.items()]
    )


def test_symbol_flow_rank_matches_exact_page_rank(spark, awkward_dir):
    visits = get_sorted_visits(read_table(awkward_dir))
    expected = exact_page_rank(
        sorted({visit[2] for visit in visits}), count_transitions(visits)
    )
    actual = dict(collect_sorted_rows(traders.symbol_flow_rank(spark, awkward_dir)))
    assert actual == pytest.approx(expected, abs=1e-9)


def test_page_rank_handles_closed_cycle_and_dangling_nodes(spark):
    nodes = ["", "a", "b", "end", "idle"]
    weights = {("", "a"): 1, ("a", ""): 5, ("b", "a"): 2, ("b", "end"): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(
        create_df_from_tuples(spark, [(node,) for node in nodes], "node string"),
        create_df_from_tuples(
            spark, edges, "source string, target string, weight long"
        ),
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        exact_page_rank(nodes, weights), abs=1e-9
    )


def test_exponential_averages_keep_state_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng, expected = Random(5), []
    for key, length in {"z": 30, "": 1, "Ａ": 6, "\U0001f600": 9, "a": 13}.items():
        ema = None
        for step in range(length):
            value = rng.random()
            ema = value if ema is None else 0.25 * value + 0.75 * ema
            expected.append((key, step, value, ema))
    df = create_df_from_tuples(
        spark, [row[:3] for row in expected[::-1]], "k string, step long, v double"
    )
    assert_rows_equal(
        series.exponential_averages(df, "k", "step", "v", {"mean": 0.25}), expected
    )


def test_pairwise_correlation_handles_multiple_blocks_and_near_constant_series(spark):
    rng = Random(6)
    values = {
        f"s{n}": {t: rng.random() for t in rng.sample(range(12), 7)} for n in range(12)
    }
    values["flat where shared"] = dict.fromkeys(range(12), 0.1) | {99: 5.0}
    values["far outlier"] = {t: rng.random() for t in range(12)} | {98: 1e9}
    expected = []
    for (a, x), (b, y) in combinations(sorted(values.items()), 2):
        common_steps = sorted(x.keys() & y.keys())
        xs = [x[t] for t in common_steps]
        ys = [y[t] for t in common_steps]
        if len(common_steps) >= 4:
            has_variance = len(set(xs)) > 1 and len(set(ys)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(common_steps),
                    statistics.correlation(xs, ys) if has_variance else None,
                )
            )
    points = [(name, t, value) for name in values for t, value in values[name].items()]
    df = create_df_from_tuples(spark, points, "name string, step int, value double")
    assert_rows_equal(series.pairwise_correlation(df, 4, series_per_block=2), expected)


def test_sample_per_group_is_unbiased_for_duplicates_and_order_independent(spark):
    rows = (
        [("big", 0)] * 6_000
        + [("big", 1 + n // 2) for n in range(12_000)]
        + [(None, 1)] * 3
    )

    def collect_sample(input_rows):
        return collect_sorted_rows(
            sample_per_group(
                create_df_from_tuples(spark, input_rows, "k string, v long"), "k", 500
            )
        )

    sample = collect_sample(rows)
    assert sample == collect_sample(rows[::-1])
    assert Counter((k, weight) for k, _, weight in sample) == {
        ("big", 36.0): 500,
        (None, 1.0): 3,
    }
    assert not Counter(row[:2] for row in sample) - Counter(rows)
    tercile_counts = Counter(
        (value + 2_999) // 3_000 for key, value, _ in sample if key
    )
    assert all(abs(count / 500 - 1 / 3) < 0.07 for count in tercile_counts.values())


def test_page_rank_raises_at_iteration_limit_derived_from_damping(spark, monkeypatch):
    def advance_without_converging(scores_df, transitions_df):
        return scores_df.withColumn("score", col("score") + 1)

    monkeypatch.setattr(
        "tradestrata.operators.graph._advance", advance_without_converging
    )
    edges_df = create_df_from_tuples(
        spark, [("a", "a", 1.0)], "source string, target string, weight double"
    )
    with pytest.raises(ArithmeticError, match="did not settle in 18 steps"):
        page_rank(
            create_df_from_tuples(spark, [("a",)], "node string"),
            edges_df,
            damping=0.1,
            tolerance=1e-9,
        )
