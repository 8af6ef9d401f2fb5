"""Graph algorithms on edge-list DataFrames with named nodes."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    posexplode,
    substr,
    when,
    zeroifnull,
)

from tradestrata.functions.kernels import contract_edges
from tradestrata.operators.skew import ROWS_PER_TASK, join_lookup, get_limit
from tradestrata.sources.scratch import checkpoint, stage

_ITERATIONS_PER_CHECK = 6
_EXTRAPOLATIONS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node in its ``component``.

    Each task first contracts bounded chunks of edges locally. Components that span tasks are then
    merged by alternating large-star and small-star steps (Kiveris et al., 2014). The number of
    steps is logarithmic in the path length. Self-loops are ignored.
    """
    contracted = _contract_edges(_orient_edges(edges, *map(col, edges.columns)))
    while not _is_star_forest(contracted):
        large_star = stage(
            _orient_edges(
                _with_min_parent(contracted, "parent"), col("child"), _min_parent()
            )
        )
        small_star_input = _with_min_parent(large_star, "child")
        node_to_relink = when(col("parent") == _min_parent(), col("child")).otherwise(
            col("parent")
        )
        contracted = _contract_edges(
            _orient_edges(small_star_input, node_to_relink, _min_parent())
        )
    roots = contracted.select("parent", "parent").distinct()
    return contracted.union(roots).toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each distinct ``node``; the scores sum to 1.

    Edges have a ``source``, a ``target`` and a positive ``weight``. Dangling nodes distribute their
    score uniformly over all nodes. The L1 error is approximately bounded by ``tolerance``.
    """
    nodes = checkpoint(nodes.select(_node_state_id("node").alias("state")))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select(col("state").alias("node"), lit(0.0).alias("score"))
    transitions = stage(_build_transitions(nodes, n_nodes, edges, damping))
    scores = _iterate_until_converged(
        nodes.withColumn("score", lit(1 / n_nodes)), transitions, damping, tolerance
    )
    node_scores = scores.where(col("state") != _hub_state_id())
    total = node_scores.agg(F.sum("score")).first()[0]
    return node_scores.select(substr("state", lit(2)), col("score") / total).toDF(
        "node", "score"
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from its larger node (``child``) to its smaller node (``parent``)."""
    endpoints = greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    return edges.where(src != dst).select(*endpoints).distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges in as few partitions as the row limit allows, since larger ones merge more."""
    max_edges = get_limit(edges, ROWS_PER_TASK)
    staged = stage(edges)
    coalesced = staged.coalesce(staged.count() // max_edges + 1)
    contracted = coalesced.mapInPandas(
        lambda batches: contract_edges(batches, max_edges), edges.schema
    )
    return stage(contracted.distinct())


def _with_min_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least_parent``, the minimum parent of the given endpoint of each edge."""
    min_parents = edges.groupBy(col("child").alias(endpoint_col)).agg(
        F.min("parent").alias("least_parent")
    )
    return join_lookup(edges, min_parents, [endpoint_col], "left")


def _min_parent() -> Column:
    return least("parent", "least_parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge, counting both endpoints."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.where("is_child = 1 AND n > 1").isEmpty()


def _node_state_id(node_col: str) -> Column:
    """Prefix a node's name so that it cannot collide with the hub's state id."""
    return concat(lit("+"), node_col)


def _hub_state_id() -> Column:
    return lit("")


def _build_transitions(
    nodes: DataFrame, n_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``state`` to each ``target``.

    Teleport and dangling-node mass is routed through an extra hub state. This avoids a global sum
    per iteration, so several iterations fit into one Spark job. The hub's self-loop matches the
    other states' teleport probability, so every iteration shrinks the error by the damping factor.
    """
    probability = (
        damping * col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    )
    edge_transitions = edges.select(
        _node_state_id("source"), _node_state_id("target"), probability
    )
    source_nodes = edges.select(
        _node_state_id("source").alias("state"), lit(damping).alias("sent")
    ).distinct()
    to_hub = nodes.join(source_nodes, "state", "left").select(
        "state", _hub_state_id(), 1 - zeroifnull("sent")
    )
    from_hub = nodes.select(_hub_state_id(), "state", lit(damping / n_nodes))
    hub_self_loop = nodes.sparkSession.range(1).select(
        _hub_state_id(), _hub_state_id(), lit(1 - damping)
    )
    transitions = edge_transitions.union(to_hub).union(from_hub).union(hub_self_loop)
    return transitions.toDF("state", "target", "share").hint("rebalance")


def _iterate_until_converged(
    scores: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until the scores converge to within ``tolerance``.

    A closed set of nodes forces the worst-case convergence rate. Since that rate is known,
    extrapolation can remove that component of the error (Haveliwala et al., 2003). Extrapolations
    are capped because they hurt convergence on some cycles. Every iteration shrinks the error by
    the damping factor, so exceeding the implied iteration limit raises ``ArithmeticError``.
    """
    worst_rate = damping**_ITERATIONS_PER_CHECK
    prev_delta = math.inf
    extrapolations_left = _EXTRAPOLATIONS
    initial_delta_bound = 4 * ((1 + worst_rate) / (1 - worst_rate)) ** _EXTRAPOLATIONS
    max_checks = (
        math.ceil(
            math.log(tolerance * (1 - worst_rate) / initial_delta_bound, worst_rate)
        )
        + 1
    )
    for _ in range(max_checks):
        new_scores = checkpoint(_advance(scores, transitions))
        delta = (
            _combine_weighted_scores(new_scores, 1, scores, -1)
            .agg(F.sum(F.abs("score")))
            .first()[0]
        )
        if delta * worst_rate / (1 - worst_rate) <= tolerance:
            return new_scores
        if extrapolations_left and delta > prev_delta * worst_rate / 2:
            new_scores = _combine_weighted_scores(
                new_scores, 1 / (1 - worst_rate), scores, -worst_rate / (1 - worst_rate)
            )
            delta = math.inf
            extrapolations_left = extrapolations_left - 1
        scores, prev_delta = new_scores, delta
    raise ArithmeticError(
        f"PageRank did not settle in {max_checks * _ITERATIONS_PER_CHECK} steps"
    )


def _advance(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    for _ in range(_ITERATIONS_PER_CHECK):
        scores = (
            transitions.join(scores.hint("shuffle_hash"), "state")
            .groupBy(col("target").alias("state"))
            .agg(F.sum(col("score") * col("share")).alias("score"))
        )
    return scores


def _combine_weighted_scores(
    left: DataFrame, left_weight: float, right: DataFrame, right_weight: float
) -> DataFrame:
    weighted = left.select("state", col("score") * left_weight).union(
        right.select("state", col("score") * right_weight)
    )
    return (
        weighted.toDF("state", "score")
        .groupBy("state")
        .agg(F.sum("score").alias("score"))
    )
