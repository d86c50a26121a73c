"""Iterative value propagation along weighted edges, for many graphs at once.

Nodes are ``(graph, node, value)`` and edges are ``(graph, source, target, weight)``. No graph has
to fit into a single task:

1. Nodes with a single predecessor are contracted, which never adds an edge. Chains of any length
   thus shrink in a logarithmic number of rounds, and self-loops are solved in closed form.
2. Values are propagated along the remaining edges by joins and materialized every few steps. The
   edges of hub nodes are salted to spread them over several tasks.
3. Sums are extrapolated after each round by Anderson acceleration: recent iterates are combined so
   that their residuals cancel. A group of nodes with an exit probability of one in a million then
   costs a few extra steps instead of a million. Converged graphs are excluded from later rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from apptrail.operators.least_squares import solve_min_norm_weights
from apptrail.workspace import ScratchSpace, staged

# A source's edges are split into salt buckets of about this size.
HUB_EDGE_THRESHOLD = 100_000
STEPS_PER_ROUND = 8
HISTORY_STEPS = 48
# Maximum relative error of a converged value.
TOLERANCE = 1e-3
# Longest mean walk, in steps, for which double precision can still guarantee the tolerance.
MAX_MEAN_WALK_LENGTH = 1e8

_ROUNDING_ERROR = "2e-16"
_NEGLIGIBLE = "1e-280"
_NODE_KEYS = ["graph", "node"]


def compute_total_inflow(
    nodes: DataFrame, edges: DataFrame, hub_edges: int = HUB_EDGE_THRESHOLD
) -> DataFrame:
    """Compute the least fixed point of: value = base value + weighted sum of predecessor values.

    Base values lie between 0 and 1, weights must be non-negative, and the result must be finite.
    A node with no inflow gets exactly 0.
    """
    with ScratchSpace(nodes.sparkSession) as scratch:
        terms = _build_inflow_terms(nodes.filter("value > 0"), edges)
        terms = _contract_chains(scratch, terms, "*", F.sum, _solve_self_loops)
        return _iterate_until_converged(
            scratch, nodes, terms, MAX_MEAN_WALK_LENGTH, hub_edges
        )


def compute_damped_inflow(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    hub_edges: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Compute total inflow when all base values are 1 and each source's weights sum to ``damping``.

    Contributions then decay below 1e-12 within ``30 / (1 - damping)`` steps. This bounds the mean
    walk length, so chain contraction is unnecessary and convergence is established sooner than in
    :func:`compute_total_inflow`.
    """
    with ScratchSpace(nodes.sparkSession) as scratch:
        terms = scratch.staged(_build_inflow_terms(nodes, edges))
        nodes = terms.filter("source IS NULL").selectExpr("graph", "target AS node")
        return _iterate_until_converged(
            scratch, nodes, terms, 30 / (1 - damping), hub_edges
        )


def _iterate_until_converged(
    scratch: ScratchSpace,
    nodes: DataFrame,
    terms: DataFrame,
    mean_walk: float,
    hub_edges: int,
) -> DataFrame:
    """Run rounds until every value's relative residual is at most ``TOLERANCE / mean_walk``.

    A value's relative error is bounded by that threshold times the mean walk length of its inflow.
    An unaccelerated iteration runs alongside the extrapolated one as ``floor``. This lower bound
    rises monotonically to the result, so the loop terminates even if extrapolation does not help.
    """
    self_loops = nodes.selectExpr(
        "graph", "node AS source", "node AS target", "0D AS weight"
    )
    edges = _salt_edges(
        scratch, self_loops.unionByName(terms.filter("source IS NOT NULL")), hub_edges
    )
    state = _build_initial_state(nodes, terms, edges).selectExpr(
        *_NODE_KEYS,
        "salts",
        *(f"coalesce(value, 0D) AS {name}" for name in ("own", "value", "floor")),
        *(
            f"CAST(array() AS array<double>) AS {name}"
            for name in ("results", "changes")
        ),
        "1D AS doubt",
    )
    converged_dfs = []
    while True:
        state = _extrapolate(scratch, scratch.staged(_run_round(state, edges)))
        graph_status = scratch.staged(_progress(state, mean_walk))
        n_graphs, n_unconverged = graph_status.selectExpr(
            "count(*)", "count_if(is_open)"
        ).first()
        state = state.drop("doubt").join(graph_status, "graph")
        state = state.withColumn(
            "value", F.expr("if(floor_holds, floor, greatest(value, floor))")
        )
        if not n_unconverged or n_unconverged < n_graphs:
            converged_dfs.append(
                state.filter("NOT is_open").select(*_NODE_KEYS, "value")
            )
        if not n_unconverged:
            return staged(reduce(DataFrame.union, converged_dfs), "inflow")
        state = state.filter("is_open")


def _run_round(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one round, appending each step's iterate to ``results`` and its residual to ``changes``.

    A node's zero-weight self-loop carries its earlier values forward, so each step is one join.
    """

    def carry_forward_sql(column: str) -> str:
        return f"max({column}) FILTER (WHERE source = target)"

    value_cols = [f"value_{step}" for step in range(STEPS_PER_ROUND + 1)]
    iterates = state.selectExpr(
        *_NODE_KEYS, "salts", "own", "floor", "value AS value_0"
    )
    for step in range(1, STEPS_PER_ROUND + 1):
        iterates = _group_incoming_messages(iterates, edges).agg(
            F.expr("max(target_salts) AS salts"),
            *(
                F.expr(f"{carry_forward_sql(name)} AS {name}")
                for name in ("own", *value_cols[:step])
            ),
            F.expr(
                f"{carry_forward_sql('own')} + sum({value_cols[step - 1]} * weight) AS {value_cols[step]}"
            ),
            F.expr(f"{carry_forward_sql('own')} + sum(floor * weight) AS floor"),
            F.expr(f"{carry_forward_sql('floor')} AS last_floor"),
        )
    history_updates = {
        "results": value_cols[1:],
        "changes": [f"{b} - {a}" for a, b in pairwise(value_cols)],
    }
    iterates = iterates.join(
        state.select(*_NODE_KEYS, "doubt", *history_updates).hint("shuffle_hash"),
        _NODE_KEYS,
    )
    slice_start = f"greatest(1, size(results) + {STEPS_PER_ROUND - HISTORY_STEPS + 1})"
    return iterates.selectExpr(
        *_NODE_KEYS,
        *("salts", "own", "floor", "last_floor", "doubt"),
        *(
            f"slice({name} || array({', '.join(exprs)}), {slice_start}, {HISTORY_STEPS}) AS {name}"
            for name, exprs in history_updates.items()
        ),
    )


def _extrapolate(scratch: ScratchSpace, state: DataFrame) -> DataFrame:
    """Add ``value``, the combination of iterates that minimizes the residual, and its ``change``.

    Residuals are scaled by how large a value could still become: its largest iterate plus the
    error estimate ``doubt``. While a graph's inflow is still reaching new nodes, its last iterate
    is used without extrapolation.
    """
    scale = f"(largest + doubt + {_NEGLIGIBLE})"
    residuals = state.withColumn("largest", F.array_max("results")).selectExpr(
        "graph AS matrix",
        f"transform(changes, change -> change / {scale}) AS cells",
        f"{_ROUNDING_ERROR} * largest / {scale} AS noise",
    )
    expanding_graphs = (
        state.filter(f"last_floor = 0 AND floor > {_NEGLIGIBLE}")
        .select("graph")
        .distinct()
    )
    weights = (
        solve_min_norm_weights(residuals)
        .toDF("graph", "shares")
        .join(expanding_graphs, "graph", "left_anti")
    )

    def weighted_sum_sql(array_col: str, term: str) -> str:
        return f"aggregate(zip_with({array_col}, shares, (x, share) -> {term}), 0D, (a, b) -> a + b)"

    last_result = "element_at(results, -1)"
    last_change = "element_at(changes, -1)"
    correction = weighted_sum_sql("results", f"share * (x - {last_result})")
    rounding_error = weighted_sum_sql("results", f"{_ROUNDING_ERROR} * abs(share * x)")
    return state.join(scratch.staged(weights), "graph", "left").selectExpr(
        *state.columns,
        f"{last_result} + coalesce({correction}, 0) AS value",
        f"coalesce(abs({weighted_sum_sql('changes', 'share * x')}) + {rounding_error}, {last_change}) AS change",
    )


def _progress(state: DataFrame, mean_walk: float) -> DataFrame:
    """Return the convergence status of each graph.

    ``is_open`` marks unconverged graphs, ``floor_holds`` marks those whose lower bound has
    converged, and ``doubt`` estimates the remaining error.
    """

    def within_tolerance_sql(change: str, value: str) -> str:
        return f"abs({change}) <= {TOLERANCE / mean_walk:e} * {value} + {_NEGLIGIBLE}"

    graph_stats = state.groupBy("graph").agg(
        F.expr(
            f"max(if({within_tolerance_sql('change', 'value')}, 0, abs(change))) AS worst"
        ),
        F.expr(
            f"every({within_tolerance_sql('floor - last_floor', 'floor')}) AS floor_holds"
        ),
    )
    return graph_stats.selectExpr(
        "graph",
        "worst > 0 AND NOT floor_holds AS is_open",
        "floor_holds",
        f"least(1D, worst * {mean_walk:e}) AS doubt",
    )


def compute_shortest_distances(
    nodes: DataFrame, edges: DataFrame, hub_edges: int = HUB_EDGE_THRESHOLD
) -> DataFrame:
    """Compute shortest distances from the nodes with a non-null value; unreachable nodes get null.

    Only the frontier (the nodes whose distance has just improved) is joined with the edges.
    """
    with ScratchSpace(nodes.sparkSession) as scratch:
        terms = _build_inflow_terms(nodes.filter("value IS NOT NULL"), edges)
        terms = _contract_chains(scratch, terms, "+", F.min, _drop_self_loops)
        edges = _salt_edges(scratch, terms.filter("source IS NOT NULL"), hub_edges)
        state = _build_initial_state(nodes, terms, edges).selectExpr(
            "*", "value IS NOT NULL AS is_new"
        )
        state = scratch.staged(state)
        while not state.filter("is_new").isEmpty():
            messages = _group_incoming_messages(state.filter("is_new"), edges)
            candidates = state.join(
                messages.agg(F.expr("min(value + weight) AS offer")), _NODE_KEYS, "left"
            )
            is_new = "offer IS NOT NULL AND (value IS NULL OR offer < value) AS is_new"
            next_state = candidates.selectExpr(
                *_NODE_KEYS, "salts", "least(value, offer) AS value", is_new
            )
            state = scratch.staged(next_state)
        return staged(state.select(*_NODE_KEYS, "value"), "hops")


def _build_inflow_terms(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the inflow terms of each ``target``. A base value is a term with a null ``source``."""
    base_terms = nodes.selectExpr(
        "graph", "string(NULL) AS source", "node AS target", "value AS weight"
    )
    return base_terms.unionByName(edges)


def _contract_chains(
    scratch: ScratchSpace,
    terms: DataFrame,
    path_op: str,
    merge: Callable,
    remove_self_loops: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace each source that has a single predecessor with its terms, until progress stops."""
    prev_edge_counts = None
    while True:
        # A checkpoint would keep the size estimate, which squares in every round until it stalls
        # query planning.
        terms = scratch.staged(remove_self_loops(terms))
        by_target = terms.groupBy("graph", F.col("target").alias("source")).agg(
            F.expr("count(source) AS n_sources"),
            F.expr("max(source) AS further"),
            F.expr("max(weight) FILTER (WHERE source IS NOT NULL) AS further_weight"),
            F.expr("max(weight) FILTER (WHERE source IS NULL) AS own"),
        )
        joined = terms.join(
            by_target.filter("n_sources = 1"), ["graph", "source"], "left"
        )
        # Count total and contractible edges. In a closed cycle, neither count ever decreases.
        edge_counts = tuple(
            joined.selectExpr("count(source)", "count(further)").first()
        )
        if not edge_counts[1] or edge_counts == prev_edge_counts:
            return terms
        prev_edge_counts = edge_counts
        shortcut_sql = f"coalesce(further, source), coalesce(weight {path_op} further_weight, weight)"
        contracted_sql = f"stack(2, {shortcut_sql}, string(NULL), weight {path_op} own) AS (source, weight)"
        terms = joined.selectExpr("graph", "target", contracted_sql).filter(
            "weight IS NOT NULL"
        )
        terms = terms.groupBy("graph", "source", "target").agg(
            merge("weight").alias("weight")
        )


def _drop_self_loops(terms: DataFrame) -> DataFrame:
    return terms.filter("source IS DISTINCT FROM target")


def _solve_self_loops(terms: DataFrame) -> DataFrame:
    """Eliminate a self-loop of weight ``w`` by scaling its node's other terms by ``1 / (1 - w)``."""
    self_loops = terms.filter("source = target AND weight < 1").selectExpr(
        "graph", "target", "weight AS loop"
    )
    joined = _drop_self_loops(terms).join(self_loops, ["graph", "target"], "left")
    return joined.selectExpr(
        "graph", "source", "target", "weight / (1 - coalesce(loop, 0)) AS weight"
    )


def _salt_edges(scratch: ScratchSpace, edges: DataFrame, hub_edges: int) -> DataFrame:
    """Add both endpoints' salt counts to the edges, plus a ``salt`` column if any hub exists."""
    salt_counts = edges.groupBy("graph", "source").agg(
        F.expr(f"ceil(count(*) / {hub_edges:d}) AS salts")
    )
    if salt_counts.filter("salts > 1").isEmpty():
        return scratch.staged(
            edges.selectExpr("*", "1L AS source_salts", "1L AS target_salts")
        )
    target_salt_counts = salt_counts.toDF("graph", "target", "target_salts")
    edges = edges.join(salt_counts, ["graph", "source"]).join(
        target_salt_counts, ["graph", "target"], "left"
    )
    edges = edges.withColumn("salt", F.expr("pmod(xxhash64(target), salts)"))
    return scratch.staged(edges.withColumnRenamed("salts", "source_salts"))


def _build_initial_state(
    nodes: DataFrame, terms: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return every node with its base ``value``, if any, and its salt count ``salts``."""
    base_values = terms.filter("source IS NULL").selectExpr(
        "graph", "target AS node", "weight AS value"
    )
    salt_counts = edges.selectExpr(
        "graph", "source AS node", "source_salts AS salts"
    ).distinct()
    return (
        nodes.select(*_NODE_KEYS)
        .join(base_values, _NODE_KEYS, "left")
        .join(salt_counts, _NODE_KEYS, "left")
    )


def _group_incoming_messages(state: DataFrame, edges: DataFrame) -> GroupedData:
    """Join each source's state to its outgoing edges and group by target node.

    Without salting, one step's output is already partitioned by the next step's join keys.
    """
    source_state = state.withColumnRenamed("node", "source")
    join_keys = ["graph", "source"]
    if "salt" in edges.columns:
        source_state = source_state.withColumn(
            "salt", F.expr("explode(sequence(0, salts - 1))")
        )
        join_keys.append("salt")
    joined = source_state.hint("shuffle_hash").join(edges, join_keys)
    return joined.groupBy("graph", F.col("target").alias("node"))
