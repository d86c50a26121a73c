"""Tests for page-graph jobs against exact linear algebra results, with and without hub salting."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from apptrail.operators import graph
from apptrail.operators.graph import HUB_EDGE_THRESHOLD
from apptrail.operators.least_squares import solve_min_norm_weights
from apptrail.plans.pages.graph import (
    click_depths,
    compute_goal_probabilities,
    rank_pages,
)
from apptrail.sources.history import read_page_visits
from apptrail.workspace import ScratchSpace, prepare_shared_folder
from tests.made_up import make_history_rows, write_tables

HUB_SIZES = pytest.mark.parametrize(
    "hub_edges", [HUB_EDGE_THRESHOLD, 2], ids=["whole", "salted"]
)


def generate_transitions() -> dict[str, list[tuple[str, str | None]]]:
    rng = random.Random(4)
    pages = ["home", "done", *(f"item/{n}" for n in range(8))]
    random_transitions = [
        (rng.choice(pages), rng.choice([*pages, *[None, ""] * 4])) for _ in range(120)
    ]
    sink_transitions = [
        ("home", "trap"),
        ("trap", "loop"),
        ("loop", "trap"),
        ("item/0", "dead end"),
    ]
    return {
        "tangled": [
            *random_transitions,
            *sink_transitions,
            ("island", "island"),
            ("lonely", None),
        ],
        "tiny": [("x", "y")],
    }


@pytest.fixture(scope="module")
def visits(spark, tmp_path_factory):
    rows = make_history_rows(
        [
            {"app_id": app, "current_page": page, "next_page": next_page}
            for app, transitions in generate_transitions().items()
            for page, next_page in [*transitions, ("", "home"), (None, "home")]
        ]
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("moves"), page_visit_logs=rows + rows[:20]
    )
    return read_page_visits(spark, data_dir)


def build_transition_matrices():
    """Yield each app with its pages, transition counts and per-page row counts including exits."""
    for app, transitions in generate_transitions().items():
        pages = sorted(
            {page for transition in transitions for page in transition if page}
        )
        counts = np.zeros((len(pages), len(pages)))
        n_rows = np.zeros(len(pages))
        for page, next_page in transitions:
            n_rows[pages.index(page)] += 1
            if next_page:
                counts[pages.index(page), pages.index(next_page)] += 1
        yield app, pages, counts, n_rows


def by_page(df) -> dict:
    return {(app, page): value for app, page, value in df.collect()}


@HUB_SIZES
def test_page_rank_matches_stationary_distribution(visits, hub_edges):
    expected = {}
    for app, pages, counts, _ in build_transition_matrices():
        out_degree = counts.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            out_degree > 0, counts / np.maximum(out_degree, 1), 1 / len(pages)
        )
        stationary = np.linalg.matrix_power(
            0.85 * transition_matrix + 0.15 / len(pages), 1024
        )[0]
        expected |= {(app, page): score for page, score in zip(pages, stationary)}
    assert by_page(rank_pages(visits, hub_edges)) == pytest.approx(expected, rel=1e-3)


@HUB_SIZES
def test_goal_probabilities_match_absorption_probabilities(visits, hub_edges):
    expected = {}
    for app, pages, counts, n_rows in build_transition_matrices():
        is_goal = np.array([page == "done" for page in pages], dtype=float)
        transition_matrix = np.where(
            is_goal[:, None], np.diag(is_goal), counts / np.maximum(n_rows, 1)[:, None]
        )
        absorption_probs = np.linalg.matrix_power(transition_matrix, 4096) @ is_goal
        expected |= {(app, page): prob for page, prob in zip(pages, absorption_probs)}
    actual = by_page(compute_goal_probabilities(visits, "done", hub_edges))
    assert actual == pytest.approx(expected, rel=1e-3, abs=0)
    assert (actual["tangled", "done"], actual["tangled", "trap"]) == (1, 0)


@HUB_SIZES
def test_click_depth_is_the_shortest_path(visits, hub_edges):
    expected = {}
    for app, pages, counts, _ in build_transition_matrices():
        start = np.array([page == "home" for page in pages], dtype=float)
        reachable = [
            start @ np.linalg.matrix_power(counts, n) > 0 for n in range(len(pages))
        ]
        for i, page in enumerate(pages):
            expected[app, page] = next(
                (n for n, mask in enumerate(reachable) if mask[i]), None
            )
    assert by_page(click_depths(visits, "home", hub_edges)) == expected


def test_long_chains_and_nearly_closed_cycles_are_not_truncated(spark, tmp_path):
    chain = [(str(n), str(n + 1)) for n in range(500)]
    cycle = [
        ("500", "back"),
        *[("back", "500")] * 998,
        ("back", "done"),
        ("back", None),
    ]
    rows = [
        {"current_page": page, "next_page": next_page}
        for page, next_page in chain + cycle
    ]
    data_dir = write_tables(
        tmp_path, page_visit_logs=make_history_rows(rows, app_id="a")
    )
    visits_df = read_page_visits(spark, data_dir)
    assert by_page(click_depths(visits_df, "0"))["a", "done"] == 502
    assert by_page(compute_goal_probabilities(visits_df, "done"))[
        "a", "0"
    ] == pytest.approx(0.5, rel=1e-3)


@pytest.fixture
def rounds(monkeypatch) -> list[set[str]]:
    """Record which graphs are active in each iteration."""
    active_graphs = []
    original_progress = graph._progress

    def spy_progress(state, mean_walk):
        active_graphs.append({name for (name,) in state.select("graph").collect()})
        return original_progress(state, mean_walk)

    monkeypatch.setattr(graph, "_progress", spy_progress)
    return active_graphs


def build_clustered_transition_matrix(
    n_clusters: int, cluster_size: int, intra_weight: int, n_exits: int
) -> np.ndarray:
    """Build a transition matrix of chained clusters: one forward edge per page, goal page last."""
    n_pages = n_clusters * cluster_size + 1
    counts = np.zeros((n_pages, n_pages))
    for page in range(n_pages - 1):
        cluster_start = page - page % cluster_size
        counts[page, cluster_start : cluster_start + cluster_size] = intra_weight
        counts[page, page], counts[page, min(page + cluster_size, n_pages - 1)] = 0, 1
    return counts / np.maximum(counts.sum(axis=1, keepdims=True) + n_exits, 1)


def test_clustered_graphs_converge_quickly_and_skip_later_iterations(spark, rounds):
    transition_matrices = {
        "seven": build_clustered_transition_matrix(2, 3, 1000, 0),
        "tighter": build_clustered_transition_matrix(2, 3, 1_000_000, 1),
        "longer": build_clustered_transition_matrix(5, 4, 10_000, 2),
        "deep": build_clustered_transition_matrix(12, 2, 1, 1),
    }
    nodes, edges, expected = [], [], {}
    for name, matrix in transition_matrices.items():
        is_goal = np.eye(len(matrix))[-1]
        nodes += [(name, str(page), float(value)) for page, value in enumerate(is_goal)]
        edges += [
            (name, str(j), str(i), float(matrix[i, j])) for i, j in np.argwhere(matrix)
        ]
        absorption_probs = np.linalg.solve(np.eye(len(matrix)) - matrix, is_goal)
        expected |= {
            (name, str(page)): prob for page, prob in enumerate(absorption_probs)
        }
    inflow_df = graph.compute_total_inflow(
        spark.createDataFrame(nodes, "graph string, node string, value double"),
        spark.createDataFrame(
            edges, "graph string, source string, target string, weight double"
        ),
    )
    assert by_page(inflow_df) == pytest.approx(expected, rel=1e-3, abs=0)
    assert sum("seven" in graphs for graphs in rounds) <= 2 < len(rounds) <= 10


def test_only_result_remains_in_shared_folder(spark):
    shared_dir = Path(prepare_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    nodes_df = spark.sql(
        "VALUES ('g', 'a', 1D), ('g', 'b', 1D) AS nodes(graph, node, value)"
    )
    edges_df = spark.sql(
        "VALUES ('g', 'a', 'b', 0.5D) AS edges(graph, source, target, weight)"
    )
    assert by_page(graph.compute_damped_inflow(nodes_df, edges_df, 0.5)) == {
        ("g", "a"): 1,
        ("g", "b"): 1.5,
    }
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def test_min_norm_weights_across_partitions_match_full_matrix_solution(spark):
    matrices = {
        name: np.random.default_rng(n).normal(size=(90, 4))
        for n, name in enumerate("ab")
    }
    rows = [
        (name, row.tolist(), 0.0) for name, matrix in matrices.items() for row in matrix
    ]
    rows = [*rows, ("zeros", [0.0] * 4, 0.0)]
    rows = spark.createDataFrame(
        rows, "matrix string, cells array<double>, noise double"
    )
    weights = dict(solve_min_norm_weights(rows.repartition(5)).collect())
    for name, matrix in matrices.items():
        solution = np.linalg.solve(matrix.T @ matrix, np.ones(4))
        assert weights[name] == pytest.approx(solution / solution.sum())
    assert weights["zeros"] == [0.25] * 4


def test_iteration_count_does_not_grow_with_page_reloads(spark, rounds):
    """Simulate a bot reloading one page and alternating between two that also link elsewhere."""
    nodes_df = spark.createDataFrame(
        [("g", node, float(node == "done")) for node in ("a", "b", "c", "done")]
    )
    iteration_counts = []
    for n in (1000, 1_000_000):
        edge_counts = [
            ("a", "a", n),
            ("b", "a", 1),
            ("c", "b", n),
            ("done", "b", 1),
            ("b", "c", n),
            ("done", "c", 1),
        ]
        edges_df = spark.createDataFrame(
            [
                ("g", source, target, count / (n + 2))
                for source, target, count in edge_counts
            ]
        )
        inflow_df = graph.compute_total_inflow(
            nodes_df.toDF("graph", "node", "value"),
            edges_df.toDF("graph", "source", "target", "weight"),
        )
        expected = {
            ("g", "a"): 0.25,
            ("g", "b"): 0.5,
            ("g", "c"): 0.5,
            ("g", "done"): 1,
        }
        assert by_page(inflow_df) == pytest.approx(expected, rel=1e-3)
        iteration_counts.append(len(rounds) - sum(iteration_counts))
    assert max(iteration_counts) <= 8


def test_hub_edges_are_distributed_across_salts(spark):
    edges_df = spark.range(1000).selectExpr(
        "'g' AS graph", "'hub' AS source", "string(id) AS target"
    )
    with ScratchSpace(spark) as scratch:
        salt_counts = (
            graph._salt_edges(scratch, edges_df, hub_edges=100)
            .groupBy("salt")
            .count()
            .collect()
        )
    assert len(salt_counts) == 10 and max(count for _, count in salt_counts) < 150
