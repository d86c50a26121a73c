"""Per-app navigation graphs, with pages as nodes and observed transitions as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.operators.graph import (
    HUB_EDGE_THRESHOLD,
    compute_damped_inflow,
    compute_shortest_distances,
    compute_total_inflow,
)
from apptrail.operators.ranking import with_share
from apptrail.plans.pages.traffic import APP_PAGE, EXIT_PAGE, count_page_transitions
from apptrail.sources.history import read_page_visits
from apptrail.workspace import checkpointed

DAMPING = 0.85

_STAYS_IN_APP = f"next_page != '{EXIT_PAGE}'"


def rank_pages(
    visits: DataFrame, hub_edge_threshold: int = HUB_EDGE_THRESHOLD
) -> DataFrame:
    """Compute PageRank within each app, with edges weighted by transition count.

    Random jumps, including those from dangling nodes, are uniform over all pages. They only scale
    the solution, so each page gets an inflow of 1 and the scores are normalised at the end.
    """
    transitions = _checkpoint_transitions(visits)
    transition_probs = with_share(
        transitions.filter(_STAYS_IN_APP), APP_PAGE, "n_moves"
    )
    edges = _build_edges(
        transition_probs, "current_page", "next_page", weight=f"share * {DAMPING}"
    )
    inflow = compute_damped_inflow(
        _build_nodes(transitions).withColumn("value", F.lit(1.0)),
        edges,
        DAMPING,
        hub_edge_threshold,
    )
    return with_share(inflow, ["graph"], "value").selectExpr(
        "graph AS app_id", "node AS page", "share AS score"
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each page; scores sum to 1 per app."""
    return rank_pages(read_page_visits(spark, data_dir))


def click_depths(
    visits: DataFrame, start_page: str, hub_edge_threshold: int = HUB_EDGE_THRESHOLD
) -> DataFrame:
    """Compute each page's shortest distance in clicks from ``start_page``; null if unreachable."""
    transitions = _checkpoint_transitions(visits)
    edges = _build_edges(transitions, "current_page", "next_page", weight="1D")
    pages = _build_nodes(transitions).withColumn(
        "value", F.when(F.col("node") == start_page, 0.0)
    )
    return compute_shortest_distances(pages, edges, hub_edge_threshold).selectExpr(
        "graph AS app_id", "node AS page", "int(value) AS depth"
    )


def page_click_depth(
    spark: SparkSession, data_dir: str, start_page: str = "home"
) -> DataFrame:
    """Return each page's click depth from ``start_page``, by default the app's home page."""
    return click_depths(read_page_visits(spark, data_dir), start_page)


def compute_goal_probabilities(
    visits: DataFrame, goal_page: str, hub_edge_threshold: int = HUB_EDGE_THRESHOLD
) -> DataFrame:
    """Compute the probability that a random walk from each page reaches ``goal_page``.

    A page's probability is the mean over its next pages, weighted by observed transitions, with
    exits counting as 0. Probabilities therefore propagate from the goal along reversed edges.
    """
    transitions = _checkpoint_transitions(visits)
    transition_probs = with_share(
        transitions.filter(F.col("current_page") != goal_page), APP_PAGE, "n_moves"
    )
    edges = _build_edges(transition_probs, "next_page", "current_page", weight="share")
    pages = _build_nodes(transitions).withColumn(
        "value", (F.col("node") == goal_page).cast("double")
    )
    probability = F.when(F.col("node") == goal_page, 1.0).otherwise(
        F.least("value", F.lit(1.0))
    )
    goal_probs = compute_total_inflow(pages, edges, hub_edge_threshold).withColumn(
        "probability", probability
    )
    return goal_probs.selectExpr("graph AS app_id", "node AS page", "probability")


def page_goal_probability(
    spark: SparkSession, data_dir: str, goal_page: str = "order_done"
) -> DataFrame:
    """Return each page's probability of reaching ``goal_page``, by default a completed order."""
    return compute_goal_probabilities(read_page_visits(spark, data_dir), goal_page)


def _checkpoint_transitions(visits: DataFrame) -> DataFrame:
    return checkpointed(count_page_transitions(visits.filter("current_page != ''")))


def _build_edges(
    transitions: DataFrame, source: str, target: str, weight: str
) -> DataFrame:
    return transitions.filter(_STAYS_IN_APP).selectExpr(
        "app_id AS graph",
        f"{source} AS source",
        f"{target} AS target",
        f"{weight} AS weight",
    )


def _build_nodes(transitions: DataFrame) -> DataFrame:
    endpoints = transitions.selectExpr(
        "app_id AS graph", "explode(array(current_page, next_page)) AS node"
    )
    return endpoints.filter(f"node != '{EXIT_PAGE}'").distinct()
