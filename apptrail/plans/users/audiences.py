"""Audience overlap between apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.conditions import all_not_null
from apptrail.schemas import APP_USER
from apptrail.sources.history import read_startups
from apptrail.workspace import checkpointed

APPS_PER_BLOCK = 256


def audience_overlap(
    startups: DataFrame, apps_per_block: int = APPS_PER_BLOCK
) -> DataFrame:
    """Compute the shared user count and Jaccard index of each app pair with a user in common.

    Users with the same set of apps are aggregated first, so only distinct sets are exploded into
    app pairs. Apps are hashed into blocks and a set never spans blocks, so a user ID that appears
    in a very large number of apps is split across many small sets.
    """
    app_users = startups.filter(all_not_null(*APP_USER)).select(*APP_USER).distinct()
    audience_sizes = checkpointed(app_users.groupBy("app_id").count())
    n_blocks = audience_sizes.count() // apps_per_block + 1
    app_sets = app_users.groupBy(
        "user_id", F.expr(f"pmod(hash(app_id), {n_blocks}) AS block")
    ).agg(F.expr("array_sort(collect_list(app_id)) AS apps"))
    overlap_counts = (
        app_sets.selectExpr("user_id", "apps AS apps_a")
        .join(app_sets.selectExpr("user_id", "apps AS apps_b"), "user_id")
        .filter("array_min(apps_a) < array_max(apps_b)")
        .groupBy("apps_a", "apps_b")
        .count()
        .selectExpr("explode(apps_a) AS app_a", "apps_b", "count")
        .selectExpr(
            "app_a", "explode(filter(apps_b, app -> app > app_a)) AS app_b", "count"
        )
        .groupBy("app_a", "app_b")
        .agg(F.expr("sum(count) AS shared_users"))
    )
    return (
        overlap_counts.join(audience_sizes.toDF("app_a", "users_a"), "app_a")
        .join(audience_sizes.toDF("app_b", "users_b"), "app_b")
        .selectExpr(
            "app_a",
            "app_b",
            "users_a",
            "users_b",
            "shared_users",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users each pair of apps has in common."""
    return audience_overlap(read_startups(spark, data_dir))
