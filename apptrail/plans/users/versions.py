"""App version adoption and per-user version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import format_epoch_day
from apptrail.operators.ranking import with_share
from apptrail.schemas import APP_USER
from apptrail.sources.history import (
    build_timeline,
    read_startups,
    filter_timestamped_records,
)


def daily_versions(startups: DataFrame) -> DataFrame:
    """Count users per app, day and version, using each user's latest startup of the day."""
    user_counts = (
        filter_timestamped_records(startups, [*APP_USER, "app_version"])
        .groupBy(*APP_USER, "day")
        .agg(F.expr("max_by(app_version, struct(time_ms, log_id)) AS app_version"))
        .groupBy("app_id", "day", "app_version")
        .agg(F.expr("count(*) AS n_users"))
    )
    return with_share(user_counts, ["app_id", "day"], "n_users").withColumn(
        "day", format_epoch_day("day")
    )


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's share of an app's daily active users."""
    return daily_versions(read_startups(spark, data_dir))


def version_periods(startups: DataFrame) -> DataFrame:
    """Return one row per run of a user's consecutive startups with the same version.

    A period is valid until the next one begins, so the first startup of each period is also
    assigned to the previous period to supply its ``valid_to_ms``.
    """
    periods_expr = (
        "if(starts_run AND run_no > 1, array(run_no, run_no - 1), array(run_no))"
    )
    return (
        build_timeline(startups, APP_USER, "app_version")
        .with_run_no("app_version", continues="app_version = previous")
        .rows.selectExpr("*", f"explode({periods_expr}) AS period_no")
        .withColumn(
            "app_version", F.expr("if(period_no = run_no, app_version, previous)")
        )
        .groupBy(*APP_USER, "period_no", "app_version")
        .agg(
            F.expr("min(time_ms) AS valid_from_ms"),
            F.expr("min(time_ms) FILTER (WHERE period_no < run_no) AS valid_to_ms"),
            F.expr("count_if(period_no = run_no) AS n_startups"),
        )
    )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the version that each user ran in each app."""
    return version_periods(read_startups(spark, data_dir))
