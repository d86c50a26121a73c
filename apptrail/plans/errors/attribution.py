"""Attribution of errors to the user's app release and page at the time of the error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.operators.asof import with_latest_state
from apptrail.operators.sessions import SESSION_GAP_MS
from apptrail.schemas import APP_USER
from apptrail.sources.history import (
    read_errors,
    read_page_visits,
    read_startups,
    filter_timestamped_records,
)


def errors_per_release(errors: DataFrame, startups: DataFrame) -> DataFrame:
    """Count startups, errors and failed startups per app and version.

    An as-of join attributes each error to the user's latest preceding startup. Unmatched errors
    are grouped under a null version for their app.
    """
    valid_startups = filter_timestamped_records(startups, [*APP_USER, "app_version"])
    return (
        with_latest_state(
            filter_timestamped_records(errors, APP_USER),
            valid_startups,
            APP_USER,
            ["app_version"],
        )
        .groupBy("app_id", F.expr("state.app_version AS app_version"))
        .agg(
            F.expr("count_if(NOT is_event) AS n_startups"),
            F.expr("count_if(is_event) AS n_errors"),
            F.expr("count(DISTINCT if(is_event, state.log_id, NULL)) AS n_failed"),
        )
        .withColumn("failure_rate", F.try_divide("n_failed", "n_startups"))
    )


def error_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each release's startups with at least one error."""
    return errors_per_release(
        read_errors(spark, data_dir), read_startups(spark, data_dir)
    )


def errors_per_page(
    errors: DataFrame, visits: DataFrame, max_age_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Count views, errors and affected users per app and page.

    An as-of join attributes each error to the user's latest view in the preceding ``max_age_ms``.
    Unmatched errors are dropped.
    """
    views = filter_timestamped_records(visits, [*APP_USER, "current_page"])
    return (
        with_latest_state(
            filter_timestamped_records(errors, APP_USER),
            views,
            APP_USER,
            ["current_page"],
            max_age_ms,
        )
        .filter("state IS NOT NULL")
        .groupBy("app_id", F.expr("state.current_page AS current_page"))
        .agg(
            F.expr("count_if(NOT is_event) AS n_views"),
            F.expr("count_if(is_event) AS n_errors"),
            F.expr("count(DISTINCT if(is_event, user_id, NULL)) AS n_users"),
        )
        .withColumn("errors_per_1000", F.expr("1000 * n_errors / n_views"))
    )


def errors_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's error rate, in errors per thousand views."""
    return errors_per_page(
        read_errors(spark, data_dir), read_page_visits(spark, data_dir)
    )
