"""Page view sessionization, by inactivity gap or by client-reported session fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import to_epoch_day, format_epoch_day
from apptrail.operators.sessions import SESSION_GAP_MS
from apptrail.schemas import APP_USER
from apptrail.sources.history import build_timeline, read_page_visits


def sessionize_views(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per session, splitting each user's views at gaps longer than ``gap_ms``.

    Sessionization and aggregation stay parallel under skew, such as the very long session of a
    shared user id.
    """
    return (
        build_timeline(visits, APP_USER, "current_page")
        .with_run_no("time_ms", continues=f"time_ms - previous <= {gap_ms:d}")
        .rows.groupBy(*APP_USER, "run_no")
        .agg(
            F.expr("min(time_ms) AS start_ms"),
            F.expr("max(time_ms) AS end_ms"),
            F.expr("count(*) AS n_views"),
            F.expr("count(DISTINCT current_page) AS n_pages"),
            F.expr("max(if(starts_run, current_page, NULL)) AS entry_page"),
            F.expr("max_by(current_page, struct(time_ms, log_id)) AS exit_page"),
        )
        .drop("run_no")
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page views with a 30-minute inactivity timeout."""
    return sessionize_views(read_page_visits(spark, data_dir))


def estimate_lost_page_reports(visits: DataFrame) -> DataFrame:
    """Count client sessions, complete sessions and missing views per app and day.

    Clients send no session id, only the session's view count and the view's index. A view continues
    the previous session if the count matches and it either has a higher index or is a resend.
    """
    valid_visits = visits.filter(
        "page_visit_index >= 0 AND page_visit_index < page_view_cnt"
    )
    index_increases = "page_visit_index > previous.page_visit_index"
    is_resend = (
        "page_visit_index = previous.page_visit_index AND time_ms = previous.time_ms"
    )
    is_same_session = (
        f"page_view_cnt = previous.page_view_cnt AND ({index_increases} OR {is_resend})"
    )
    sessions = (
        build_timeline(valid_visits, APP_USER, "page_view_cnt", "page_visit_index")
        .with_run_no(
            "struct(time_ms, page_view_cnt, page_visit_index)", is_same_session
        )
        .rows.groupBy(*APP_USER, "run_no")
        .agg(
            to_epoch_day("min(time_ms)").alias("day"),
            F.expr(
                f"max(page_view_cnt) - count_if(starts_run OR {index_increases}) AS n_missing"
            ),
        )
    )
    return (
        sessions.groupBy("app_id", "day")
        .agg(
            F.expr("count(*) AS n_sessions"),
            F.expr("count_if(n_missing = 0) AS n_complete"),
            F.expr("sum(n_missing) AS n_missing_views"),
        )
        .withColumn("day", format_epoch_day("day"))
    )


def incomplete_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost page reports from client-reported view counts."""
    return estimate_lost_page_reports(read_page_visits(spark, data_dir))
