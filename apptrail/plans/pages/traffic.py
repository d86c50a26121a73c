"""Page traffic metrics: views, dwell time, page transitions and views by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.conditions import all_not_null
from apptrail.functions.times import DAY_MS, to_epoch_day, format_epoch_day
from apptrail.operators.asof import with_latest_state
from apptrail.operators.ranking import with_share
from apptrail.schemas import APP_USER
from apptrail.sources.history import (
    deduplicate_records,
    read_page_visits,
    read_startups,
    filter_timestamped_records,
    deduplicate_timestamped_records,
)

APP_PAGE = ("app_id", "current_page")
EXIT_PAGE = ""
IS_VALID_STAY = "stay_secs BETWEEN 1 AND 86400"

# The rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 1000


def daily_page_traffic(visits: DataFrame) -> DataFrame:
    """Aggregate views, visitors, entries, exits and mean dwell time per app, day and page."""
    derived_columns = {
        # Clients that do not report sessions send 0 for both fields.
        "is_entry": F.expr("page_visit_index = 0 AND page_view_cnt > 0"),
        "is_exit": F.expr(f"coalesce(next_page, '{EXIT_PAGE}') = '{EXIT_PAGE}'"),
        "stay_secs": F.expr(f"if({IS_VALID_STAY}, stay_secs, NULL)"),
    }
    return (
        deduplicate_timestamped_records(
            visits.withColumns(derived_columns),
            APP_PAGE,
            "day",
            "user_id",
            *derived_columns,
        )
        .groupBy("app_id", "day", "current_page")
        .agg(
            F.expr("count(*) AS n_views"),
            F.expr("count(DISTINCT user_id) AS n_visitors"),
            F.expr("count_if(is_entry) AS n_entries"),
            F.expr("count_if(is_exit) AS n_exits"),
            F.expr("avg(stay_secs) AS mean_stay_secs"),
        )
        .withColumn("day", format_epoch_day("day"))
    )


def page_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic for each page."""
    return daily_page_traffic(read_page_visits(spark, data_dir))


def count_page_transitions(visits: DataFrame) -> DataFrame:
    """Count page-to-page transitions as ``n_moves``. An empty ``next_page`` marks an app exit."""
    transitions = visits.filter(all_not_null(*APP_PAGE)).fillna(
        EXIT_PAGE, ["next_page"]
    )
    return (
        deduplicate_records(transitions, *APP_PAGE, "next_page")
        .groupBy(*APP_PAGE, "next_page")
        .agg(F.expr("count(*) AS n_moves"))
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page transition's count and its share of the source page's views."""
    return with_share(
        count_page_transitions(read_page_visits(spark, data_dir)), APP_PAGE, "n_moves"
    )


def stay_percentiles(visits: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 dwell time per page in bounded memory."""
    valid_visits = visits.filter(all_not_null(*APP_PAGE)).filter(IS_VALID_STAY)
    quantiles = F.percentile_approx("stay_secs", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        deduplicate_records(valid_visits, *APP_PAGE, "stay_secs")
        .groupBy(*APP_PAGE)
        .agg(F.expr("count(*) AS n_views"), quantiles.alias("secs"))
        .selectExpr(
            *APP_PAGE,
            "n_views",
            "secs[0] AS p50_secs",
            "secs[1] AS p90_secs",
            "secs[2] AS p99_secs",
        )
    )


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate dwell time percentiles for each page."""
    return stay_percentiles(read_page_visits(spark, data_dir))


def views_by_city(
    visits: DataFrame, startups: DataFrame, max_age_ms: int = DAY_MS
) -> DataFrame:
    """Count views and users per app, day and city, via an as-of join to the user's latest startup.

    The city is null for views with no startup in the preceding ``max_age_ms``.
    """
    views = filter_timestamped_records(visits, APP_USER)
    startups_with_city = filter_timestamped_records(startups, [*APP_USER, "city"])
    return (
        with_latest_state(views, startups_with_city, APP_USER, ["city"], max_age_ms)
        .filter("is_event")
        .groupBy(
            "app_id", to_epoch_day("time_ms").alias("day"), F.expr("state.city AS city")
        )
        .agg(
            F.expr("count(*) AS n_views"), F.expr("count(DISTINCT user_id) AS n_users")
        )
        .withColumn("day", format_epoch_day("day"))
    )


def page_views_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute page views, which have no city field, to the city of the user's latest startup."""
    return views_by_city(
        read_page_visits(spark, data_dir), read_startups(spark, data_dir)
    )
