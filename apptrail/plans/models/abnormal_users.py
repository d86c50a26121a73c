"""Anomaly detection for users whose traffic looks scripted or comes from many devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import HOUR_MS, format_epoch_day, floor_div
from apptrail.operators.dispositions import REQUIRED_COLUMNS
from apptrail.operators.joins import broadcast_if_small
from apptrail.sources.history import (
    deduplicate_records,
    read_page_visits,
    read_startups,
    filter_timestamped_records,
    deduplicate_timestamped_records,
)
from apptrail.workspace import checkpointed

# Maps each signal (higher is more suspicious) to its minimum spread on the log scale. Without
# this floor, a signal with the same value for most users would flag everyone else.
SIGNALS = {
    "startups_per_day": 0.3,
    "hours_per_day": 0.3,
    "cities_per_day": 0.12,
    "clients_per_day": 0.12,
    "duration_repeats_per_day": 0.15,
    "views_per_day": 0.5,
    "instant_view_odds": 0.4,
}
ABNORMAL_SCORE = 4.0

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def user_signals(startups: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute per-user daily averages of activity that is limited for one person on one device.

    A *client* is a platform and version of one app, and an *instant view* lasts one second. The
    averages are smoothed with a prior of two baseline days and the odds with a pseudocount of ten
    views of each type, so that a single outlier day does not flag a user.
    """
    daily_stats = _daily_startup_stats(startups).unionByName(
        _daily_view_stats(visits), allowMissingColumns=True
    )
    averages = (
        F.expr(
            f"(coalesce(sum({metric}), 0) + 2) / (count({metric}) + 2) AS {metric}_per_day"
        )
        for metric in (
            "startups",
            "hours",
            "cities",
            "clients",
            "duration_repeats",
            "views",
        )
    )
    odds = "(sum(instant_views) + 10) / (sum(longer_views) + 10)"
    return daily_stats.groupBy("user_id").agg(
        F.expr("coalesce(sum(startups), 0) AS n_startups"),
        F.expr("coalesce(sum(views), 0) AS n_views"),
        *averages,
        F.expr(f"greatest({odds}, 1D) AS instant_view_odds"),
    )


def _daily_startup_stats(startups: DataFrame) -> DataFrame:
    derived_columns = {
        "hour": floor_div("time_ms", HOUR_MS),
        "city": F.expr("lower(trim(city))"),
        "app": F.xxhash64("app_id"),
        "client": F.expr("xxhash64(app_id, lower(trim(app_platform)), app_version)"),
    }
    valid_startups = filter_timestamped_records(startups, ["user_id"]).withColumns(
        derived_columns
    )
    valid_startups = deduplicate_records(
        valid_startups, "user_id", "day", "active_time_ms", *derived_columns
    )
    repeats = (
        f"greatest(count(active_time_ms) / {_approx_distinct_sql('active_time_ms')}, 1)"
    )
    return valid_startups.groupBy("user_id", "day").agg(
        F.expr("count(*) AS startups"),
        F.expr(f"{_approx_distinct_sql('hour')} AS hours"),
        F.expr(f"{_approx_distinct_sql('city')} AS cities"),
        F.expr(
            f"{_approx_distinct_sql('client')} / {_approx_distinct_sql('app')} AS clients"
        ),
        F.expr(f"{repeats} AS duration_repeats"),
    )


def _daily_view_stats(visits: DataFrame) -> DataFrame:
    views = deduplicate_timestamped_records(visits, ["user_id"], "day", "stay_secs")
    return views.groupBy("user_id", "day").agg(
        F.expr("count(*) AS views"),
        F.expr("count_if(stay_secs = 1) AS instant_views"),
        F.expr("count_if(stay_secs > 1) AS longer_views"),
    )


def _approx_distinct_sql(column: str) -> str:
    """Build SQL for an approximate distinct count of at least 1.

    The low precision keeps the state to a few bytes per user and day.
    """
    return f"greatest(approx_count_distinct({column}, 0.15), 1)"


def score_users(signals: DataFrame, threshold: float = ABNORMAL_SCORE) -> DataFrame:
    """Score each user by their highest robust z-score and, if abnormal, report that signal.

    Z-scores use the median and interquartile range of each log-transformed signal, so that
    outliers do not inflate the scale.
    """
    signals = checkpointed(signals)
    quartiles = signals.select(
        [F.percentile_approx(F.log(signal), [0.25, 0.5, 0.75]) for signal in SIGNALS]
    ).first()
    z_scores = []
    for (signal, min_spread), signal_quartiles in zip(SIGNALS.items(), quartiles):
        q1, median, q3 = signal_quartiles or (0, 0, 0)
        spread = max((q3 - q1) / _NORMAL_IQR, min_spread)
        z_score = (F.log(signal) - median) / spread
        z_scores.append(F.struct(z_score.alias("score"), F.lit(signal).alias("signal")))
    return signals.withColumn("worst", F.greatest(*z_scores)).selectExpr(
        *signals.columns,
        "greatest(worst.score, 0D) AS anomaly_score",
        f"worst.score >= {threshold:f} AS is_abnormal",
        f"if(worst.score >= {threshold:f}, worst.signal, NULL) AS reason",
    )


def abnormal_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's signals and anomaly score; ``is_abnormal`` flags users to exclude."""
    startups = read_startups(spark, data_dir)
    visits = read_page_visits(spark, data_dir)
    return score_users(user_signals(startups, visits))


def count_excluding_users(startups: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Count valid startups per day and city, reporting those of ``excluded_users`` separately.

    Startups are pre-aggregated per user so that shared user ids do not skew the join.
    """
    user_counts = (
        deduplicate_timestamped_records(startups, REQUIRED_COLUMNS, "day")
        .groupBy("day", "city", "user_id")
        .count()
    )
    flags = broadcast_if_small(
        excluded_users.selectExpr("user_id", "true AS is_excluded").distinct()
    )
    return (
        user_counts.join(flags, "user_id", "left")
        .groupBy("day", "city")
        .agg(
            F.expr("sum(if(is_excluded, 0, count)) AS click_count"),
            F.expr("sum(if(is_excluded, count, 0)) AS excluded_count"),
        )
        .withColumn("day", format_epoch_day("day"))
    )


def screened_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily city counts excluding abnormal users, with the number of startups excluded."""
    abnormal_users = abnormal_user_detection(spark, data_dir).filter("is_abnormal")
    return count_excluding_users(read_startups(spark, data_dir), abnormal_users)
