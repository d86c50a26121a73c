"""Active users per app and day.

Startups are first reduced to one row per user and day. A window partitioned by user then holds at
most one row per calendar day, which avoids skew from the factory-default ID many devices share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.times import format_epoch_day
from apptrail.schemas import APP_USER
from apptrail.sources.history import (
    read_startups,
    filter_timestamped_records,
    deduplicate_timestamped_records,
)

ROLLING_DAYS = (1, 7, 30)


def active_days(startups: DataFrame) -> DataFrame:
    """Return the distinct epoch days on which each user started each app."""
    return (
        filter_timestamped_records(startups, APP_USER)
        .select(*APP_USER, "day")
        .distinct()
    )


def daily_activity(startups: DataFrame) -> DataFrame:
    """Count startups, active users and new users per app and day."""
    user_days = (
        deduplicate_timestamped_records(startups, APP_USER, "day")
        .groupBy(*APP_USER, "day")
        .count()
    )
    return (
        user_days.withColumn(
            "first_day", F.min("day").over(Window.partitionBy(*APP_USER))
        )
        .groupBy("app_id", "day")
        .agg(
            F.expr("sum(count) AS n_startups"),
            F.expr("count(*) AS active_users"),
            F.expr("count_if(day = first_day) AS new_users"),
        )
        .withColumn("day", format_epoch_day("day"))
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily startups, active users and new users for each app."""
    return daily_activity(read_startups(spark, data_dir))


def rolling_activity(startups: DataFrame) -> DataFrame:
    """Count exact distinct users over rolling 1, 7 and 30-day windows, per app and active day.

    Each active day emits an entry event, plus an exit event when the window expires or the user is
    next active. A running sum of these deltas avoids exploding each day into 30 windows.
    """
    next_day = F.lead("day").over(Window.partitionBy(*APP_USER).orderBy("day"))
    event_exprs = ["struct(day, 0 AS exit_from)"] + [
        f"struct(least(next_day, day + {days}) AS day, {days} AS exit_from)"
        for days in ROLLING_DAYS
    ]
    daily_deltas = (
        active_days(startups)
        .withColumn("next_day", next_day)
        .selectExpr("app_id", f"inline(array({', '.join(event_exprs)}))")
        .groupBy("app_id", "day")
        .agg(
            *(
                F.expr(
                    f"count_if(exit_from = 0) - count_if(exit_from = {days}) AS change_{days}"
                )
                for days in ROLLING_DAYS
            )
        )
    )
    running_window = Window.partitionBy("app_id").orderBy("day")
    user_counts = (
        F.sum(f"change_{days}").over(running_window).alias(f"users_{days}d")
        for days in ROLLING_DAYS
    )
    return (
        daily_deltas.select(
            "app_id", format_epoch_day("day").alias("date"), *user_counts
        )
        .withColumnRenamed("date", "day")
        .filter("users_1d > 0")
        .withColumn("stickiness", F.expr("users_1d / users_30d"))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, weekly and monthly active users and stickiness (DAU/MAU) per app."""
    return rolling_activity(read_startups(spark, data_dir))


def compute_streaks(startups: DataFrame) -> DataFrame:
    """Compute each user's active days, longest streak (earliest on ties) and longest absence."""
    user_window = Window.partitionBy(*APP_USER).orderBy("day")
    user_days = active_days(startups).withColumns(
        {
            "streak_id": F.col("day") - F.row_number().over(user_window),
            "absence": F.col("day") - F.lag("day").over(user_window) - 1,
        }
    )
    streaks = user_days.groupBy(*APP_USER, "streak_id").agg(
        F.expr("count(*) AS length"),
        F.expr("min(day) AS day"),
        F.expr("max(absence) AS absence"),
    )
    return streaks.groupBy(*APP_USER).agg(
        F.expr("sum(length) AS active_days"),
        F.expr("max(length) AS longest_streak"),
        format_epoch_day("min_by(day, struct(-length, day))").alias("streak_start"),
        F.expr("coalesce(max(absence), 0) AS longest_absence"),
    )


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the longest streak and the longest absence per app and user."""
    return compute_streaks(read_startups(spark, data_dir))
