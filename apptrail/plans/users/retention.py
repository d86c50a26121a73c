"""User retention: daily cohorts and the weekly lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.times import format_epoch_day, truncate_to_week
from apptrail.plans.users.activity import active_days
from apptrail.schemas import APP_USER
from apptrail.sources.history import read_startups, filter_timestamped_records


def compute_retention(startups: DataFrame) -> DataFrame:
    """Compute the share of each daily cohort active exactly N days after first opening an app."""
    retained_counts = (
        active_days(startups)
        .withColumn("cohort", F.min("day").over(Window.partitionBy(*APP_USER)))
        .groupBy("app_id", "cohort", F.expr("int(day - cohort) AS day_offset"))
        .agg(F.expr("count(*) AS retained_users"))
    )
    cohort_size = F.max("retained_users").over(Window.partitionBy("app_id", "cohort"))
    return retained_counts.select(
        "app_id",
        format_epoch_day("cohort").alias("cohort_day"),
        "day_offset",
        cohort_size.alias("cohort_size"),
        "retained_users",
    ).withColumn("retention", F.expr("retained_users / cohort_size"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention per app and daily cohort, at each day offset that has a retained user."""
    return compute_retention(read_startups(spark, data_dir))


def weekly_lifecycle(startups: DataFrame) -> DataFrame:
    """Count each week's new, retained and returning users, and churn from the previous week."""
    user_weeks = (
        filter_timestamped_records(startups, APP_USER)
        .select(*APP_USER, truncate_to_week("day").alias("week"))
        .distinct()
    )
    prev_active_week = F.lag("week").over(Window.partitionBy(*APP_USER).orderBy("week"))
    counts = (
        user_weeks.withColumn("week_before", prev_active_week)
        .groupBy("app_id", "week")
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(week_before IS NULL) AS new_users"),
            F.expr("count_if(week_before = week - 7) AS retained_users"),
            F.expr("count_if(week_before < week - 7) AS returning_users"),
        )
    )
    prev_week_window = Window.partitionBy("app_id").orderBy("week").rangeBetween(-7, -7)
    prev_week_users = F.coalesce(F.sum("active_users").over(prev_week_window), F.lit(0))
    return (
        counts.withColumn("lost_users", prev_week_users - F.col("retained_users"))
        .withColumn("week", format_epoch_day("week"))
        .withColumnRenamed("week", "week_start")
    )


def weekly_user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, returning and churned users per app and week (starting on Monday)."""
    return weekly_lifecycle(read_startups(spark, data_dir))
