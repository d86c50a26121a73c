"""Monthly startups and users by app, platform and city, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import format_epoch_day, truncate_to_month
from apptrail.sources.history import (
    deduplicate_records,
    read_startups,
    filter_timestamped_records,
)

DIMENSIONS = ("app_id", "app_platform", "city")


def monthly_cube(startups: DataFrame) -> DataFrame:
    """Count startups and distinct users per month for each subset of the dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions (4, 2 and 1, in order) that distinguishes
    subtotals from groups with actual nulls. Startups are pre-aggregated per user to reduce the
    number of rows expanded across the eight grouping sets.
    """
    group_columns = ("month", *DIMENSIONS)
    monthly = filter_timestamped_records(startups, ()).withColumn(
        "month", truncate_to_month("day")
    )
    startups_per_user = (
        deduplicate_records(monthly, *group_columns, "user_id")
        .groupBy(*group_columns, "user_id")
        .count()
    )
    grouping_sets = [
        ["month", *subset]
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    return (
        startups_per_user.groupingSets(grouping_sets, *group_columns)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(count) AS n_startups"),
            F.expr("count(DISTINCT user_id) AS n_users"),
        )
        .withColumn("month", format_epoch_day("month").substr(1, len("yyyy-MM")))
        .select("month", "rolled_up", *DIMENSIONS, "n_startups", "n_users")
    )


def startup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly cube from the startup history."""
    return monthly_cube(read_startups(spark, data_dir))
