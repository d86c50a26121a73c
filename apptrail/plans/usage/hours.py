"""App usage by hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import (
    HOUR_MS,
    to_epoch_day,
    to_wall_clock_ms,
    iso_weekday,
)
from apptrail.sources.history import (
    deduplicate_records,
    read_startups,
    filter_timestamped_records,
)

_HOUR_OF_WEEK = ("app_id", "local_weekday", "local_hour")


def usage_by_hour_of_week(startups: DataFrame, time_zone: str) -> DataFrame:
    """Count startups and users per app for all 168 hours of the week in ``time_zone``."""
    localized_startups = (
        filter_timestamped_records(startups, ["app_id"])
        .withColumn("local_ms", to_wall_clock_ms("time_ms", time_zone))
        .withColumn("local_day", to_epoch_day("local_ms"))
        .withColumns(
            {
                "local_weekday": iso_weekday("local_day"),
                "local_hour": F.expr(f"int(pmod(floor(local_ms / {HOUR_MS}), 24))"),
            }
        )
    )
    hourly_counts = (
        deduplicate_records(localized_startups, *_HOUR_OF_WEEK, "user_id")
        .groupBy(*_HOUR_OF_WEEK)
        .agg(
            F.expr("count(*) AS n_startups"),
            F.expr("count(DISTINCT user_id) AS n_users"),
        )
    )
    all_hours = (
        localized_startups.select("app_id")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 7)) AS local_weekday")
        .selectExpr("*", "explode(sequence(0, 23)) AS local_hour")
    )
    return all_hours.join(hourly_counts, list(_HOUR_OF_WEEK), "left").fillna(
        0, ["n_startups", "n_users"]
    )


def usage_by_local_hour(
    spark: SparkSession, data_dir: str, time_zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Report startups and users per app, local weekday (1 is Monday) and hour."""
    return usage_by_hour_of_week(read_startups(spark, data_dir), time_zone)
