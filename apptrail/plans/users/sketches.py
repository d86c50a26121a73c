"""Approximate active users for any period, from mergeable daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import (
    format_epoch_day,
    truncate_to_week,
    truncate_to_month,
)
from apptrail.schemas import APP_USER
from apptrail.sinks.tables import write_table_atomically
from apptrail.sources.history import read_startups, filter_timestamped_records
from apptrail.workspace import new_temp_path

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14


def daily_user_sketches(startups: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user IDs per app and epoch day.

    IDs are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), REGISTER_BITS).alias("sketch")
    return (
        filter_timestamped_records(startups, APP_USER)
        .groupBy("app_id", "day")
        .agg(sketch)
    )


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per app by day, week and month. A day may have several sketches."""
    period_starts = F.array("day", truncate_to_week("day"), truncate_to_month("day"))
    periods = F.map_from_arrays(F.lit(["day", "week", "month"]), period_starts)
    return (
        sketches.select(
            "app_id", F.explode(periods).alias("period", "period_start"), "sketch"
        )
        .groupBy("app_id", "period", "period_start")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS est_users"))
        .withColumn("period_start", format_epoch_day("period_start"))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches, then estimate daily, weekly and monthly active users from them."""
    sketches = daily_user_sketches(read_startups(spark, data_dir))
    return users_by_period(
        write_table_atomically(sketches, new_temp_path(spark, "user-sketches"))
    )
