"""Usage duration per launch and peak session concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import (
    DAY_MS,
    MINUTE_MS,
    to_epoch_day,
    format_epoch_day,
    floor_div,
)
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.timeline import Timeline
from apptrail.sources.history import read_startups, deduplicate_timestamped_records

PERCENTILES = (50, 90, 99)
MAX_USAGE_MS = DAY_MS

_APP_DAY = ("app_id", "day")


def _millisecond_timeline(df: DataFrame, ms_column: str) -> Timeline:
    """Build a timeline per app and day, partitioned into ten-minute blocks of ``ms_column``.

    Expects one row per app, day and ``ms_column`` value, so that each block fits in a single task.
    """
    return Timeline.in_blocks(
        df, _APP_DAY, [ms_column], floor_div(ms_column, 10 * MINUTE_MS)
    )


def duration_percentiles(startups: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of usage duration per app and day.

    Spark's built-in exact percentile buffers a group's values in one task's memory. To avoid that,
    count launches per distinct duration and derive ranks from a running total of those counts.
    """
    valid_startups = startups.filter(f"active_time_ms BETWEEN 0 AND {MAX_USAGE_MS}")
    durations = deduplicate_timestamped_records(
        valid_startups, ["app_id"], "day", "active_time_ms"
    )
    durations = durations.groupBy(*_APP_DAY, "active_time_ms").count()
    totals = durations.groupBy(*_APP_DAY).agg(F.expr("sum(count) AS n_startups"))
    percentiles = (
        F.expr(
            f"min(active_time_ms) FILTER (WHERE rank * 100 >= n_startups * {p}) AS p{p}_ms"
        )
        for p in PERCENTILES
    )
    return (
        _millisecond_timeline(durations, "active_time_ms")
        .with_running(rank=("sum", "count"))
        .rows.join(broadcast_if_small(totals), list(_APP_DAY))
        .groupBy(*_APP_DAY, "n_startups")
        .agg(
            F.expr("sum(active_time_ms * count) AS total_ms"),
            F.expr("sum(active_time_ms * count) / n_startups AS mean_ms"),
            *percentiles,
        )
        .withColumn("day", format_epoch_day("day"))
    )


def usage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each app's daily distribution of usage duration per launch."""
    return duration_percentiles(read_startups(spark, data_dir))


def daily_peak_concurrency(startups: DataFrame) -> DataFrame:
    """Return peak concurrent sessions per app and day, and the first millisecond at that peak.

    Sessions that span midnight are split there, so days are independent. Within a day,
    concurrency is the running total of the net change at each timestamp.
    """
    valid_startups = startups.filter(f"active_time_ms BETWEEN 1 AND {MAX_USAGE_MS}")
    deltas = (
        deduplicate_timestamped_records(
            valid_startups, ["app_id"], "time_ms", "active_time_ms"
        )
        .selectExpr(
            "app_id", "time_ms AS start_ms", "time_ms + active_time_ms AS end_ms"
        )
        .withColumn(
            "day",
            F.explode(F.sequence(to_epoch_day("start_ms"), to_epoch_day("end_ms - 1"))),
        )
        .selectExpr(
            *_APP_DAY,
            f"stack(2, greatest(start_ms, day * {DAY_MS}), 1, end_ms, -1) AS (at_ms, change)",
        )
        .filter(f"at_ms < (day + 1) * {DAY_MS}")
        .groupBy(*_APP_DAY, "at_ms")
        .agg(F.expr("sum(change) AS change"))
    )
    return (
        _millisecond_timeline(deltas, "at_ms")
        .with_running(in_use=("sum", "change"))
        .rows.groupBy(*_APP_DAY)
        .agg(
            F.expr("max(in_use) AS peak_sessions"),
            F.expr("min_by(at_ms, struct(-in_use, at_ms)) AS peak_at_ms"),
        )
        .withColumn("day", format_epoch_day("day"))
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each app's daily peak of concurrent sessions, for capacity planning."""
    return daily_peak_concurrency(read_startups(spark, data_dir))
