"""User impact of errors: error-free user rate and crash loops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import MINUTE_MS, format_epoch_day
from apptrail.operators.sessions import merge_spans, aggregate_slot_spans
from apptrail.schemas import APP_USER
from apptrail.sources.history import (
    read_errors,
    read_startups,
    filter_timestamped_records,
    deduplicate_timestamped_records,
)


def error_free_users(startups: DataFrame, errors: DataFrame) -> DataFrame:
    """Count users with a startup or an error per app and day, and compute the error-free share."""
    startup_rows = filter_timestamped_records(startups, APP_USER).selectExpr(
        *APP_USER, "day", "0 AS n_errors"
    )
    error_rows = deduplicate_timestamped_records(errors, APP_USER, "day").selectExpr(
        *APP_USER, "day", "1 AS n_errors"
    )
    return (
        startup_rows.unionByName(error_rows)
        .groupBy(*APP_USER, "day")
        .agg(F.expr("sum(n_errors) AS n_errors"))
        .groupBy("app_id", "day")
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(n_errors > 0) AS affected_users"),
            F.expr("sum(n_errors) AS n_errors"),
        )
        .withColumn("day", format_epoch_day("day"))
        .withColumn("error_free_share", F.expr("1 - affected_users / active_users"))
    )


def error_free_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each app's daily active users with no errors."""
    return error_free_users(
        read_startups(spark, data_dir), read_errors(spark, data_dir)
    )


def find_error_bursts(
    errors: DataFrame, gap_ms: int = MINUTE_MS, min_errors: int = 3
) -> DataFrame:
    """Find bursts of errors per app, user and category, with gaps of at most ``gap_ms``.

    Errors are deduplicated by timestamp, so a resent error does not inflate a burst.
    """
    key = (*APP_USER, "error_major")
    error_times = (
        filter_timestamped_records(errors, key).select(*key, "time_ms").distinct()
    )
    spans = aggregate_slot_spans(error_times, key, gap_ms, {"n_errors": "count(*)"})
    return merge_spans(spans, key, gap_ms, ["n_errors"]).filter(
        F.col("n_errors") >= min_errors
    )


def crash_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's bursts of three or more errors in one category, at most a minute apart."""
    return find_error_bursts(read_errors(spark, data_dir))
