"""User segmentation by frequency and duration of app usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.operators.clustering import with_cluster
from apptrail.plans.usage.durations import MAX_USAGE_MS
from apptrail.sources.history import read_startups, deduplicate_timestamped_records
from apptrail.workspace import checkpointed

MEASURES = ("n_startups", "active_days", "mean_active_secs")
SEGMENTS = 4

_Z_SCORE_COLUMNS = tuple(f"{measure}_z" for measure in MEASURES)


def usage_measures(startups: DataFrame) -> DataFrame:
    """Compute each user's startup count, active days and mean active seconds across all apps."""
    mean_ms = f"avg(active_time_ms) FILTER (WHERE active_time_ms BETWEEN 0 AND {MAX_USAGE_MS})"
    return (
        deduplicate_timestamped_records(startups, ["user_id"], "day", "active_time_ms")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_startups"),
            F.expr("count(DISTINCT day) AS active_days"),
            F.expr(f"coalesce({mean_ms}, 0) / 1000 AS mean_active_secs"),
        )
    )


def segment_users(startups: DataFrame, n_segments: int = SEGMENTS) -> DataFrame:
    """Cluster users on log-transformed usage measures, so that heavy users do not dominate."""
    features = _standardise(checkpointed(usage_measures(startups)))
    clustered = with_cluster(features, _Z_SCORE_COLUMNS, n_segments)
    return clustered.selectExpr("user_id", *MEASURES, "cluster AS segment")


def _standardise(users: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed measure, or 0 if the measure is constant."""
    log_exprs = [f"ln(1 + {measure})" for measure in MEASURES]
    moments = users.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in log_exprs
        )
    ).first()
    return users.withColumns(
        {
            column: (F.expr(x) - mean) / stddev if stddev else F.lit(0.0)
            for column, x, (mean, stddev) in zip(_Z_SCORE_COLUMNS, log_exprs, moments)
        }
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's usage measures and segment, numbered from 0 (fewest startups) to 3."""
    return segment_users(read_startups(spark, data_dir))
