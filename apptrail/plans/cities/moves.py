"""User movement between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.sources.history import build_timeline, read_startups


def count_city_moves(startups: DataFrame) -> DataFrame:
    """Count moves and distinct users per origin and destination city of consecutive startups."""
    return (
        build_timeline(startups, ["user_id"], "city")
        .with_previous("from_city", "city")
        .rows.filter("from_city != city")
        .groupBy("from_city", F.col("city").alias("to_city"))
        .agg(
            F.expr("count(*) AS n_moves"), F.expr("count(DISTINCT user_id) AS n_users")
        )
    )


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves between cities from each user's consecutive startups across all apps."""
    return count_city_moves(read_startups(spark, data_dir))
