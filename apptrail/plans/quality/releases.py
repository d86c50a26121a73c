"""Data quality per app release: startups with missing or invalid required fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.conditions import all_not_null
from apptrail.functions.times import is_in_date_range
from apptrail.operators.dispositions import REQUIRED_COLUMNS
from apptrail.sources.history import deduplicate_records, read_startups

RELEASE_KEY = ("app_id", "app_platform", "app_version")


def count_invalid_by_release(startups: DataFrame) -> DataFrame:
    """Count startups missing a user, city or valid timestamp per release, with the valid share."""
    quality_flags = {
        "no_user": ~all_not_null("user_id"),
        "no_city": ~all_not_null("city"),
        "bad_time": ~is_in_date_range("start_time_ms"),
        "is_valid": all_not_null(*REQUIRED_COLUMNS) & is_in_date_range("start_time_ms"),
    }
    return (
        deduplicate_records(
            startups.withColumns(quality_flags), *RELEASE_KEY, *quality_flags
        )
        .groupBy(*RELEASE_KEY)
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(no_user) AS n_no_user"),
            F.expr("count_if(no_city) AS n_no_city"),
            F.expr("count_if(bad_time) AS n_bad_time"),
            F.expr("count_if(is_valid) / count(*) AS valid_share"),
        )
    )


def client_release_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid startup counts per app, platform and version."""
    return count_invalid_by_release(read_startups(spark, data_dir))
