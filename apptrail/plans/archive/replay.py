"""Recompute the validated counts from the archive's text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apptrail.operators.dispositions import count_by_day_and_city, counted_startups
from apptrail.sinks.archive import write_buckets
from apptrail.sources.archive import read_archive, read_archived_lines
from apptrail.workspace import new_temp_path


def replay_counts(
    spark: SparkSession,
    root: str,
    first_bucket: str | None = None,
    last_bucket: str | None = None,
) -> DataFrame:
    """Count validated startups per day and city under ``root``, optionally for a bucket range."""
    lines = read_archive(spark, root, first_bucket, last_bucket)
    return count_by_day_and_city(counted_startups(lines))


def archive_replay_counts(
    spark: SparkSession,
    data_dir: str,
    first_bucket: str | None = None,
    last_bucket: str | None = None,
) -> DataFrame:
    """Export the stored archive to text files and replay them."""
    root = new_temp_path(spark, "archive")
    write_buckets(read_archived_lines(spark, data_dir), root)
    return replay_counts(spark, root, first_bucket, last_bucket)
