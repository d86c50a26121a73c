"""Batch recounts of startups per day and city, using the same rules as the online counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.buckets import format_bucket_path
from apptrail.operators.dispositions import (
    UNFILTERED,
    count_by_day_and_city,
    counted_startups,
    passes_validation,
)
from apptrail.operators.records import with_line
from apptrail.sources.archive import read_archived_lines
from apptrail.sources.tables import read_messages


def count_both_profiles(lines: DataFrame) -> DataFrame:
    """Compute ``all_count`` and ``validated_count`` per day and city in a single pass."""
    startups = counted_startups(lines, UNFILTERED).withColumn(
        "is_valid", passes_validation()
    )
    return count_by_day_and_city(
        startups, all_count=F.count("*"), validated_count=F.count_if("is_valid")
    )


def city_day_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the whole topic under both profiles to show how many startups fail validation."""
    return count_both_profiles(with_line(read_messages(spark, data_dir)))


def local_day_city_counts(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Count validated startups per city and calendar day in the time zone ``zone``."""
    return count_by_day_and_city(
        counted_startups(with_line(read_messages(spark, data_dir))), zone
    )


def count_across_retention(archived: DataFrame, messages: DataFrame) -> DataFrame:
    """Count unfiltered startups in the topic plus those archived before the topic's first minute.

    The archive may have gaps where it overlaps the topic, so the topic takes precedence there.
    """
    cutoff_bucket = messages.agg(
        format_bucket_path("unix_millis(min(arrived_at))")
    ).first()[0]
    older_lines = (
        archived
        if cutoff_bucket is None
        else archived.filter(F.col("bucket_path") < cutoff_bucket)
    )
    lines = older_lines.selectExpr("line", "true AS is_archived").unionByName(
        with_line(messages).selectExpr("line", "false AS is_archived")
    )
    return count_by_day_and_city(
        counted_startups(lines, UNFILTERED),
        archive_count=F.expr("count_if(is_archived)"),
        topic_count=F.expr("count_if(NOT is_archived)"),
        click_count=F.count("*"),
    )


def archive_and_topic_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count startups per day and city across the archive and the topic, without double counting."""
    archived = read_archived_lines(spark, data_dir)
    return count_across_retention(archived, read_messages(spark, data_dir))
