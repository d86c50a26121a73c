"""Filtering topic messages by keyword or by the counter's validation rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from apptrail.functions.lines import contains_any
from apptrail.operators.dispositions import counted_startups
from apptrail.operators.records import with_line
from apptrail.schemas import MARKERS, POSITION, STARTUP
from apptrail.sources.tables import read_messages


def filter_lines_by_keywords(messages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the position and full line of each message containing a keyword (case-sensitive)."""
    return (
        with_line(messages)
        .filter(contains_any("line", keywords))
        .select(*POSITION, "line")
    )


def keyword_line_filter(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = ("city",)
) -> DataFrame:
    """Return the topic's lines that contain any of ``keywords``."""
    return filter_lines_by_keywords(read_messages(spark, data_dir), keywords)


def marked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that contain any record kind's marker, which excludes heartbeats."""
    return filter_lines_by_keywords(read_messages(spark, data_dir), MARKERS)


def validated_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed startups in the validated counts, for tracing totals to source messages."""
    startups = counted_startups(with_line(read_messages(spark, data_dir)))
    return startups.select(*POSITION, *STARTUP.columns)
