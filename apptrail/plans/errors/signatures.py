"""Grouping errors into issues by the top of their stack trace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import is_clock_set
from apptrail.operators.ranking import mode_per_group
from apptrail.sources.history import deduplicate_records, read_errors

SIGNATURE_LINES = 3

_ISSUE_KEY = ["app_id", "signature"]


def error_signature(detail_column: str) -> Column:
    """Return a trace's trimmed message and top frames, masking addresses and numbers with ``#``."""
    trace_head = F.substring_index(
        F.coalesce(detail_column, F.lit("")), "\n", SIGNATURE_LINES
    )
    lines = F.split(F.replace(trace_head, F.lit("\r")), "\n")
    trimmed = F.array_join(
        F.transform(lines, lambda line: F.trim(line, F.lit(" \t"))), "\n"
    )
    return F.regexp_replace(
        F.regexp_replace(trimmed, "0x[0-9a-fA-F]+", "#"), "[0-9]+", "#"
    )


def aggregate_issues(errors: DataFrame) -> DataFrame:
    """Compute error and user counts, first/last seen and top category per app and signature."""
    with_signature = errors.filter("app_id IS NOT NULL").withColumns(
        {
            "signature": error_signature("error_detail"),
            "time_ms": F.when(is_clock_set("create_time_ms"), F.col("create_time_ms")),
        }
    )
    with_signature = deduplicate_records(
        with_signature, *_ISSUE_KEY, "user_id", "error_major", "time_ms"
    )
    totals = with_signature.groupBy(_ISSUE_KEY).agg(
        F.expr("count(*) AS n_errors"),
        F.expr("count(DISTINCT user_id) AS n_users"),
        F.expr("min(time_ms) AS first_ms"),
        F.expr("max(time_ms) AS last_ms"),
    )
    categories = mode_per_group(
        with_signature.filter("error_major IS NOT NULL"), _ISSUE_KEY, "error_major"
    )
    return totals.join(
        categories.withColumnRenamed("error_major", "top_major"), _ISSUE_KEY, "left"
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each app's errors into issues by normalised stack trace signature."""
    return aggregate_issues(read_errors(spark, data_dir))
