"""Reconcile the archive against the topic to find missing and duplicate lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.buckets import LINE_END, parse_bucket_end, format_bucket_path
from apptrail.sinks.archive import to_bucketed_lines
from apptrail.sinks.tables import write_table_atomically
from apptrail.sources.archive import read_archived_lines
from apptrail.sources.tables import read_messages
from apptrail.workspace import new_temp_path


def audit_archive(
    messages: DataFrame, archived: DataFrame, findings_path: str
) -> DataFrame:
    """Count expected, archived, missing and extra lines per bucket where topic and archive overlap.

    The missing and extra lines are written to ``findings_path``. Occurrences of each line are
    pre-aggregated before the shuffle rather than matched one to one.
    """
    messages = messages.filter("msg_value IS NOT NULL")
    first_bucket = messages.agg(
        format_bucket_path("unix_millis(min(arrived_at))")
    ).first()[0]
    last_bucket = archived.agg(F.max("bucket_path")).first()[0]
    if archive_end := parse_bucket_end(last_bucket):
        # Filtering on arrived_at lets Spark skip topic files; filtering on the bucket would not.
        messages = messages.filter(F.col("arrived_at") < archive_end)
    combined_lines = (
        to_bucketed_lines(messages)
        .selectExpr("*", "1 AS expected", "0 AS archived")
        .unionByName(
            archived.selectExpr("bucket_path", "line", "0 AS expected", "1 AS archived")
        )
        .filter(F.col("bucket_path").between(F.lit(first_bucket), F.lit(last_bucket)))
        .withColumn("line", F.explode(F.split("line", LINE_END)))
    )
    findings = write_table_atomically(
        combined_lines.groupBy("bucket_path", "line")
        .agg(
            F.expr("greatest(sum(expected - archived), 0) AS n_missing"),
            F.expr("greatest(sum(archived - expected), 0) AS n_extra"),
        )
        .filter("n_missing > 0 OR n_extra > 0"),
        findings_path,
    )
    return (
        combined_lines.unionByName(findings, allowMissingColumns=True)
        .groupBy("bucket_path")
        .agg(
            F.expr("sum(expected) AS n_expected"),
            F.expr("sum(archived) AS n_archived"),
            F.expr("coalesce(sum(n_missing), 0) AS n_missing"),
            F.expr("coalesce(sum(n_extra), 0) AS n_extra"),
        )
    )


def archive_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and extra lines in the stored archive per minute bucket."""
    archived = read_archived_lines(spark, data_dir)
    return audit_archive(
        read_messages(spark, data_dir), archived, new_temp_path(spark, "audit")
    )
