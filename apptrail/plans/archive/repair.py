"""Repair a text archive from the topic by backfilling missing lines and removing extra copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.buckets import LINE_END, parse_bucket_end
from apptrail.operators.copies import replicate_rows
from apptrail.operators.joins import broadcast_if_small
from apptrail.plans.archive.compaction import compact_archive, read_compacted
from apptrail.sinks.archive import to_bucketed_lines, stage_buckets, write_flat_buckets
from apptrail.sinks.replacement import Journal
from apptrail.sources.archive import (
    list_archive_files,
    read_archive,
    read_archived_lines,
)
from apptrail.sources.tables import read_messages
from apptrail.workspace import new_temp_path, staged

_LINE_KEY = ["bucket_path", "line"]


def repair_archive(messages: DataFrame, root: str, journal_path: str) -> DataFrame:
    """Rewrite buckets so that each line from the topic occurs as often as it does in the topic.

    Lines no longer in the topic are preserved and correct buckets are untouched. Minutes after
    the last archived bucket are left to the archiver. The journal entry stores the replaced files
    and a ``report`` of missing and duplicate lines. Returns each line's prior count, ``n_before``.
    """
    spark = messages.sparkSession
    journal = Journal(spark, root, journal_path)
    files = staged(list_archive_files(spark, root), "listing")
    last_bucket = files.filter("n_bytes > 0").agg(F.max("bucket_path")).first()[0]
    if archive_end := parse_bucket_end(last_bucket):
        messages = messages.filter(F.col("arrived_at") < archive_end)
    expected = to_bucketed_lines(messages).filter(
        F.col("bucket_path") <= F.lit(last_bucket)
    )
    expected = expected.select(
        "bucket_path", F.explode(F.split("line", LINE_END)).alias("line")
    )
    line_counts = (
        read_archive(spark, root)
        .withColumn("is_archived", F.lit(True))
        .unionByName(expected.withColumn("is_archived", F.lit(False)))
        .groupBy(_LINE_KEY)
        .agg(
            F.count_if("is_archived").alias("n_before"),
            F.expr("count_if(NOT is_archived) AS n"),
        )
        .selectExpr(*_LINE_KEY, "n_before", "if(n > 0, n, n_before) AS n_wanted")
    )
    line_counts = staged(line_counts, "line-counts")
    mismatches = line_counts.filter("n_before != n_wanted")
    if not mismatches.isEmpty():
        buckets = broadcast_if_small(mismatches.select("bucket_path").distinct())
        with journal.replacing(files.join(buckets, "bucket_path")) as entry:
            mismatches.write.parquet(f"{entry.path}/report")
            stage_buckets(
                replicate_rows(line_counts.join(buckets, "bucket_path"), "n_wanted"),
                entry / "new",
            )
    return line_counts.drop("n_wanted")


def archive_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, repair and compact the stored archive; return each line's count before and after."""
    temp_dir = new_temp_path(spark, "repair")
    write_flat_buckets(read_archived_lines(spark, data_dir), f"{temp_dir}/archive")
    counts_before = repair_archive(
        read_messages(spark, data_dir), f"{temp_dir}/archive", f"{temp_dir}/journal"
    )
    compact_archive(read_archive(spark, f"{temp_dir}/archive"), f"{temp_dir}/compacted")
    counts_after = (
        read_compacted(spark, f"{temp_dir}/compacted")
        .groupBy(_LINE_KEY)
        .agg(F.expr("count(*) AS n_after"))
    )
    return counts_before.join(counts_after, _LINE_KEY, "full").fillna(
        0, ["n_before", "n_after"]
    )
