"""Validated city counts computed incrementally from a growing text archive, without a broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import format_epoch_day
from apptrail.operators.dispositions import counted_startups, with_day_and_city
from apptrail.sinks.archive import write_buckets
from apptrail.sinks.job_tables import PARTITION_BY_DAY
from apptrail.sinks.store import Store, Table
from apptrail.sources.archive import read_archived_lines
from apptrail.streaming.archive_source import (
    BYTES_PER_BATCH,
    ArchiveSource,
    follow_archive,
)
from apptrail.streaming.job import Batch, JobSettings
from apptrail.workspace import new_temp_path

_KEY_COLUMNS = ("day", "city")

ARCHIVE_COUNTS = Table(
    "archive_counts",
    "day string, city string, click_count bigint, last_bucket string",
    key=_KEY_COLUMNS,
    deleted_if="click_count = 0",
    partition=PARTITION_BY_DAY,
)
# Changelog of increments and retractions per bucket. Read only when a bucket is retracted.
BUCKET_COUNTS = Table(
    "bucket_counts",
    "day string, city string, bucket_path string, n bigint",
    partition=PARTITION_BY_DAY,
)


def start_archive_follower(
    spark: SparkSession, settings: JobSettings, archive: ArchiveSource
) -> StreamingQuery:
    """Maintain validated startup counts per day and city, matching a full replay of the archive."""
    store = Store(spark, settings.store)
    return follow_archive(
        spark, settings, store, archive, _add_bucket_counts, _retract_bucket_counts
    )


def _add_bucket_counts(batch: Batch) -> dict[Table, DataFrame]:
    startups = with_day_and_city(counted_startups(batch.rows.drop("file")))
    increments = startups.groupBy(*_KEY_COLUMNS, "bucket_path").agg(
        F.expr("count(*) AS n")
    )
    increments = batch.keep(increments.withColumn("day", format_epoch_day("day")))
    stored = batch.store.read_matching(ARCHIVE_COUNTS, increments, _KEY_COLUMNS)
    stored = stored.selectExpr(
        *_KEY_COLUMNS, "last_bucket AS bucket_path", "click_count AS n"
    )
    return {
        ARCHIVE_COUNTS: _aggregate_totals(stored.union(increments)),
        BUCKET_COUNTS: increments,
    }


def _retract_bucket_counts(batch: Batch) -> dict[Table, DataFrame]:
    """Recompute affected totals from the remaining buckets, which also updates ``last_bucket``."""
    bucket_counts = batch.store.read(BUCKET_COUNTS).join(
        batch.rows, "bucket_path", "left_semi"
    )
    retractions = batch.keep(
        bucket_counts.groupBy(*_KEY_COLUMNS, "bucket_path").agg(F.expr("-sum(n) AS n"))
    )
    net_counts = batch.store.read_matching(
        BUCKET_COUNTS, retractions, _KEY_COLUMNS
    ).unionByName(retractions)
    net_counts = net_counts.groupBy(*_KEY_COLUMNS, "bucket_path").agg(
        F.expr("sum(n) AS n")
    )
    return {ARCHIVE_COUNTS: _aggregate_totals(net_counts), BUCKET_COUNTS: retractions}


def _aggregate_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY_COLUMNS).agg(
        F.expr("sum(n) AS click_count"),
        F.expr("max(bucket_path) FILTER (WHERE n > 0) AS last_bucket"),
    )


def archive_follow_job(
    spark: SparkSession,
    data_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    n_chunks: int = 2,
) -> DataFrame:
    """Write the stored archive in chunks, rerun the follower after each, and return the counts."""
    temp_dir = new_temp_path(spark, "follower")
    lines = read_archived_lines(spark, data_dir)
    settings = JobSettings(
        None, f"{temp_dir}/store", f"{temp_dir}/checkpoint", drain=True
    )
    archive = ArchiveSource(f"{temp_dir}/archive", bytes_per_batch)
    for chunk_index in range(n_chunks):
        write_buckets(
            lines.filter(f"pmod(hash(line), {n_chunks:d}) = {chunk_index}"),
            archive.root,
        )
        start_archive_follower(spark, settings, archive).awaitTermination()
    return Store(spark, settings.store).read(ARCHIVE_COUNTS)
