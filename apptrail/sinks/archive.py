"""Writers for the raw text archive."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.functions.buckets import LINE_END, format_bucket_path
from apptrail.functions.lines import decode_payload
from apptrail.functions.times import to_wall_clock_ms
from apptrail.operators.joins import broadcast_if_small
from apptrail.session import defaulting
from apptrail.sinks.replacement import Journal
from apptrail.sinks.staging import publish_staged_files, stage_files
from apptrail.sources.archive import BUCKET_PARTITION_COLUMNS, list_archive_files

# Maximum file size, unless a single line exceeds it. Larger minute buckets are split across tasks.
FILE_BYTES = 128 << 20


def to_bucketed_lines(
    messages: DataFrame, time_zone: str = "UTC", kept: Sequence[str] = ()
) -> DataFrame:
    """Return ``bucket_path``, the raw ``line`` and ``kept`` columns for messages with a payload."""
    return (
        messages.filter("msg_value IS NOT NULL")
        .withColumn("clock_ms", to_wall_clock_ms("unix_millis(arrived_at)", time_zone))
        .withColumns(
            {
                "bucket_path": format_bucket_path("clock_ms"),
                "line": decode_payload("msg_value"),
            }
        )
        .select("bucket_path", "line", *kept)
    )


def stage_buckets(lines: DataFrame, staging: Folder, label: str | None = None) -> None:
    """Stage CRLF-terminated UTF-8 files ``part-<label>-...`` for the buckets of ``lines``.

    The input is read once. A small minute bucket gets one file, and Spark splits a large one
    across tasks by size. ``label`` must be unique across all writes to the archive.
    """
    partition_columns = BUCKET_PARTITION_COLUMNS
    file_prefix = f"part-{label or uuid.uuid4().hex}"

    def build_path(bucket: str | None) -> str:
        values = [] if bucket is None else f"{bucket}//".split("/")
        return "/".join(
            [
                *(
                    f"{column}={value}"
                    for column, value in zip(partition_columns, values)
                ),
                file_prefix,
            ]
        )

    rebalanced_df = lines.select("bucket_path", "line").hint("rebalance", "bucket_path")
    name_col = F.col("bucket_path").alias("name")
    records = rebalanced_df.sortWithinPartitions("bucket_path").select(
        name_col, _encoded_line()
    )
    aqe_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(FILE_BYTES)}
    with defaulting(lines.sparkSession, aqe_settings):
        stage_files(records, staging, FILE_BYTES, build_path)


def write_buckets(lines: DataFrame, root: str) -> None:
    """Append files to the buckets under ``root``, leaving existing files in place."""
    archive = Folder(lines.sparkSession, root)
    with archive.drafting() as staging:
        stage_buckets(lines, staging)
        publish_staged_files(staging, archive)


def write_flat_buckets(lines: DataFrame, root: str) -> None:
    """Write new buckets in the legacy layout: one file per minute, written by a single task."""
    archive = Folder(lines.sparkSession, root)
    records = lines.select(F.col("bucket_path").alias("name"), _encoded_line())
    with archive.drafting() as staging:
        stage_files(records.repartition("name").sortWithinPartitions("name"), staging)
        publish_staged_files(staging, archive)


def replace_buckets(lines: DataFrame, root: str, journal_path: str) -> None:
    """Overwrite the buckets that appear in ``lines``. The old files are kept in the journal."""
    spark = lines.sparkSession
    journal = Journal(spark, root, journal_path)
    buckets = broadcast_if_small(lines.select("bucket_path").distinct())
    with journal.replacing(
        list_archive_files(spark, root).join(buckets, "bucket_path")
    ) as entry:
        stage_buckets(lines, entry / "new")


def _encoded_line() -> Column:
    return F.concat_ws("", "line", F.lit(LINE_END)).cast("binary").alias("content")
