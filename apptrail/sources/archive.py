"""Readers for the raw text archive, supporting both directory layouts.

The archiver stores bucket ``yyyyMM/dd/HHmm`` in the directory ``month=yyyyMM/day=dd/minute=HHmm``.
The legacy layout has a single file at the bucket path itself. Files may be of any size.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.functions.buckets import LINE_END, is_bucket
from apptrail.functions.lines import decode_payload
from apptrail.operators.joins import broadcast_if_small
from apptrail.session import defaulting
from apptrail.sources.byte_ranges import LINES_SCHEMA, read_lines_in_ranges
from apptrail.sources.tables import create_empty_df, read_table
from apptrail.task_files import read_bytes_before, list_files
from apptrail.workspace import checkpointed, staged

BUCKET_PARTITION_COLUMNS = ("month", "day", "minute")

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DAY_DIR_PATTERN = re.compile(r"month=[0-9]{6}/day=[0-9]{2}|[0-9]{6}/[0-9]{2}")
_BUCKET_FILE_PATTERN = (
    r"\A(?:month=)?\d{6}/(?:day=)?\d\d/(?:minute=\d{4}/[^/]+|\d{4})\z"
)
# Equivalent pattern for the last four path segments. It runs per line, so it avoids scanning
# long file names.
_BUCKET_FILE_SUFFIX_PATTERN = (
    r"\A(?:(?:month=)?\d{6}/(?:day=)?\d\d/minute=\d{4}/"
    r"|[^/]*/(?:month=)?\d{6}/(?:day=)?\d\d/\d{4}\z)"
)


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the ``archive_lines`` table that have a valid bucket path."""
    return read_table(spark, data_dir, "archive_lines").filter(is_bucket("bucket_path"))


def read_archive(
    spark: SparkSession,
    root: str,
    first_bucket: str | None = None,
    last_bucket: str | None = None,
) -> DataFrame:
    """Return one row per line, with its ``bucket_path``. Lines end only at CRLF or EOF.

    Directory listing is limited to the days from ``first_bucket`` through ``last_bucket``, and
    only files in that bucket range are opened.
    """
    return read_archive_with_file_paths(spark, root, first_bucket, last_bucket).drop(
        "file"
    )


def read_archive_with_file_paths(
    spark: SparkSession,
    root: str,
    first_bucket: str | None = None,
    last_bucket: str | None = None,
) -> DataFrame:
    """Like :func:`read_archive`, but include each line's ``file`` path relative to the root.

    Spark's text reader scans files in splits, but strips a leading byte-order mark (BOM), which
    must be preserved as part of the first line. Tasks therefore check the first three bytes of
    every file, and the rare files with a BOM are read by byte range instead.
    """
    archive = Folder(spark, root)
    day_paths = [
        f"{root}/{day}" for day in _list_day_dirs(archive, first_bucket, last_bucket)
    ]
    if not day_paths:
        return create_empty_df(spark, LINES_SCHEMA)
    # By default Spark would start one listing task per minute directory.
    n_tasks = spark.sparkContext.defaultParallelism
    with defaulting(spark, {_LISTING_PARALLELISM_KEY: str(n_tasks)}):
        raw_lines = spark.read.text(
            day_paths, lineSep=LINE_END, recursiveFileLookup=True
        )
    suffix = F.substring_index("_metadata.file_path", "/", -4)
    file = F.when(suffix.contains("/minute="), suffix).otherwise(
        F.substring_index(suffix, "/", -3)
    )
    file_filter = suffix.rlike(_BUCKET_FILE_SUFFIX_PATTERN)
    if first_bucket or last_bucket:
        file_filter &= in_bucket_range(
            first_bucket, last_bucket, _extract_bucket_path(file)
        )
    lines = raw_lines.filter(file_filter).select(
        _extract_bucket_path(file).alias("bucket_path"),
        decode_uri_path(file).alias("file"),
        decode_payload("value").alias("line"),
    )
    files = list_archive_files(spark, root, first_bucket, last_bucket).repartition(
        n_tasks
    )
    leading_bytes = read_bytes_before(
        archive, F.col("file"), F.lit(len(BOM_UTF8)), len(BOM_UTF8)
    )
    bom_files = staged(files.filter(leading_bytes == BOM_UTF8), "marked-files")
    if bom_files.isEmpty():
        return lines
    bom_ranges = bom_files.selectExpr(
        "bucket_path", "file", "0L AS from_byte", "n_bytes AS until_byte"
    )
    non_bom_lines = lines.join(
        broadcast_if_small(bom_files, is_stored=True), "file", "left_anti"
    )
    return read_lines_in_ranges(archive, bom_ranges, with_open_line=True).unionByName(
        non_bom_lines
    )


def list_archive_files(
    spark: SparkSession,
    root: str,
    first_bucket: str | None = None,
    last_bucket: str | None = None,
) -> DataFrame:
    """List ``bucket_path``, ``file``, ``n_bytes`` and ``modified_ns``, in parallel by day."""
    archive = Folder(spark, root)
    files = list_files(archive, _list_day_dirs(archive, first_bucket, last_bucket))
    files = files.filter(_is_bucket_file(F.col("file"), first_bucket, last_bucket))
    return files.select(_extract_bucket_path(F.col("file")).alias("bucket_path"), "*")


def detect_file_changes(listing: DataFrame, known_files: DataFrame) -> DataFrame:
    """Compare a :func:`list_archive_files` listing with the earlier metadata in ``known_files``.

    ``change`` is ``new``, ``gone``, ``grown``, ``rewritten`` or ``none``. Extra columns in
    ``known_files`` are preserved. The result is checkpointed to stay stable as the archive grows.
    """
    previous = known_files.withColumnsRenamed(
        {"n_bytes": "earlier_bytes", "modified_ns": "earlier_ns"}
    )
    return checkpointed(
        listing.join(previous, ["bucket_path", "file"], "full").selectExpr(
            "* EXCEPT (earlier_bytes, earlier_ns)",
            """CASE WHEN earlier_bytes IS NULL THEN 'new'
                    WHEN n_bytes IS NULL THEN 'gone'
                    WHEN n_bytes > earlier_bytes THEN 'grown'
                    WHEN n_bytes < earlier_bytes OR modified_ns != earlier_ns THEN 'rewritten'
                    ELSE 'none' END AS change""",
        )
    )


def in_bucket_range(
    first: str | None, last: str | None, bucket: Column | None = None
) -> Column:
    """Check if a bucket (default ``bucket_path``) is within the optional, inclusive bounds."""
    return (F.col("bucket_path") if bucket is None else bucket).between(
        first or "0", last or "~"
    )


def decode_uri_path(uri: Column) -> Column:
    """Decode a percent-encoded path returned by Spark's readers."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def list_archive_days(spark: SparkSession, root: str) -> list[str]:
    """Return the sorted days (``yyyyMM/dd``) that have a directory in the archive."""
    return sorted(
        {
            _strip_partition_names(day)
            for day in _list_day_dirs(Folder(spark, root), None, None)
        }
    )


def _is_bucket_file(file: Column, first: str | None, last: str | None) -> Column:
    """Check if a root-relative file path belongs to a bucket within the optional bounds."""
    has_bucket = file.rlike(_BUCKET_FILE_PATTERN)
    return (
        has_bucket & in_bucket_range(first, last, _extract_bucket_path(file))
        if first or last
        else has_bucket
    )


def _extract_bucket_path(file: Column) -> Column:
    """Extract the bucket path from a file path, avoiding regex because this runs for every line."""
    bucket = F.substring_index(file, "/", len(BUCKET_PARTITION_COLUMNS))
    for name in BUCKET_PARTITION_COLUMNS:
        bucket = F.replace(bucket, F.lit(f"{name}="))
    return bucket


def _list_day_dirs(
    archive: Folder, first_bucket: str | None, last_bucket: str | None
) -> list[str]:
    first = (first_bucket or "0")[: len("yyyyMM/dd")]
    last = last_bucket or "~"
    day_dirs = filter(_DAY_DIR_PATTERN.fullmatch, archive.names(depth=2))
    return [
        day_dir
        for day_dir in day_dirs
        if first <= _strip_partition_names(day_dir) <= last
    ]


def _strip_partition_names(path: str) -> str:
    return re.sub(r"\w+=", "", path)
