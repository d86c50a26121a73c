"""Compact the archive's many per-minute files into a few compressed files per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.functions.buckets import LINE_END
from apptrail.operators.joins import broadcast_if_small
from apptrail.sources.archive import read_archived_lines
from apptrail.sources.tables import create_empty_df
from apptrail.workspace import checkpointed, new_temp_path

# Hour yyyyMM/dd/HH maps to partition hour=yyyyMMddHH. Parquet preserves embedded line breaks.
_FILE_SCHEMA = "bucket_path string, line string, hour string"
_HOUR_PATH_LENGTH = len("yyyyMM/dd/HH")
_VERIFICATION_COLUMNS = ("hour_path", "n_buckets", "n_lines", "n_bytes", "checksum")


class CompactionError(RuntimeError):
    """Raised when the compacted files do not exactly match the input lines."""


def compact_archive(lines: DataFrame, root: str) -> DataFrame:
    """Compact the hours missing from ``root`` and return a manifest of all hours in ``lines``.

    New partitions are staged, read back and validated against the input before each is published
    with a single rename, so reruns and interrupted runs create no duplicates. Only compact
    complete hours: late-arriving lines for a published hour raise :class:`CompactionError`.
    """
    spark = lines.sparkSession
    target = Folder(spark, root)
    lines = lines.selectExpr("bucket_path", "line", _hour_sql("bucket_path"))
    expected = checkpointed(_manifest(lines.withColumn("file", F.lit(""))))
    hours = expected.selectExpr(_hour_sql("hour_path"))
    min_hour, max_hour = hours.agg(F.min("hour"), F.max("hour")).first()
    published = read_compacted(spark, root).filter(
        F.col("hour").between(F.lit(min_hour), F.lit(max_hour))
    )
    published_hours = broadcast_if_small(published.select("hour").distinct())
    with target.drafting() as staging:
        pending = lines.join(published_hours, "hour", "left_anti").hint(
            "rebalance", "hour"
        )
        pending.write.parquet(
            staging.path, mode="append", partitionBy="hour", compression="zstd"
        )
        written = published.unionByName(read_compacted(spark, staging.path))
        manifest = checkpointed(
            _manifest(written).join(expected, "hour_path", "left_semi")
        )
        if mismatch := expected.join(
            manifest, list(_VERIFICATION_COLUMNS), "left_anti"
        ).first():
            raise CompactionError(
                f"the files of hour {mismatch.hour_path} differ from its lines"
            )
        staging.merge_into(target)
    return manifest.drop("checksum")


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """Read a compacted archive's lines with their ``bucket_path``, ``hour`` and ``file``."""
    if not Folder(spark, root).names():
        return create_empty_df(spark, f"{_FILE_SCHEMA}, file string")
    lines = spark.read.schema(_FILE_SCHEMA).parquet(root)
    return lines.selectExpr("*", "_metadata.file_name AS file")


def _hour_sql(path_column: str) -> str:
    return f"replace(left({path_column}, {_HOUR_PATH_LENGTH}), '/', '') AS hour"


def _manifest(lines: DataFrame) -> DataFrame:
    partial_stats = lines.groupBy("bucket_path", "file").agg(
        F.expr("count(*) AS n_lines"),
        F.expr(f"sum(octet_length(line) + {len(LINE_END)}) AS n_bytes"),
        F.expr("sum(CAST(hash(bucket_path, line) AS decimal(28, 0))) AS checksum"),
    )
    return partial_stats.groupBy(
        F.expr(f"left(bucket_path, {_HOUR_PATH_LENGTH}) AS hour_path")
    ).agg(
        F.expr("count(DISTINCT bucket_path) AS n_buckets"),
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("count(DISTINCT file) AS n_files"),
        F.expr("sum(checksum) AS checksum"),
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored archive and count the output buckets, lines, bytes and files per hour."""
    return compact_archive(
        read_archived_lines(spark, data_dir), new_temp_path(spark, "compacted")
    )
