"""User data erasure for the typed tables and the raw archive.

Only files that contain a listed user are rewritten. The originals are moved to a journal, so an
interrupted run cannot lose other rows. Delete the journal to complete the erasure.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.functions.times import to_epoch_day, format_epoch_day
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.records import with_fields
from apptrail.schemas import STARTUP, TABLE_SCHEMAS
from apptrail.sinks.archive import stage_buckets, write_buckets
from apptrail.sinks.replacement import Journal
from apptrail.sources.archive import read_archive_with_file_paths, read_archived_lines
from apptrail.sources.tables import create_empty_df, read_table
from apptrail.workspace import checkpointed, new_temp_path

TYPED_TABLES = ("startup_logs", "page_visit_logs", "error_logs")
ABUSIVE_VERDICTS = ("scripted", "shared")


def write_by_day(df: DataFrame, path: str) -> None:
    """Write typed rows as Parquet, partitioned by UTC arrival date (``received=yyyy-MM-dd``)."""
    dated_df = df.withColumn("received", to_epoch_day("unix_millis(received_at)"))
    dated_df = dated_df.withColumn("received", format_epoch_day("received")).hint(
        "rebalance", "received"
    )
    dated_df.write.partitionBy("received").parquet(path)


def erase_from_table(
    users: DataFrame, table: str, root: str, journal_path: str
) -> DataFrame:
    """Erase rows matching ``users`` on ``user_id`` from a table written by :func:`write_by_day`."""
    spark = users.sparkSession
    schema = f"{TABLE_SCHEMAS[table]}, received string"

    def read() -> DataFrame:
        if not Folder(spark, root).names():
            return create_empty_df(spark, f"{schema}, file string, received_day string")
        return (
            spark.read.schema(schema)
            .parquet(root)
            .withColumns(
                {
                    "file": F.substring_index("_metadata.file_path", "/", -2),
                    "received_day": F.regexp_replace(
                        "received", "(.+)-(..)-(..)", "$1$2/$3"
                    ),
                }
            )
        )

    def write(df: DataFrame, staging: Folder) -> None:
        write_by_day(df.drop("file", "received_day"), staging.path)

    return _erase(users, Journal(spark, root, journal_path), read, lambda df: df, write)


def erase_from_archive(users: DataFrame, root: str, journal_path: str) -> DataFrame:
    """Erase well-formed lines matching ``users`` on ``user_id`` from either archive layout."""
    spark = users.sparkSession

    def read() -> DataFrame:
        lines = read_archive_with_file_paths(spark, root)
        return lines.withColumn("received_day", F.left("bucket_path", F.lit(9)))

    def with_user_id(lines: DataFrame) -> DataFrame:
        return with_fields(lines, [STARTUP]).select(*lines.columns, "user_id")

    return _erase(
        users, Journal(spark, root, journal_path), read, with_user_id, stage_buckets
    )


def _erase(
    users: DataFrame,
    journal: Journal,
    read: Callable[[], DataFrame],
    with_user_id: Callable[[DataFrame], DataFrame],
    write: Callable[[DataFrame, Folder], None],
) -> DataFrame:
    """Erase the users' rows and return ``n_erased``, ``n_users`` and ``n_kept`` per received day.

    ``n_kept`` is counted by reading the data back after the rewrite.
    """
    users = broadcast_if_small(users.select("user_id").distinct())
    df = read()
    match_counts = (
        with_user_id(df)
        .join(users, "user_id")
        .groupBy("received_day", "file", "user_id")
        .count()
    )
    match_counts = checkpointed(match_counts)
    if not match_counts.isEmpty():
        affected_files = broadcast_if_small(match_counts.select("file").distinct())
        with journal.replacing(affected_files) as entry:
            retained_df = with_user_id(df.join(affected_files, "file")).join(
                users, "user_id", "left_anti"
            )
            write(retained_df.select(df.columns), entry / "new")
    erased_counts = match_counts.groupBy("received_day").agg(
        F.expr("sum(count) AS n_erased"), F.expr("count(DISTINCT user_id) AS n_users")
    )
    retained_counts = read().groupBy("received_day").agg(F.expr("count(*) AS n_kept"))
    return erased_counts.join(retained_counts, "received_day", "full").fillna(0)


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users reviewed as scripted or shared from copies of the tables and the archive."""
    reviews = read_table(spark, data_dir, "user_reviews")
    users = reviews.filter(_is_abusive())
    temp_dir = new_temp_path(spark, "erasure")
    reports = {}
    for table in TYPED_TABLES:
        write_by_day(read_table(spark, data_dir, table), f"{temp_dir}/{table}")
        reports[table] = erase_from_table(
            users, table, f"{temp_dir}/{table}", f"{temp_dir}/journal/{table}"
        )
    write_buckets(read_archived_lines(spark, data_dir), f"{temp_dir}/archive")
    reports["archive_lines"] = erase_from_archive(
        users, f"{temp_dir}/archive", f"{temp_dir}/journal/archive"
    )
    columns = "received_day", "n_erased", "n_kept", "n_users"
    labeled_reports = (
        report.select(F.lit(store).alias("store"), *columns)
        for store, report in reports.items()
    )
    return reduce(DataFrame.union, labeled_reports)


def _is_abusive() -> Column:
    return F.col("verdict").isin(*ABUSIVE_VERDICTS) & F.isnotnull("user_id")
