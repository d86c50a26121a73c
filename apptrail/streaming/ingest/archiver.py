"""Archive raw messages to text files bucketed by arrival minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.folders import Folder
from apptrail.functions.buckets import is_bucket
from apptrail.operators.offsets import DEFAULT_GROUP, get_group_positions
from apptrail.schemas import PARTITION
from apptrail.sinks.archive import to_bucketed_lines, stage_buckets
from apptrail.sinks.replacement import finish_replacement
from apptrail.sinks.store import Store
from apptrail.sources.archive import read_archive
from apptrail.sources.tables import read_table
from apptrail.streaming.consumer import ConsumerBatch, start_consumer
from apptrail.streaming.job import JobSettings, get_query_id
from apptrail.workspace import new_temp_path

ROLL_SECONDS = 6

_IMPORT_TOKEN = "stored-lines"


def start_archiver(
    spark: SparkSession,
    settings: JobSettings,
    archive_root: str,
    positions: DataFrame | None = None,
    stored_lines: DataFrame | None = None,
    zone: str = "UTC",
) -> StreamingQuery:
    """Archive the topic under ``archive_root``, rolling to new files by trigger and by size.

    ``positions`` holds the consumer group's starting offsets. ``stored_lines`` holds the buckets
    of an existing archive, which are imported only once.

    Tasks stage each batch's files, which are committed to the job's store along with the offsets.
    Tasks then move the files into their buckets, named by the query, batch and task that wrote
    them. A restart completes any interrupted move, so no lines are lost or duplicated, and the
    archive remains a plain directory tree that other writers can append to. The store must be on
    the same file system as the archive.
    """
    store = Store(spark, settings.store)
    archive = Folder(spark, archive_root)

    def publish_committed_files() -> None:
        if (commit_dir := store.latest_commit()) and (commit_dir / "new").exists():
            finish_replacement(commit_dir, archive)

    publish_committed_files()
    if stored_lines is not None and not store.has(_IMPORT_TOKEN):
        with store.committing(_IMPORT_TOKEN) as staging_dir:
            stage_buckets(
                stored_lines.filter(is_bucket("bucket_path")), staging_dir / "new"
            )
        publish_committed_files()

    def process_batch(batch: ConsumerBatch) -> None:
        file_label = f"{get_query_id(spark)}-{batch.number:09d}"
        metrics = batch.rows.groupBy(*PARTITION).agg(
            F.expr("count(msg_value) AS n_used")
        )
        with store.committing(batch.token, batch.series) as staging_dir:
            stage_buckets(
                to_bucketed_lines(batch.rows, zone), staging_dir / "new", file_label
            )
            store.write_all(staging_dir, batch.progress(metrics))
        publish_committed_files()

    return start_consumer(
        spark, settings, store, process_batch, ROLL_SECONDS, positions
    )


def raw_archive_job(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP, zone: str = "UTC"
) -> DataFrame:
    """Extend the stored archive from the group's offsets and return all archived lines."""
    settings = JobSettings.one_off(spark, data_dir, "archiver")
    archive_root = new_temp_path(spark, "archive")
    positions = get_group_positions(
        read_table(spark, data_dir, "offset_commits"), group
    )
    stored_lines = read_table(spark, data_dir, "archive_lines")
    start_archiver(
        spark, settings, archive_root, positions, stored_lines, zone
    ).awaitTermination()
    return read_archive(spark, archive_root)
