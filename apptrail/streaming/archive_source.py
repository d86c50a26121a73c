"""Streaming source that incrementally reads a growing text archive.

Spark's file source reads each file once, in full, but the older layout appends to existing files.
The job's store therefore tracks a byte offset per file. On each trigger, Spark tasks list the
archive and unread byte ranges are ingested in bucket order, up to a batch size limit that may split
a file at any byte. Unchanged files are never opened.

If a file is deleted or rewritten, for example by a repair or an erasure, its bucket is *retracted*:
the job reverses the bucket's contribution and then reprocesses it from scratch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.folders import Folder
from apptrail.operators.timeline import Timeline
from apptrail.sinks.job_tables import PARTITION_BY_BUCKET_DAY
from apptrail.sinks.store import Store, Table
from apptrail.sources.archive import (
    list_archive_days,
    list_archive_files,
    detect_file_changes,
    in_bucket_range,
)
from apptrail.sources.byte_ranges import read_lines_in_ranges
from apptrail.streaming.job import Batch, JobSettings, start_job, create_tick_stream
from apptrail.task_files import LISTING_SCHEMA, read_bytes_before

BYTES_PER_BATCH = 1 << 30

FILE_OFFSETS = Table(
    "read_files",
    f"bucket_path string, {LISTING_SCHEMA}, read_bytes bigint, tail_crc bigint",
    key=("bucket_path", "file"),
    deleted_if="read_bytes IS NULL",
    partition=PARTITION_BY_BUCKET_DAY,
)

# A change counts as append-only if this many bytes before the file's read offset are unchanged.
_TAIL_BYTES = 4096

ChangeBuilder = Callable[[Batch], Mapping[Table, DataFrame]]


@dataclass(frozen=True)
class ArchiveSource:
    """Location and polling settings for an archive in either layout.

    Most triggers list only the latest ``recent_days`` day folders. A full listing runs at startup,
    while there is a backlog, and every ``sweep_every`` triggers. Buckets before ``first_bucket``
    are neither read nor retracted, so they can safely expire from the archive.
    """

    root: str
    bytes_per_batch: int = BYTES_PER_BATCH
    first_bucket: str | None = None
    recent_days: int = 2
    sweep_every: int = 60


def follow_archive(
    spark: SparkSession,
    settings: JobSettings,
    store: Store,
    archive: ArchiveSource,
    on_add: ChangeBuilder,
    on_retract: ChangeBuilder,
) -> StreamingQuery:
    """Pass each batch of new lines to ``on_add`` and commit its changes with the file offsets.

    ``on_retract`` receives a batch containing the ``bucket_path`` of each retracted bucket. Read
    progress is tracked entirely in the store, so the job tolerates losing its checkpoint.
    """
    root, trigger_counter, has_backlog = Folder(spark, archive.root), count(), False

    def on_trigger(trigger: Batch) -> None:
        nonlocal has_backlog
        if not store.has_series(trigger.series):
            trigger.commit({})
        is_full_listing = (
            next(trigger_counter) % archive.sweep_every == 0 or has_backlog
        )
        recent_days = (
            []
            if is_full_listing
            else list_archive_days(spark, archive.root)[-archive.recent_days :]
        )
        first_bucket = max(min(recent_days, default=""), archive.first_bucket or "")
        stored_offsets = store.read(FILE_OFFSETS).filter(
            in_bucket_range(first_bucket, None)
        )
        files = detect_file_changes(
            list_archive_files(spark, archive.root, first_bucket), stored_offsets
        )
        unread = trigger.keep(
            _with_cumulative_bytes(
                _retract_changed_buckets(trigger, root, files, on_retract)
            )
        )
        n_bytes = unread.agg(F.max("reached")).first()[0] or 0
        batch_starts = range(0, n_bytes, archive.bytes_per_batch)
        for start in batch_starts if settings.drain else batch_starts[:1]:
            with ExitStack() as cleanup:
                batch = replace(
                    trigger, token=f"{trigger.token}-{start}", cleanup=cleanup
                )
                _ingest_ranges(
                    batch,
                    root,
                    _compute_byte_ranges(
                        unread, start, start + archive.bytes_per_batch
                    ),
                    on_add,
                )
        has_backlog = len(batch_starts) > 1

    return start_job(
        create_tick_stream(spark), settings, store, on_trigger, resumes_from_store=True
    )


def _retract_changed_buckets(
    batch: Batch, root: Folder, files: DataFrame, on_retract: ChangeBuilder
) -> DataFrame:
    """Retract buckets with non-append changes and return ``files`` with those offsets reset."""
    current_crc = _tail_crc(
        root, F.when(F.col("change") == "grown", F.col("read_bytes"))
    )
    is_append_only = (F.col("change") == "grown") & current_crc.eqNullSafe(
        F.col("tail_crc")
    )
    changed_files = files.filter("change NOT IN ('new', 'none')")
    if changed_files.isEmpty():
        return files
    stale_buckets = batch.keep(
        changed_files.filter(~is_append_only).select("bucket_path").distinct()
    )
    if not stale_buckets.count():
        return files
    reset_files = files.join(stale_buckets, "bucket_path").withColumn(
        "read_bytes", F.expr("bigint(NULL)")
    )
    _commit(
        batch,
        {**on_retract(replace(batch, rows=stale_buckets)), FILE_OFFSETS: reset_files},
    )
    return files.join(stale_buckets, "bucket_path", "left_anti").unionByName(
        reset_files
    )


def _with_cumulative_bytes(files: DataFrame) -> DataFrame:
    """Return files with unread bytes, adding the running total of those bytes as ``reached``."""
    unread = files.fillna(0, ["read_bytes"]).filter("n_bytes > read_bytes")
    by_day = Timeline.in_blocks(
        unread, [], ["bucket_path", "file"], F.expr("left(bucket_path, 9)")
    )
    return by_day.with_running(reached=("sum", "n_bytes - read_bytes")).rows


def _compute_byte_ranges(unread: DataFrame, start: int, stop: int) -> DataFrame:
    """Map the range ``[start, stop)`` of cumulative unread bytes to per-file byte ranges."""
    return unread.selectExpr(
        "*",
        f"greatest(read_bytes, n_bytes - (reached - {start}L)) AS from_byte",
        f"least(n_bytes, n_bytes - (reached - {stop}L)) AS until_byte",
    ).filter("from_byte < until_byte")


def _ingest_ranges(
    batch: Batch, root: Folder, ranges: DataFrame, on_add: ChangeBuilder
) -> None:
    offset_updates = {
        "read_bytes": F.col("until_byte"),
        "tail_crc": _tail_crc(root, F.col("until_byte")),
    }
    changes = on_add(replace(batch, rows=read_lines_in_ranges(root, ranges)))
    _commit(batch, {**changes, FILE_OFFSETS: ranges.withColumns(offset_updates)})


def _commit(batch: Batch, changes: Mapping[Table, DataFrame]) -> None:
    """Commit without deduplicating by token, since a replayed trigger replans from the store."""
    with batch.store.committing(batch.token, batch.series) as pending_commit:
        batch.store.write_all(pending_commit, changes)


def _tail_crc(root: Folder, byte_offset: Column) -> Column:
    return F.crc32(read_bytes_before(root, F.col("file"), byte_offset, _TAIL_BYTES))
