"""Two-phase file writes to a directory tree, with both phases running on executors.

Files are first *staged* in a separate directory, along with a manifest of their target paths.
Once that directory is committed, they are *published*. Publishing is safe to retry after any
failure, and the driver makes a constant number of file system calls regardless of the file count.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from apptrail.folders import Folder
from apptrail.task_files import get_subtree_filesystem, list_files

_NAMES = "names"
_MOVES_SCHEMA = "source string, target string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stage_files(
    records: DataFrame,
    staging: Folder,
    max_file_bytes: int | None = None,
    build_path: Callable[[str | None], str] | None = None,
) -> None:
    """Write the binary ``content`` of a task's consecutive same-``name`` records to one file.

    Without ``max_file_bytes``, all records with the same name must be in one partition. With it,
    files roll over before the record that would exceed the limit, and are named
    ``<name>-<partition>-<index>.txt``. The manifest lists only the output of successful task
    attempts, so retries create no duplicates.

    Records may carry a short name, which ``build_path`` expands once per run of equal names.
    """
    staging.create()
    uri = staging.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = get_subtree_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        moves = []
        chunks_by_file = groupby(
            _iter_file_chunks(batches, max_file_bytes, build_path), itemgetter(0, 1)
        )
        for (name, file_index), chunks in chunks_by_file:
            source = uuid.uuid4().hex
            with filesystem.open_output_stream(source) as out:
                for _, _, content in chunks:
                    out.write(content)
            target = (
                f"{name}-{partition_id:05d}-{file_index:04d}.txt"
                if max_file_bytes
                else name
            )
            moves.append({"source": source, "target": target})
        if moves:
            yield pa.RecordBatch.from_pylist(moves)

    manifest = records.select("name", "content").mapInArrow(
        write_partition, _MOVES_SCHEMA
    )
    manifest.write.parquet(f"{staging.path}/{_NAMES}")


def publish_staged_files(staging: Folder, root: Folder) -> None:
    """Move the remaining staged files to their target paths under ``root``, without overwriting.

    Output from Spark's built-in writers has no manifest and keeps its relative paths.
    """
    subdirs = staging.names() if not (staging / _NAMES).exists() else None
    if subdirs is None:
        moves = root.spark.read.schema(_MOVES_SCHEMA).parquet(
            f"{staging.path}/{_NAMES}"
        )
    elif subdirs:
        moves = list_files(staging, subdirs).selectExpr(
            "file AS source", "file AS target"
        )
    else:
        return
    move_files(moves, staging, root)


def move_files(
    moves: DataFrame, source_dir: Folder, target_dir: Folder, reused_names: bool = False
) -> None:
    """Rename each ``source`` in ``source_dir`` to its ``target`` in ``target_dir``, on executors.

    A missing source is treated as moved by an earlier attempt. It is an error for both to exist,
    unless ``reused_names`` indicates that a newer file may now occupy the source path.
    """
    uris = source_dir.uri, target_dir.uri

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, source_root), (_, target_root) = map(fs.FileSystem.from_uri, uris)
        for row in (row for batch in batches for row in batch.to_pylist()):
            source, target = (
                f"{source_root}/{row['source']}",
                f"{target_root}/{row['target']}",
            )
            target_exists, source_exists = (
                info.is_file for info in filesystem.get_file_info([target, source])
            )
            if source_exists and not target_exists:
                filesystem.create_dir(posixpath.dirname(target))
                filesystem.move(source, target)
            elif source_exists and not reused_names:
                raise FileExistsError(target)
        return iter(())

    # Rows are tiny but renames are slow, so size-based partitioning gives too little parallelism.
    repartitioned_df = moves.repartition(
        target_dir.spark.sparkContext.defaultParallelism
    )
    repartitioned_df.mapInArrow(move_partition, _MOVES_SCHEMA).write.format(
        "noop"
    ).mode("append").save()


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
    max_file_bytes: int | None,
    build_path: Callable[[str | None], str] | None = None,
) -> Iterator[tuple]:
    """Yield ``(name, file index, bytes)`` chunks, each a zero-copy slice of whole records."""
    current_name, file_index, file_size = None, 0, 0
    for batch in batches:
        content = batch["content"]
        end_offsets = np.cumsum(pc.binary_length(content).to_numpy(), dtype=np.int64)
        offsets = np.append(0, end_offsets)
        data = content.buffers()[2]
        runs = pc.run_end_encode(batch["name"])
        run_bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, run_end) in zip(runs.values.to_pylist(), run_bounds):
            name = build_path(name) if build_path else name
            if name != current_name:
                current_name, file_index, file_size = name, 0, 0
            while start < run_end:
                end = run_end
                if max_file_bytes:
                    if (
                        file_size
                        and file_size + end_offsets[start] - offsets[start]
                        > max_file_bytes
                    ):
                        file_index, file_size = file_index + 1, 0
                    max_end = end_offsets.searchsorted(
                        offsets[start] + max_file_bytes - file_size, "right"
                    )
                    end = min(run_end, max(start + 1, max_end))
                yield name, file_index, data[offsets[start] : offsets[end]]
                start, file_size = end, file_size + offsets[end] - offsets[start]
