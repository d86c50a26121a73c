"""File system operations that run on executors to avoid a bottleneck on the driver.

Tasks access storage through Arrow, which supports local paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.folders import HIDDEN_PREFIXES, Folder
from apptrail.sources.tables import create_empty_df, create_local_df

LISTING_SCHEMA = "file string, n_bytes bigint, modified_ns bigint"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_subtree_filesystem(uri: str) -> fs.FileSystem:
    """Return a file system rooted at the given ``Folder.uri``."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, filesystem)


def list_files(root: Folder, folders: Sequence[str]) -> DataFrame:
    """Recursively list ``folders`` under ``root`` as ``file``, ``n_bytes`` and ``modified_ns``.

    Paths are relative to ``root``. The listing is distributed across tasks and reruns whenever
    the result is evaluated. Hidden files and folders are skipped, as in Spark's readers.
    """
    if not folders:
        return create_empty_df(root.spark, LISTING_SCHEMA)
    uri = root.uri

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem = get_subtree_filesystem(uri)
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            file_records = [
                {
                    "file": entry.path,
                    "n_bytes": entry.size,
                    "modified_ns": entry.mtime_ns,
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(folder, True, recursive=True)
                )
                if entry.is_file
                and not any(
                    part.startswith(HIDDEN_PREFIXES) for part in entry.path.split("/")
                )
            ]
            if file_records:
                yield pa.RecordBatch.from_pylist(file_records)

    folders_df = create_local_df(
        root.spark, [{"folder": folder} for folder in folders], "folder string"
    )
    return folders_df.mapInArrow(list_partition_files, LISTING_SCHEMA)


def read_bytes_before(
    root: Folder, path_col: Column, offset_col: Column, max_bytes: int
) -> Column:
    """Read up to ``max_bytes`` bytes immediately before an offset in a file under ``root``.

    A null offset returns null without opening the file. A missing file also returns null.
    """
    uri = root.uri

    def read_range(
        filesystem: fs.FileSystem, path: str, end: int | None
    ) -> bytes | None:
        if end is None:
            return None
        try:
            with filesystem.open_input_file(path) as input_file:
                return input_file.read_at(min(max_bytes, end), max(end - max_bytes, 0))
        except FileNotFoundError:
            return None

    def read_ranges(paths: pa.Array, end_offsets: pa.Array) -> pa.Array:
        filesystem = get_subtree_filesystem(uri)
        locations = zip(paths.to_pylist(), end_offsets.to_pylist())
        return pa.array(
            [read_range(filesystem, path, end) for path, end in locations], pa.binary()
        )

    return F.arrow_udf(read_ranges, "binary").asNondeterministic()(path_col, offset_col)
