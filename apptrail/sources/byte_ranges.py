"""Read CRLF-terminated lines from file byte ranges, which Spark's text reader does not support.

A line belongs to the range in which its terminator ends, so ranges can be split at any offset.
Reads never go past the end of a range: a partially written line is deferred to the next range.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.functions.buckets import LINE_END
from apptrail.functions.lines import decode_payload
from apptrail.sources.tables import create_empty_df
from apptrail.task_files import get_subtree_filesystem

LINES_SCHEMA = "bucket_path string, file string, line string"
# Each task holds one split in memory at a time and processes about BYTES_PER_TASK in total.
SPLIT_BYTES = 8 << 20
BYTES_PER_TASK = 128 << 20

_TERMINATOR = LINE_END.encode()

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_lines_in_ranges(
    root: Folder, ranges: DataFrame, with_open_line: bool = False
) -> DataFrame:
    """Read each file's ``[from_byte, until_byte)`` range as ``bucket_path``, ``file`` and ``line``.

    ``with_open_line`` includes any unterminated line at the end of a range. ``ranges`` is
    evaluated twice, the first time to compute the total size.
    """
    ranges = ranges.filter("from_byte < until_byte")
    n_ranges, n_bytes = ranges.selectExpr(
        "count(*)", "sum(until_byte - from_byte)"
    ).first()
    if not n_ranges:
        return create_empty_df(root.spark, LINES_SCHEMA)
    starts = F.expr(f"explode(sequence(from_byte, until_byte - 1, {SPLIT_BYTES}L))")
    end = F.least(F.col("start") + SPLIT_BYTES, "until_byte")
    include_partial = F.lit(with_open_line) & (end == F.col("until_byte"))
    splits = ranges.withColumn("start", starts).select(
        "bucket_path",
        "file",
        "start",
        end.alias("end"),
        include_partial.alias("ends_line"),
    )
    n_cores = root.spark.sparkContext.defaultParallelism
    uri = root.uri
    n_tasks = max(
        n_bytes // BYTES_PER_TASK, min(n_cores, n_ranges + n_bytes // SPLIT_BYTES)
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = get_subtree_filesystem(uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(split["file"]) as file:
                lines = split_lines(
                    file, split["start"], split["end"], split["ends_line"]
                )
            source_cols = {
                name: pa.repeat(split[name], len(lines))
                for name in ("bucket_path", "file")
            }
            yield pa.record_batch(source_cols | {"line": pa.array(lines, pa.binary())})

    splits = splits.repartition(n_tasks)
    raw_lines = splits.mapInArrow(
        read_splits, "bucket_path string, file string, line binary"
    )
    return raw_lines.withColumn("line", decode_payload("line"))


def split_lines(
    file: pa.NativeFile, start: int, end: int, include_partial: bool
) -> list[bytes]:
    """Return the lines whose terminator ends after byte ``start`` and no later than ``end``."""
    data = file.read_at(end - start, start)
    if len(data) < end - start:
        raise OSError("a file has become shorter since it was listed")
    if not (include_partial or data.startswith(_TERMINATOR[1:]) or _TERMINATOR in data):
        return []
    *lines, remainder = (_read_partial_line(file, start) + data).split(_TERMINATOR)
    return [*lines, remainder] if include_partial and remainder else lines


def _read_partial_line(file: pa.NativeFile, offset: int) -> bytes:
    """Return the bytes between the preceding line terminator and ``offset``."""
    lookback_bytes = 1024
    while True:
        chunk = file.read_at(
            min(lookback_bytes, offset), max(offset - lookback_bytes, 0)
        )
        if _TERMINATOR in chunk or lookback_bytes >= offset:
            return chunk.rpartition(_TERMINATOR)[2]
        lookback_bytes *= 8
