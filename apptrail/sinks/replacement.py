"""Journaled file replacement that can be interrupted without losing or duplicating data.

A replacement is first written in full to a journal entry: the new files and a list of the old ones.
Only then do tasks move the old files into the entry and the new ones into place. Both moves are
idempotent, so the next run can complete them. Nothing is deleted: the old files stay under ``old``
in their entry until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from apptrail.folders import Folder
from apptrail.sinks.staging import move_files, publish_staged_files


class Journal:
    """A write-ahead log of file replacements under ``root``.

    ``path`` must be outside ``root`` and on the same file system.
    """

    def __init__(self, spark: SparkSession, root: str, path: str) -> None:
        self._root = Folder(spark, root)
        self._entries = Folder(spark, path)
        self._finish()

    @contextmanager
    def replacing(self, files: DataFrame) -> Iterator[Folder]:
        """Yield a journal entry. On exit, the files staged in its ``new`` replace ``files``."""
        entry_id = int(max(self._entries.names(), default=0)) + 1
        with (self._entries / f"{entry_id:09d}").publishing() as entry:
            record_replaced_files(entry, files)
            yield entry
        self._finish()

    def _finish(self) -> None:
        if entry_names := self._entries.names():
            finish_replacement(self._entries / entry_names[-1], self._root)


def record_replaced_files(entry: Folder, files: DataFrame) -> None:
    """Write the list of files to replace to an unpublished journal entry."""
    files.select("file").write.parquet(f"{entry.path}/replaced")


def finish_replacement(entry: Folder, root: Folder) -> None:
    """Apply a published journal entry, unless it has already been applied."""
    if (entry / "done").exists():
        return
    if (entry / "replaced").exists():
        files = root.spark.read.schema("file string").parquet(f"{entry.path}/replaced")
        moves = files.selectExpr("file AS source", "file AS target")
        move_files(moves, root, entry / "old", reused_names=True)
    publish_staged_files(entry / "new", root)
    (entry / "done").write_text("")
