"""Staging and checkpoint folders on storage shared by all executors.

Intermediate results are written under ``spark.checkpoint.dir`` so that they survive executor
loss. A temporary folder is used as a fallback only in local mode.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from apptrail.folders import Folder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
# Folders created in each of this thread's active ``temporary_staging`` scopes, innermost first.
_ACTIVE_SCOPES: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_blocks", default=()
)


def prepare_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, setting the checkpoint directory if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="apptrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{prepare_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    prepare_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, prefix: str, is_outcome: bool = False) -> DataFrame:
    """Materialize ``rows`` to Parquet. Intended for large results that are read several times.

    The files are deleted when the enclosing ``temporary_staging`` scope, if any, exits. With
    ``is_outcome``, they are that scope's output and belong to its parent scope instead.
    """
    folder = new_temp_path(rows.sparkSession, prefix)
    if scopes := _ACTIVE_SCOPES.get()[int(is_outcome) :]:
        scopes[0].append(folder)
    return _materialize_to_parquet(rows, folder)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread ``staged`` in the scope, including in nested calls."""
    folders: list[str] = []
    token = _ACTIVE_SCOPES.set((folders, *_ACTIVE_SCOPES.get()))
    try:
        yield
    finally:
        _ACTIVE_SCOPES.reset(token)
        for folder in folders:
            Folder(spark, folder).remove()


class ScratchSpace:
    """Context manager that stages temporary results and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, new_temp_path(spark, "scratch"))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def staged(self, rows: DataFrame) -> DataFrame:
        return _materialize_to_parquet(rows, f"{self._folder.path}/{uuid.uuid4().hex}")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
