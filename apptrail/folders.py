"""File system operations for any Hadoop-compatible storage."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

# Spark's readers ignore files and directories with these prefixes.
HIDDEN_PREFIXES = ("_", ".")
_GLOB_METACHARACTERS = re.compile(r"([\\{}\[\]*?])")


class Folder:
    """A path on the cluster's file system. Publishing requires atomic renames."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_list = getattr(
            spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return self._at(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by executor tasks."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def names(self, depth: int = 1) -> list[str]:
        """Return the sorted relative paths ``depth`` levels down, excluding hidden paths.

        The listing is fetched from the JVM as one string; a Py4J call per entry is much slower.
        """
        pattern = _GLOB_METACHARACTERS.sub(r"\\\1", self.path) + "/*" * depth
        matches = self._paths_of(self._files.globStatus(self._hadoop_path(pattern)))
        listing = self._as_list(matches).mkString("\n")
        paths = (path.split("/")[-depth:] for path in listing.splitlines())
        return sorted(
            "/".join(p)
            for p in paths
            if not any(n.startswith(HIDDEN_PREFIXES) for n in p)
        )

    def n_bytes(self) -> int:
        """Return the total size of all files in bytes, including subdirectories."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._hadoop_path(self.path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self.path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename this file or directory without overwriting. The target's parent must exist."""
        destination = self._hadoop_path(target.path)
        if self._files.exists(destination):
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path(self.path), destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def merge_into(self, target: Folder) -> None:
        """Merge the contents into ``target``, moving whole subdirectories if absent there.

        Retrying an interrupted call moves the remaining entries.
        """
        target.create()
        depth = 1
        while names := self.names(depth):
            for name in names:
                with suppress(FileExistsError):
                    (self / name).move_to(target / name)
            depth += 1

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging directory that is renamed to this path on success."""
        parent = (
            self._files.makeQualified(self._hadoop_path(self.path))
            .getParent()
            .toString()
        )
        with self._at(parent).drafting() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self)

    @contextmanager
    def drafting(self) -> Iterator[Folder]:
        """Yield a hidden staging subdirectory, deleting it and any remaining contents on exit."""
        staging_dir = self / f"_drafts/{uuid.uuid4().hex}"
        staging_dir.create()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._files.delete(self._hadoop_path(self.path), True)

    def _at(self, path: str) -> Folder:
        folder = copy.copy(self)
        folder.path = path.rstrip("/")
        return folder
