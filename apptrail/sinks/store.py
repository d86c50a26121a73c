"""Durable Parquet tables with upsert support.

A job's store is a directory tree of numbered commits::

    000/000/000/007/manifest.json                  current data paths for all tables
    000/000/000/007/totals/                        delta: the rows changed by this commit
    000/000/000/017/totals.rolled/partition=19783  a partition rewritten by periodic compaction

Each commit is written to a staging directory and renamed into place, so it is atomic across tables.
An idempotency token identifies the unit of work, such as a micro-batch. Work with an already
committed token is skipped, so replays are safe. Opening a store lists four directories and reads
one manifest, regardless of history length. A store supports one writer and any number of readers.

One job can write several consecutive commits, called steps. They share the directory of the last
step, where the name of a marker file records the last committed step::

    000/000/000/900/totals.steps/                  the rows changed by each step
    000/000/000/900/reached-731                    renamed once per step to commit it

After a failure, steps beyond the marker are aborted: their rows are permanently skipped.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.functions.times import to_epoch_day
from apptrail.operators.joins import broadcast_if_small, build_time_range_filter
from apptrail.sinks.tables import write_local_rows
from apptrail.sources.tables import create_empty_df, create_local_df

# Tables that are only read by full scan are partitioned into ranges of this many commits.
COMMITS_PER_PARTITION = 256
# Up to this size and part count, a full scan is cheaper than preparing a lookup.
SMALL_TABLE_BYTES = 2 << 20
SMALL_TABLE_PARTS = 32

# Column holding a row's zero-based step index within a commit.
STEP = "commit_step"

_MANIFEST = "manifest.json"
_MARKER = "reached-"
_MAX_MARKER_ATTEMPTS = 1000
_IN_STEPS = ".steps"
_FOLDER_LEVELS = 4

# Rows to write in a commit: a DataFrame, or a small list held on the driver.
Rows = DataFrame | list[dict]


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are upserted by ``key``, or appended if there is no key.

    ``deleted_if`` is the SQL predicate that marks a row as a tombstone for its key. Tables used for
    lookups set one of two partitioning options. ``partition`` is an integer SQL expression derived
    from the lookup columns, such as their day. ``period`` names the columns holding a row's first
    and last millisecond, and partitions rows by start day; a key's period may only change by
    extending its end. ``always_whole`` marks a small table that each write overwrites in full.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    deleted_if: str = "false"
    partition: str | None = None
    period: tuple[str, str] | None = None
    always_whole: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def partitions(self, reach_ms: int = 0) -> tuple[Column, Column]:
        """Return a row's storage partition and the last partition whose lookups must find it."""
        if self.period:
            start_col, end_col = self.period
            return to_epoch_day(f"{start_col} - {reach_ms}"), to_epoch_day(
                f"{end_col} + {reach_ms}"
            )
        partition = F.expr(
            f"bigint({self.partition or f'commit_no DIV {COMMITS_PER_PARTITION}'})"
        )
        return partition, partition


class Store:
    """A snapshot of the commits under ``root`` at open time, plus this instance's own commits.

    Each write stores only the changed rows as a delta. After ``max_parts`` deltas, they are
    compacted into the affected partitions, leaving other partitions untouched. Files written by
    this instance are deleted ``retention_secs`` after they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_parts: int = 16,
        retention_secs: float = 3600,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._max_parts = max_parts
        self._retention_secs = retention_secs
        latest = _last_entry(self.root, _FOLDER_LEVELS)
        empty_manifest = {"number": 0, "tokens": {}, "tables": {}}
        self._manifest = (
            json.loads((latest / _MANIFEST).read_text()) if latest else empty_manifest
        )
        if self._manifest.get("steps", 1) > 1:
            self._skip_steps_after(_last_committed_step(latest))
        self._first_own = _commit_path(self._manifest["number"] + 1)
        self._replaced: deque[tuple[float, str]] = deque()
        self._part_bytes = lru_cache(lambda part: (self.root / part).n_bytes())

    def has(self, token: str) -> bool:
        return token in self._manifest["tokens"].values()

    def has_any(self, token_prefix: str) -> bool:
        return any(
            token.startswith(token_prefix)
            for token in self._manifest["tokens"].values()
        )

    def has_series(self, series: str) -> bool:
        return series in self._manifest["tokens"]

    def latest_commit(self) -> Folder | None:
        number = self._manifest["number"]
        return self.root / _commit_path(number) if number else None

    def is_small(self, table: Table) -> bool:
        paths = self._paths(table)
        has_few_parts = len(paths) <= SMALL_TABLE_PARTS
        return has_few_parts and sum(map(self._part_bytes, paths)) <= SMALL_TABLE_BYTES

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows."""
        return self._current(table, self.history(table))

    def read_matching(
        self, table: Table, lookup_df: DataFrame, on: Sequence[str], reach_ms: int = 0
    ) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the join keys ``on``.

        The scan is pruned to the partitions of ``lookup_df``, which are not shuffled for a typical
        batch size. If the table has a period, ``lookup_df`` must have one too, and rows more than
        ``reach_ms`` away from every lookup period may be omitted.
        """
        deltas, compacted = self._parts(table)
        if not deltas and not compacted:
            return self.read(table)
        lookup_df = broadcast_if_small(lookup_df)
        if compacted and (table.partition or table.period):
            ranges = lookup_df.select(*table.partitions(reach_ms)).distinct().collect()
            compacted = {
                partition: (path, upper_bound)
                for partition, (path, upper_bound) in compacted.items()
                if any(
                    first <= upper_bound and int(partition) <= last
                    for first, last in ranges
                )
            }
        rows = self._scan(table, [*deltas, *(path for path, _ in compacted.values())])
        if table.period:
            rows = rows.filter(
                build_time_range_filter(lookup_df, *table.period, reach_ms)
            )
        return self._current(
            table, rows.join(lookup_df.select(*on), list(on), "left_semi")
        )

    def history(self, table: Table) -> DataFrame:
        """Return all stored rows with ``commit_no``, including old versions not yet compacted."""
        return self._scan(table, self._paths(table))

    def commit(
        self,
        token: str,
        changes: Mapping[Table, Rows],
        series: str | None = None,
        steps: int = 1,
    ) -> None:
        """Atomically upsert or append to several tables, unless ``token`` is already committed.

        With multiple ``steps``, each row must have a ``STEP`` column, and the steps are committed
        in order. The token identifies the first step.
        """
        if not self.has(token):
            with self.committing(token, series, steps) as staging_dir:
                self.write_all(staging_dir, changes)

    @contextmanager
    def committing(
        self, token: str, series: str | None = None, steps: int = 1
    ) -> Iterator[Folder]:
        """Yield the next commit's staging directory, for callers that write more than tables.

        For a ``series`` of work in which only the last step can be replayed, only the latest token
        is retained.
        """
        first_commit = self._manifest["number"] + 1
        self._next = deepcopy(self._manifest) | {
            "number": first_commit + steps - 1,
            "steps": steps,
        }
        self._next["tokens"][series or token] = token
        with (
            self.root / _commit_path(self._next["number"])
        ).publishing() as staging_dir:
            yield staging_dir
            if steps > 1:
                (staging_dir / f"{_MARKER}{first_commit}").write_text("")
            (staging_dir / _MANIFEST).write_text(json.dumps(self._next))
        replaced = _paths_in_use(self._manifest) - _paths_in_use(self._next)
        self._manifest = self._next
        self._commit_steps_after(first_commit)
        self._replaced.extend(
            (time.monotonic(), p) for p in replaced if p >= self._first_own
        )
        while (
            self._replaced
            and time.monotonic() - self._replaced[0][0] >= self._retention_secs
        ):
            (self.root / self._replaced.popleft()[1]).remove()

    def write_all(self, staging_dir: Folder, changes: Mapping[Table, Rows]) -> None:
        """Write several tables concurrently, since most are too small to saturate the cluster."""
        with ThreadPoolExecutor(len(changes) or 1) as pool:
            wrap_target = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(wrap_target(self.write), staging_dir, *change)
                for change in changes.items()
            ]
        for future in futures:
            future.result()

    def write(
        self, staging_dir: Folder, table: Table, rows: Rows, compact: bool = False
    ) -> None:
        """Write a table's changed rows to a staging directory from :meth:`committing`.

        ``compact`` merges them into partitions immediately, which is useful for bulk imports.
        """
        first_commit = self._manifest["number"] + 1
        is_multi_step = self._next["steps"] > 1
        name = table.name + _IN_STEPS if is_multi_step else table.name
        deltas, _ = self._next["tables"].setdefault(table.name, [[], {}])
        if table.always_whole:
            deltas.clear()
        columns = (
            f"{first_commit}L + {STEP if is_multi_step else 0} AS commit_no",
            *table.columns,
        )
        should_compact = compact or len(deltas) >= self._max_parts
        if should_compact and is_multi_step:
            # Compaction keeps only the latest row per key, so exclude steps that could still fail.
            self._roll(staging_dir, table, self._scan(table, []))
        elif should_compact:
            rows = (
                create_local_df(self.spark, rows, table.schema)
                if isinstance(rows, list)
                else rows
            )
            self._roll(staging_dir, table, rows.selectExpr(*columns))
            return
        if isinstance(rows, list):
            versioned_rows = (
                row | {"commit_no": first_commit + (row[STEP] if is_multi_step else 0)}
                for row in rows
            )
            write_local_rows(
                versioned_rows, f"commit_no bigint, {table.schema}", staging_dir / name
            )
        else:
            rows.selectExpr(*columns).write.parquet((staging_dir / name).path)
        deltas.append(f"{_commit_path(self._next['number'])}/{name}")

    def _commit_steps_after(self, reached: int) -> None:
        commit_dir = self.latest_commit()
        try:
            while reached < self._manifest["number"]:
                (commit_dir / f"{_MARKER}{reached}").move_to(
                    commit_dir / f"{_MARKER}{reached + 1}"
                )
                reached += 1
        finally:
            self._skip_steps_after(reached)

    def _skip_steps_after(self, reached: int) -> None:
        if reached < self._manifest["number"]:
            self._manifest.setdefault("skipped", []).append(
                [reached + 1, self._manifest["number"]]
            )

    def _roll(self, staging_dir: Folder, table: Table, rows: DataFrame) -> None:
        number, (deltas, compacted) = (
            self._next["number"],
            self._next["tables"][table.name],
        )
        rows = self._scan(table, deltas).unionByName(rows)
        partition_col, upper_bound_col = table.partitions()
        affected = (
            rows.groupBy(partition_col.cast("string"))
            .agg(F.max(upper_bound_col))
            .collect()
        )
        existing_paths = [
            compacted[partition][0]
            for partition, _ in affected
            if partition in compacted
        ]
        rows = self._scan(table, existing_paths).unionByName(rows)
        if table.key and (table.partition or table.period):
            rows = _get_latest_records(table, rows)
        rows = rows.withColumn("partition", partition_col).hint(
            "rebalance", "partition"
        )
        rows.write.partitionBy("partition").parquet(
            f"{staging_dir.path}/{table.name}.rolled"
        )
        deltas.clear()
        for partition, upper_bound in affected:
            path = f"{_commit_path(number)}/{table.name}.rolled/partition={partition}"
            compacted[partition] = [
                path,
                max([upper_bound, *compacted.get(partition, [])[1:]]),
            ]

    def _parts(self, table: Table) -> tuple[list[str], dict]:
        """Return the delta paths, and each compacted partition's path and lookup upper bound."""
        return self._manifest["tables"].get(table.name, ([], {}))

    def _paths(self, table: Table) -> list[str]:
        deltas, compacted = self._parts(table)
        return [*deltas, *(path for path, _ in compacted.values())]

    def _scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        schema = f"commit_no bigint, {table.schema}"
        if not parts:
            return create_empty_df(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(
            *(f"{self.root.path}/{p}" for p in parts)
        )
        for first, last in self._manifest.get("skipped", []):
            rows = rows.filter(f"commit_no NOT BETWEEN {first} AND {last}")
        return rows

    def _current(self, table: Table, history: DataFrame) -> DataFrame:
        deltas, compacted = self._parts(table)
        if table.key and (
            compacted or len(deltas) > 1 or any(p.endswith(_IN_STEPS) for p in deltas)
        ):
            history = _get_latest_records(table, history)
        return history.filter(f"NOT ({table.deleted_if})").selectExpr(*table.columns)


def _get_latest_records(table: Table, history: DataFrame) -> DataFrame:
    value_cols = (
        column for column in ("commit_no", *table.columns) if column not in table.key
    )
    return history.groupBy(*table.key).agg(
        *(F.max_by(c, "commit_no").alias(c) for c in value_cols)
    )


def _last_committed_step(commit_dir: Folder) -> int:
    """Return the last committed step number, retrying as a listing can miss a marker mid-rename."""
    for _ in range(_MAX_MARKER_ATTEMPTS):
        if markers := [name for name in commit_dir.names() if name.startswith(_MARKER)]:
            return max(int(name.removeprefix(_MARKER)) for name in markers)
    raise FileNotFoundError(f"{commit_dir.path}/{_MARKER}*")


def _commit_path(number: int) -> str:
    return f"{number:015_d}".replace("_", "/")


def _paths_in_use(manifest: dict) -> set[str]:
    """Return a manifest's data paths, their commit directories and its own commit directory."""
    latest = _commit_path(manifest["number"])
    parts = {
        path
        for deltas, compacted in manifest["tables"].values()
        for path in (*deltas, *(path for path, _ in compacted.values()))
    }
    return {latest, *parts, *(path[: len(latest)] for path in parts)}


def _last_entry(folder: Folder, depth: int) -> Folder | None:
    if not depth:
        return folder
    candidates = (
        _last_entry(folder / name, depth - 1) for name in reversed(folder.names())
    )
    return next(filter(None, candidates), None)
