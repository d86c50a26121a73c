"""Sync a text archive's appends, repairs and deletions to typed tables partitioned by event day.

Each run compares the archive listing with the files already loaded and reads only the changes:

- New files in otherwise unchanged buckets are decoded and appended.
- A bucket is *revised* if a loaded file was appended to, deleted or rewritten. It is re-read, and
  its digest (the sum of its line checksums) determines whether the content actually changed.
- Lines in a changed bucket are matched to the loaded rows by line digest. Only rows to be inserted
  are decoded, and only table files containing a removed line are rewritten.

A run commits its output files together with a record of its inputs, then Spark tasks move them
into the tables. The next run resumes an interrupted move. Replaced files are retained with the
commit, in ``_loads``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.functions.times import to_epoch_day, format_epoch_day, is_clock_set
from apptrail.operators import records
from apptrail.operators.copies import replicate_rows
from apptrail.operators.joins import broadcast_if_small
from apptrail.schemas import RECORD_KINDS, RecordKind
from apptrail.sinks.archive import write_buckets
from apptrail.sinks.job_tables import PARTITION_BY_BUCKET_DAY
from apptrail.sinks.replacement import finish_replacement, record_replaced_files
from apptrail.sinks.store import Store, Table
from apptrail.sources.archive import (
    list_archive_files,
    detect_file_changes,
    in_bucket_range,
    read_archived_lines,
)
from apptrail.sources.byte_ranges import read_lines_in_ranges
from apptrail.sources.tables import create_empty_df
from apptrail.task_files import LISTING_SCHEMA
from apptrail.workspace import ScratchSpace, checkpointed, new_temp_path

REJECTED, UNKNOWN_DAY = "rejected", "unknown"

LOADED_FILES = Table(
    "loaded_files",
    f"bucket_path string, {LISTING_SCHEMA}",
    key=("bucket_path", "file"),
    deleted_if="n_bytes IS NULL",
    partition=PARTITION_BY_BUCKET_DAY,
)
# Change log of rows added and removed per run and bucket. A bucket's entries sum to its digest.
LEDGER = Table(
    "ledger",
    "bucket_path string, kind string, day string, n_added bigint, n_removed bigint,"
    " digest decimal(38)",
    partition=PARTITION_BY_BUCKET_DAY,
)

_SCHEMAS = {kind.name: kind.schema for kind in RECORD_KINDS} | {
    REJECTED: "line string, reason string"
}
_LINE_KEY = ["bucket_path", "line_digest"]
_LEDGER_KEY = ["bucket_path", "kind", "day"]
_LINE_DIGEST = "unhex(left(sha2(line, 256), 32)) AS line_digest"
_LINE_CHECKSUM = "CAST(xxhash64(line_digest) AS decimal(19))"


def load_archive(
    spark: SparkSession,
    root: str,
    warehouse: str,
    first_bucket: str | None = None,
    last_bucket: str | None = None,
) -> DataFrame:
    """Incrementally sync the tables with the archive and return change counts by kind and day.

    Buckets outside the range are left unchanged, which preserves rows for days that have expired
    from the archive. A line is only loaded once its terminator has been written.
    """
    store = Store(spark, f"{warehouse}/_loads")
    warehouse_dir = Folder(spark, warehouse)
    if previous_commit := store.latest_commit():
        finish_replacement(previous_commit, warehouse_dir)
    loaded_files = store.read(LOADED_FILES).filter(
        in_bucket_range(first_bucket, last_bucket)
    )
    files = detect_file_changes(
        list_archive_files(spark, root, first_bucket, last_bucket), loaded_files
    )
    change_types = {
        change for (change,) in files.select("change").distinct().collect()
    } - {"none"}
    entries = create_empty_df(spark, LEDGER.schema)
    if change_types:
        with store.committing(
            uuid.uuid4().hex, series="loads"
        ) as staging, ScratchSpace(spark) as scratch:
            load = _WarehouseLoad(Folder(spark, root), warehouse, store, scratch)
            entries = load.prepare(
                files, staging, has_revisions=change_types != {"new"}
            )
            store.write_all(
                staging,
                {LOADED_FILES: files.filter("change != 'none'"), LEDGER: entries},
            )
        finish_replacement(store.latest_commit(), warehouse_dir)
    return entries.groupBy("kind", "day").agg(
        F.expr("sum(n_added) AS n_added"), F.expr("sum(n_removed) AS n_removed")
    )


class _WarehouseLoad:
    def __init__(
        self, archive: Folder, warehouse: str, store: Store, scratch: ScratchSpace
    ) -> None:
        self._spark = archive.spark
        self._archive = archive
        self._warehouse = warehouse
        self._store, self._scratch = store, scratch

    def prepare(
        self, files: DataFrame, staging: Folder, has_revisions: bool
    ) -> DataFrame:
        """Stage the new table files, record the files they replace, and return ledger entries."""
        new_files = files.filter("change = 'new'")
        retained_by_kind = {}
        entries = []
        if has_revisions:
            revised_buckets = (
                files.filter("change NOT IN ('new', 'none')")
                .select("bucket_path")
                .distinct()
            )
            new_files = new_files.join(revised_buckets, "bucket_path", "left_anti")
        lines = self._lines(new_files).withColumn("is_gain", F.lit(True))
        if has_revisions:
            line_counts, loaded_by_kind = self._tally(files, revised_buckets)
            # If a line's count decreased, delete all its rows and reinsert the remaining copies.
            inserts = replicate_rows(
                line_counts, "if(n_now > n_loaded, n_now - n_loaded, n_now)"
            )
            lines = lines.unionByName(
                inserts.selectExpr(*_LINE_KEY, "line", "n_now > n_loaded AS is_gain")
            )
            deletes = line_counts.filter("n_now < n_loaded")
            retained_by_kind = self._rewrite(loaded_by_kind, deletes, staging)
            entries.append(
                deletes.selectExpr(*_LEDGER_KEY, "line_digest", "n_now - n_loaded AS n")
            )
        rows = self._scratch.staged(_classify_lines(lines))
        entries.append(
            rows.filter("is_gain").selectExpr(*_LEDGER_KEY, "line_digest", "1L AS n")
        )
        for kind, columns in _columns_by_kind().items():
            table = rows.filter(F.col("kind") == kind).selectExpr(
                *_LINE_KEY, *columns, "day"
            )
            if kind in retained_by_kind:
                table = table.unionByName(retained_by_kind[kind])
            table = table.hint("rebalance", "day").sortWithinPartitions(
                "day", "bucket_path"
            )
            table.write.partitionBy("day").parquet(f"{staging.path}/new/{kind}")
        return checkpointed(
            reduce(DataFrame.union, entries)
            .groupBy(_LEDGER_KEY)
            .agg(
                F.expr("sum(greatest(n, 0)) AS n_added"),
                F.expr("sum(greatest(-n, 0)) AS n_removed"),
                F.expr(f"sum(n * {_LINE_CHECKSUM}) AS digest"),
            )
        )

    def _lines(self, files: DataFrame) -> DataFrame:
        byte_ranges = files.selectExpr(
            "bucket_path", "file", "0L AS from_byte", "n_bytes AS until_byte"
        )
        return read_lines_in_ranges(self._archive, byte_ranges).selectExpr(
            "bucket_path", _LINE_DIGEST, "line"
        )

    def _tally(
        self, files: DataFrame, revised_buckets: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the lines whose counts changed and each table's affected day partitions."""
        lines = self._scratch.staged(
            self._lines(files.join(revised_buckets, "bucket_path"))
        )
        ledger = self._store.read_matching(LEDGER, revised_buckets, ["bucket_path"])
        digests = lines.selectExpr("bucket_path", f"-{_LINE_CHECKSUM} AS digest").union(
            ledger.select("bucket_path", "digest")
        )
        changed_buckets = digests.groupBy("bucket_path").agg(
            F.expr("sum(digest) != 0 AS differs")
        )
        changed_buckets = broadcast_if_small(
            changed_buckets.filter("differs").select("bucket_path")
        )
        scan_ranges = ledger.join(changed_buckets, "bucket_path").groupBy("kind")
        scan_ranges = scan_ranges.agg(
            F.collect_set("day"), F.min("bucket_path"), F.max("bucket_path")
        )
        loaded_by_kind = {}
        combined = lines.selectExpr("*", "string(NULL) AS kind", "string(NULL) AS day")
        for kind, days, first_bucket, last_bucket in scan_ranges.collect():
            rows = _read_with_file(self._spark, self._warehouse, kind)
            loaded_by_kind[kind] = rows = rows.filter(F.col("day").isin(days))
            rows = rows.filter(in_bucket_range(first_bucket, last_bucket)).withColumn(
                "kind", F.lit(kind)
            )
            combined = combined.unionByName(
                rows.select(*_LINE_KEY, "kind", "day"), True
            )
        line_counts = (
            combined.join(changed_buckets, "bucket_path")
            .groupBy(_LINE_KEY)
            .agg(
                F.expr("count(line) AS n_now"),
                F.expr("count(kind) AS n_loaded"),
                *(F.max(name).alias(name) for name in ("line", "kind", "day")),
            )
        )
        return (
            self._scratch.staged(line_counts.filter("n_now != n_loaded")),
            loaded_by_kind,
        )

    def _rewrite(
        self, loaded_by_kind: dict, deletes: DataFrame, staging: Folder
    ) -> dict[str, DataFrame]:
        """Mark files with deleted lines for replacement and return their retained rows by kind."""
        if deletes.isEmpty():
            return {}
        deletes = broadcast_if_small(deletes.select(_LINE_KEY), is_stored=True)
        affected_files = (
            rows.join(deletes, _LINE_KEY, "left_semi").select("file")
            for rows in loaded_by_kind.values()
        )
        files = broadcast_if_small(reduce(DataFrame.union, affected_files).distinct())
        record_replaced_files(staging, files)
        return {
            kind: rows.join(files, "file", "left_semi")
            .join(deletes, _LINE_KEY, "left_anti")
            .drop("file")
            for kind, rows in loaded_by_kind.items()
        }


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``day`` and all typed columns. Only rejected rows retain the raw line."""
    kind = F.coalesce(
        *(F.when(records.decodes_as(k), k.name) for k in RECORD_KINDS), F.lit(REJECTED)
    )
    time_ms = F.coalesce(
        *(F.when(F.col("kind") == k.name, F.col(k.time_column)) for k in RECORD_KINDS)
    )
    rows = records.with_fields(lines, RECORD_KINDS).withColumn("kind", kind)
    rows = rows.withColumn("time_ms", time_ms)
    rows = rows.withColumn(
        "day", F.when(is_clock_set("time_ms"), to_epoch_day("time_ms"))
    )
    keys_match_schema = reduce(
        lambda a, b: a | b, (~records.has_unknown_key(k) for k in RECORD_KINDS)
    )
    reason = F.when(~records.is_well_formed(), "malformed").when(
        ~keys_match_schema, "unknown_field"
    )
    return rows.withColumns(
        {
            "day": F.coalesce(format_epoch_day("day"), F.lit(UNKNOWN_DAY)),
            "reason": reason.otherwise("bad_type_or_no_marker"),
            "line": F.when(F.col("kind") == REJECTED, F.col("line")),
        }
    )


def _columns_by_kind() -> dict[str, list[str]]:
    """Return each kind's select expressions, applying its own defaults even to shared columns."""

    def build_select_exprs(kind: RecordKind) -> list[str]:
        return [
            (
                f"if(array_contains(json_keys, '{field.key}'), {field.column}, 0) AS {field.column}"
                if field.zero_if_absent
                else field.column
            )
            for field in kind.fields
        ]

    return {kind.name: build_select_exprs(kind) for kind in RECORD_KINDS} | {
        REJECTED: ["line", "reason"]
    }


def _read_with_file(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    schema = f"bucket_path string, line_digest binary, {_SCHEMAS[kind]}, day string"
    table_dir = Folder(spark, warehouse) / kind
    if not table_dir.names():
        return create_empty_df(spark, f"{schema}, file string")
    rows = spark.read.schema(schema).parquet(table_dir.path)
    return rows.withColumn("file", F.substring_index("_metadata.file_path", "/", -3))


def read_warehouse_table(spark: SparkSession, warehouse: str, kind: str) -> DataFrame:
    """Read the ``startup``, ``error``, ``page`` or ``rejected`` table."""
    return _read_with_file(spark, warehouse, kind).drop("file")


def warehouse_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the record count, distinct user count and source bucket range per kind and day."""
    tables = (
        read_warehouse_table(spark, warehouse, kind).selectExpr(
            f"'{kind}' AS kind",
            "day",
            "bucket_path",
            "string(NULL) AS user_id" if kind == REJECTED else "user_id",
        )
        for kind in _SCHEMAS
    )
    return (
        reduce(DataFrame.union, tables)
        .groupBy("kind", "day")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("min(bucket_path) AS first_bucket"),
            F.expr("max(bucket_path) AS last_bucket"),
        )
    )


def archive_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored archive to files, load them into typed tables, and return the inventory."""
    temp_dir = new_temp_path(spark, "warehouse")
    write_buckets(read_archived_lines(spark, data_dir), f"{temp_dir}/archive")
    load_archive(spark, f"{temp_dir}/archive", f"{temp_dir}/tables")
    return warehouse_inventory(spark, f"{temp_dir}/tables")
