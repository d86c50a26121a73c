"""Tests for store commits and staging directories."""

from __future__ import annotations

import random
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from apptrail import workspace
from apptrail.folders import Folder
from apptrail.functions.times import DAY_MS
from apptrail.session import defaulting
from apptrail.sinks.store import Store, Table
from apptrail.sinks.tables import write_table_atomically
from apptrail.streaming.job import Batch
from tests.comparing import to_multiset

VALUES = Table(
    "values", "name string, value bigint", key=("name",), deleted_if="value IS NULL"
)
JOURNAL = Table("journal", "name string, value bigint")


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), VALUES.schema)


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    rng = random.Random(2)
    store, expected, journal = Store(spark, str(tmp_path), max_parts=3), {}, []
    for n in range(8):
        changes = {name: rng.choice([n, n, None]) for name in rng.sample("abcde", 3)}
        store.commit(
            f"step-{n}", dict.fromkeys([VALUES, JOURNAL], rows(spark, **changes))
        )
        expected = {
            name: value
            for name, value in (expected | changes).items()
            if value is not None
        }
        journal += changes.items()
        assert dict(Store(spark, str(tmp_path)).read(VALUES).collect()) == expected
    assert len(store._parts(VALUES)[0]) <= 3
    assert to_multiset(store.read(JOURNAL)) == to_multiset(journal)


def test_store_deletes_only_its_own_superseded_parts(spark, tmp_path):
    Store(spark, str(tmp_path)).commit("earlier-run", {VALUES: rows(spark, a=0)})
    store = Store(spark, str(tmp_path), max_parts=2, retention_secs=0)
    for n in (1, 2):
        store.commit(f"step-{n}", {VALUES: rows(spark, b=n), JOURNAL: rows(spark, b=n)})
    entries = (store.root / "000/000/000").names(depth=2)
    assert [entry for entry in entries if not entry.endswith(".json")] == [
        "001/values",
        "002/journal",
        "003/journal",
        "003/values.rolled",
    ]
    assert to_multiset(Store(spark, str(tmp_path)).read(VALUES)) == to_multiset(
        [("a", 0), ("b", 2)]
    )


def test_read_matching_prunes_days_outside_lookup_window(spark, tmp_path):
    spans_table = Table(
        "spans",
        "name string, first_ms bigint, last_ms bigint",
        period=("first_ms", "last_ms"),
    )

    def make_spans_df(*day_ranges):
        return spark.createDataFrame(
            [("a", start * DAY_MS, end * DAY_MS) for start, end in day_ranges],
            spans_table.schema,
        )

    store = Store(spark, str(tmp_path), max_parts=1)
    store.commit(
        "first", {spans_table: make_spans_df((-9, -9), (0, 20), (8, 8), (11, 11))}
    )
    store.commit("second", {spans_table: make_spans_df((50, 50), (500, 500))})
    matched_df = store.read_matching(
        spans_table, make_spans_df((10, 10), (500, 500)), ["name"], reach_ms=DAY_MS
    )
    assert to_multiset(matched_df) == to_multiset(
        make_spans_df((0, 20), (11, 11), (500, 500))
    )
    sparse_df = make_spans_df(*((day, day) for day in range(-9, 900, 3)))
    assert to_multiset(
        store.read_matching(spans_table, sparse_df, ["name"])
    ) >= to_multiset(make_spans_df((-9, -9), (0, 20)))


def test_batch_io_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    daily_table = Table(
        "daily", "day bigint, name bigint", key=("day", "name"), partition="day"
    )
    store = Store(spark, str(tmp_path), max_parts=4, retention_secs=0)
    files_read = []
    rows_written = []
    for day in range(50):
        batch_df = spark.range(0, 20, 1, 1).selectExpr(f"{day}L AS day", "id AS name")
        if day % 5 == 4:
            files_read.append(
                len(
                    store.read_matching(
                        daily_table, batch_df, daily_table.key
                    ).inputFiles()
                )
            )
        store.commit(f"batch-{day}", {daily_table: batch_df}, series="batches")
        files = Path(store.latest_commit().path).rglob("*.parquet")
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert set(files_read) == {4} and rows_written == [20, 20, 20, 20, 100] * 10

    listings, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listings.append(original_names(folder)) or listings[-1],
    )
    reopened_store = Store(spark, str(tmp_path))
    assert list(map(len, listings)) == [1, 1, 1, 10]
    assert reopened_store.has("batch-49") and not reopened_store.has("batch-48")
    assert reopened_store.read(daily_table).count() == 1000


def test_commit_is_idempotent_per_token(spark, tmp_path):
    for value in (1, 2):
        Store(spark, str(tmp_path)).commit("load", {JOURNAL: rows(spark, a=value)})
    assert to_multiset(Store(spark, str(tmp_path)).read(JOURNAL)) == to_multiset(
        [("a", 1)]
    )


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    failing_df = rows(spark, a=1).selectExpr(
        "name", "bigint(raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        store.commit("load", {VALUES: rows(spark, a=1), JOURNAL: failing_df})
    reopened_store = Store(spark, str(tmp_path))
    assert not store.has("load") and not reopened_store.has("load")
    assert reopened_store.read(VALUES).count() == 0


def test_read_matching_returns_latest_rows_for_requested_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit("first", {VALUES: rows(spark, a=1, b=1, c=1)})
    store.commit("second", {VALUES: rows(spark, a=2, b=None)})
    assert to_multiset(
        store.read_matching(VALUES, rows(spark, a=0, b=0, z=0), ["name"])
    ) == to_multiset([("a", 2)])


@pytest.mark.parametrize("is_small", [True, False])
def test_increments_are_added_to_latest_totals_at_any_table_size(
    spark, tmp_path, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr("apptrail.sinks.store.SMALL_TABLE_BYTES", 0)
    store = Store(spark, str(tmp_path))
    for token, values in (
        ("first", {"a": 1, "b": 1, "c": 1}),
        ("second", {"a": -7, "b": None}),
    ):
        store.commit(
            token, {VALUES: [{"name": n, "value": v} for n, v in values.items()]}
        )
    assert store.is_small(VALUES) == is_small
    increments_df = rows(spark, a=5, b=6, z=0)
    with ExitStack() as cleanup:
        totals_df = Batch(increments_df, "third", "test", store, cleanup).added_to(
            VALUES, increments_df
        )
        assert to_multiset(totals_df) == to_multiset([("a", -2), ("b", 6), ("z", 0)])


def test_temporary_staging_keeps_only_output_and_cleans_up_on_failure(spark):
    def write_staged_file(**options) -> Folder:
        staged_df = workspace.staged(spark.range(0, 1, 1, 1), "test", **options)
        return Folder(spark, staged_df.inputFiles()[0])

    existing_file = write_staged_file()
    with pytest.raises(OSError, match="stopped"), workspace.temporary_staging(spark):
        with workspace.temporary_staging(spark):
            intermediate_file = write_staged_file()
            output_file = write_staged_file(is_outcome=True)
        assert output_file.exists() and not intermediate_file.exists()
        raise OSError("stopped by the test")
    assert existing_file.exists() and not output_file.exists()


def test_atomic_write_does_not_overwrite_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    written_df = write_table_atomically(rows(spark, a=1), path)
    with pytest.raises(FileExistsError):
        write_table_atomically(rows(spark, a=2), path)
    assert to_multiset(written_df) == to_multiset([("a", 1)])


def test_temp_paths_are_unique_and_under_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_CONF_KEY)
    first, second = (workspace.new_temp_path(spark, "test") for _ in range(2))
    assert (
        first.startswith(shared_folder)
        and second.startswith(shared_folder)
        and first != second
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.prepare_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_defaults_respect_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaulting(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")
