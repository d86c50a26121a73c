"""Tests that loads and lookups give complete results, processing only changed or requested data."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from apptrail.plans.archive.repair import repair_archive
from apptrail.plans.archive.warehouse import load_archive, read_warehouse_table
from apptrail.plans.users.erasure import erase_from_archive
from apptrail.sinks import lookup, message_tables
from apptrail.sinks.lookup import LookupTable
from apptrail.sinks.message_tables import TABLE_BLOCK, append_new_messages
from apptrail.sinks.store import Store
from apptrail.sources.tables import read_messages
from apptrail.streaming.ingest.loader import start_record_loader
from apptrail.streaming.users.newcomers import NEW_USERS, start_new_users
from apptrail.workspace import checkpointed
from tests.comparing import to_multiset, count_scanned_rows
from tests.made_up import (
    DAY_MS,
    NEW_YEAR_MS,
    append,
    blocked,
    publish_messages,
    make_messages,
    make_startup_line,
    write_tables,
)


@pytest.fixture
def scanned(monkeypatch) -> list[int]:
    """Record the number of rows scanned from files by each lookup and each new-offset query."""
    counts = []

    def spy_checkpointed(df):
        counts.append(count_scanned_rows(df.select("*")))
        return checkpointed(df)

    for module in (lookup, message_tables):
        monkeypatch.setattr(module, "checkpointed", spy_checkpointed)
    return counts


def list_table_files(warehouse: Path) -> set[Path]:
    return set(warehouse.glob("*/day=*/*.parquet"))


def test_warehouse_reflects_archive_repair_and_erasure(spark, tmp_path):
    root = tmp_path / "archive"
    warehouse = tmp_path / "warehouse"
    ann, bob, cy = (make_startup_line(userId=user) for user in ("ann", "bob", "cy"))
    append(root, "202401/01/0000", ann, bob, bob, bob)
    append(
        root,
        "202401/01/0001",
        cy,
        make_startup_line(startTimeInMs=NEW_YEAR_MS + DAY_MS),
    )

    def run_load() -> list[tuple]:
        return sorted(
            map(tuple, load_archive(spark, str(root), str(warehouse)).collect())
        )

    def read_user_ids() -> list[str]:
        rows = read_warehouse_table(spark, str(warehouse), "startup").collect()
        return sorted(row.user_id for row in rows)

    run_load()
    (other_day_file,) = warehouse.glob("startup/day=2024-01-02/*.parquet")
    messages = make_messages([ann, ann, bob, bob, '{"currentPage":"home"}'])
    messages_df = read_messages(
        spark, write_tables(tmp_path / "in", log_messages=messages)
    )
    repair_archive(messages_df, str(root), str(tmp_path / "journal"))
    with blocked(warehouse / "page"):
        run_load()
    assert run_load() == []
    assert read_user_ids() == ["ann", "ann", "bob", "bob", "cy", "u1"]
    assert read_warehouse_table(spark, str(warehouse), "page").count() == 1

    erase_from_archive(
        spark.sql("SELECT 'ann' AS user_id"), str(root), str(tmp_path / "journal")
    )
    assert run_load() == [("startup", "2024-01-01", 0, 2)]
    assert read_user_ids() == ["bob", "bob", "cy", "u1"] and other_day_file.exists()


def test_unchanged_or_out_of_range_buckets_do_not_modify_tables(spark, tmp_path):
    root = tmp_path / "archive"
    warehouse = tmp_path / "warehouse"
    append(root, "202401/01/0000", "expired")
    append(root, "202401/02/0000", "a", "b")
    load_archive(spark, str(root), str(warehouse))
    files_before = list_table_files(warehouse)
    shutil.rmtree(root / "202401")
    append(root, "month=202401/day=02/minute=0000/part-0.txt", "b", "a")
    assert (
        load_archive(spark, str(root), str(warehouse), "202401/02/0000").collect() == []
    )
    assert list_table_files(warehouse) == files_before
    changes_df = load_archive(spark, str(root), str(warehouse))
    assert changes_df.collect() == [("rejected", "unknown", 0, 1)]
    remaining_rows = read_warehouse_table(spark, str(warehouse), "rejected").collect()
    assert sorted(row.line for row in remaining_rows) == ["a", "b"]


@pytest.mark.parametrize("n_known", [50_000, 500_000])
def test_batch_scans_at_most_one_page_per_user_for_any_history_size(
    spark, settings, scanned, n_known
):
    history_df = spark.range(n_known).selectExpr(
        "'a' AS app_id", "'u' || id AS user_id"
    )
    users = [f"u{n}" for n in range(0, 2000, 50)] + [f"new{n}" for n in range(100)]
    publish_messages(
        settings, make_messages([make_startup_line(userId=user) for user in users])
    )
    start_new_users(spark, settings, history_df).awaitTermination()
    new_users = Store(spark, settings.store).read(NEW_USERS).collect()
    assert sorted(row.user_id for row in new_users) == sorted(users[40:])
    assert 40 <= sum(scanned) <= len(users) * lookup.PAGE_ROWS


@pytest.mark.parametrize(
    "n_wanted", [0, 700, 1500], ids=["none", "by pages", "by a scan"]
)
def test_lookup_finds_keys_across_all_shards(spark, tmp_path, monkeypatch, n_wanted):
    monkeypatch.setattr(lookup, "SHARD_ROWS", 30_000)
    table = LookupTable(
        spark, str(tmp_path / "table"), "id bigint, twice bigint", ["id"]
    )
    table.publish(spark.range(100_000).selectExpr("id", "2 * id AS twice"))
    lookup_keys = range(0, 150 * n_wanted, 150)
    keys_df = spark.range(0, 150 * n_wanted, 150)
    matched_df = table.matching(keys_df.union(keys_df.limit(30)))
    assert to_multiset(matched_df) == to_multiset(
        (n, 2 * n) for n in lookup_keys if n < 100_000
    )


def test_incremental_load_reads_only_new_messages_and_their_blocks(
    spark, tmp_path, scanned
):
    topic_dir = str(tmp_path / "topic")
    table_dir = tmp_path / "table"

    def publish_and_load(from_offset: int, until_offset: int):
        position_exprs = ["'logs' AS topic", "0L AS partition_id", "id AS msg_offset"]
        spark.range(from_offset, until_offset, 1, 1).selectExpr(
            position_exprs
        ).write.parquet(topic_dir, "append")
        return append_new_messages(
            spark.read.parquet(topic_dir),
            str(table_dir),
            lambda df: df.filter("msg_offset % 2 = 0"),
        )

    publish_and_load(0, 30_000)
    (first_block_file,) = table_dir.glob("block=0/*.parquet")
    original_bytes = first_block_file.read_bytes()
    # Deliberately corrupt this block so that the load fails if it reads it.
    first_block_file.write_bytes(bytes(len(original_bytes)))
    loaded_df = publish_and_load(TABLE_BLOCK, TABLE_BLOCK + 100)
    first_block_file.write_bytes(original_bytes)
    # Only the 100 new messages and the eight ledger intervals are scanned.
    assert scanned == [100 + 8] and loaded_df.count() == 15_050

    # Delete the ledger to simulate a load that failed before its final step.
    shutil.rmtree(table_dir / "_loaded")
    assert publish_and_load(30_000, 30_010).count() == 15_055


def test_record_loader_appends_each_record_exactly_once(spark, settings):
    lines = [
        make_startup_line(),
        '{"currentPage":"home"}',
        '{"errorMajor":"Memory"}',
        "heartbeat",
    ]
    publish_messages(settings, make_messages(lines, first_offset=4))
    start_record_loader(spark, settings).awaitTermination()
    shutil.rmtree(settings.checkpoint)
    publish_messages(settings, make_messages(lines[:1]))
    start_record_loader(spark, settings).awaitTermination()
    for kind, offsets in {"startup": [0, 4], "page": [5], "error": [6]}.items():
        rows = spark.read.parquet(f"{settings.store}/{kind}").collect()
        assert sorted(row.msg_offset for row in rows) == offsets
