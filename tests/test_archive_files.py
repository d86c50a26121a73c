"""Tests for reading text files across split boundaries and writing and moving them in tasks."""

from __future__ import annotations

import random
import re
import shutil
from codecs import BOM_UTF8
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.plans.archive.replay import replay_counts
from apptrail.session import defaulting
from apptrail.sinks.archive import write_buckets, write_flat_buckets
from apptrail.sinks.store import Store
from apptrail.sources import byte_ranges
from apptrail.sources.archive import read_archive
from apptrail.sources.text import load_text_lines
from apptrail.streaming.archive_source import ArchiveSource, follow_archive
from apptrail.streaming.counters.follower import ARCHIVE_COUNTS, start_archive_follower
from tests.comparing import to_multiset
from tests.made_up import append, make_startup_line

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.openCostInBytes": "0",
}


def generate_random_bytes(seed: int, n_chunks: int) -> bytes:
    chunks = [b"\r\n", b"\r\n", b"\r", b"\n", b"line", "青".encode(), b"\xff", BOM_UTF8]
    return b"".join(random.Random(seed).choices(chunks, k=n_chunks))


@given(
    st.lists(st.sampled_from([b"\r", b"\n", b"a", b"b" * 1500])).map(b"".join),
    st.data(),
)
def test_split_lines_handles_arbitrary_byte_ranges(content, data):
    boundaries = data.draw(st.sets(st.integers(0, len(content))))
    file = pa.BufferReader(content)
    ranges = pairwise(sorted({0, *boundaries, len(content)}))
    lines = [
        line
        for bounds in ranges
        for line in byte_ranges.split_lines(file, *bounds, False)
    ]
    assert lines == content.split(b"\r\n")[:-1]


def test_archive_file_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_ranges, "SPLIT_BYTES", 97)
    files = {
        "202401/01/0000": b"plain" + generate_random_bytes(0, 400) + b"open end",
        "202401/01/0001": BOM_UTF8 + generate_random_bytes(1, 400) + b"open end",
        "month=202401/day=01/minute=0002/a b+%20": BOM_UTF8
        + generate_random_bytes(2, 400)
        + b"end",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    with defaulting(spark, SMALL_SPLITS_CONF):
        rows = (
            read_archive(spark, str(tmp_path))
            .select("*", F.spark_partition_id())
            .collect()
        )
    for minute, content in enumerate(files.values()):
        bucket_rows = [
            row for row in rows if row.bucket_path == f"202401/01/000{minute}"
        ]
        assert sorted(row.line for row in bucket_rows) == sorted(
            content.decode(errors="replace").split("\r\n")
        )
        assert len({row[2] for row in bucket_rows}) > 1


def test_text_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "logs/a b+%.log": BOM_UTF8 * 2 + generate_random_bytes(3, 400) + b"no ending",
        "logs/deeper/b.log": b"first" + generate_random_bytes(4, 400) + b"\r\n",
        "logs/empty.log": b"",
    }
    expected = []
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        lines = enumerate(content.removeprefix(BOM_UTF8).splitlines(), 1)
        expected += [(name, n, line.decode(errors="replace")) for n, line in lines]
    with defaulting(spark, SMALL_SPLITS_CONF):
        load_text_lines(spark, str(tmp_path / "logs"), str(tmp_path / "lines"))
    rows = spark.read.parquet(str(tmp_path / "lines")).collect()
    assert (
        sorted((file.split(f"{tmp_path}/")[1], *rest) for file, *rest in rows)
        == expected
    )


def test_driver_filesystem_calls_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch
):
    calls, original_at = [], Folder._at
    monkeypatch.setattr(
        Folder, "_at", lambda *args: calls.append(args[1]) or original_at(*args)
    )
    call_counts = []
    for n_minutes in (1, 300):
        bucket_expr = "'202401/01/' || lpad(id, 4, '0') AS bucket_path"
        write_buckets(
            spark.range(n_minutes).selectExpr(bucket_expr, "'x' AS line"), str(tmp_path)
        )
        call_counts.append(len(calls) - sum(call_counts))
    assert (
        call_counts[0] == call_counts[1]
        and len(list(tmp_path.rglob("part-*.txt"))) == 301
    )


def test_legacy_flat_bucket_is_never_overwritten(spark, tmp_path):
    append(tmp_path, "202401/01/0000", "first")
    conflicting_df = spark.sql(
        "SELECT '202401/01/0000' AS bucket_path, 'second' AS line"
    )
    with pytest.raises(PythonException, match="FileExistsError"):
        write_flat_buckets(conflicting_df, str(tmp_path))
    assert (tmp_path / "202401/01/0000").read_bytes() == b"first\r\n"


def test_follow_archive_reads_each_line_once_within_byte_limit(
    spark, settings, tmp_path
):
    root, batches = tmp_path / "archive", []

    def drain_archive() -> None:
        def record_batch(batch) -> dict:
            batches.append(sorted(row.line for row in batch.rows.collect()))
            return {}

        archive = ArchiveSource(str(root), 10)
        store = Store(spark, settings.store)
        follow_archive(
            spark, settings, store, archive, record_batch, pytest.fail
        ).awaitTermination()

    append(root, "202401/01/0001", "one", "two", "six")
    append(root, "202401/01/0001", "half\r", end="")
    drain_archive()
    assert batches == [["one", "two"], ["six"]]
    append(root, "202401/01/0001", "\nten")
    append(root, "month=202312/day=31/minute=2359/part-0.txt", "old")
    drain_archive()
    shutil.rmtree(settings.checkpoint)
    drain_archive()
    assert batches[2:] == [["half", "old"], ["ten"]]


def test_follower_counts_match_replay_after_bucket_rewrites(spark, settings, tmp_path):
    root = tmp_path / "archive"
    elm_line = make_startup_line()
    oak_line = make_startup_line(city="Oak")
    append(root, "202401/01/0000", elm_line)
    append(root, "202401/01/0001", elm_line, make_startup_line(city="Ash"))
    append(root, "202401/01/0002", elm_line)
    archive = ArchiveSource(str(root), recent_days=1, sweep_every=3)
    start_archive_follower(spark, settings, archive).awaitTermination()

    (root / "202401/01/0001").unlink()
    (root / "202401/01/0002").write_bytes(f"{oak_line}\r\n{oak_line}\r\n".encode())
    start_archive_follower(spark, settings, archive).awaitTermination()
    counts_df = Store(spark, settings.store).read(ARCHIVE_COUNTS)
    assert sorted(map(tuple, counts_df.collect())) == [
        ("2024-01-01", "Elm", 1, "202401/01/0000"),
        ("2024-01-01", "Oak", 2, "202401/01/0002"),
    ]
    assert to_multiset(counts_df.drop("last_bucket")) == to_multiset(
        replay_counts(spark, str(root))
    )


def test_processing_time_trigger_defers_old_days_to_next_full_scan(
    spark, settings, tmp_path
):
    root, seen = tmp_path / "archive", []
    append(root, "202401/09/0000", "first")

    def process_batch(batch) -> dict:
        (row,) = batch.rows.collect()
        if row.line == "first":
            append(root, "202401/09/0001", "recent")
            append(root, "202401/01/0000", "old")
        seen.append((int(re.search(r"\d+", batch.token)[0]), row.line))
        return {}

    settings = replace(settings, drain=False, trigger_seconds=0.1)
    archive = ArchiveSource(str(root), recent_days=1, sweep_every=2)
    store = Store(spark, settings.store)
    query = follow_archive(spark, settings, store, archive, process_batch, pytest.fail)
    for _ in range(600):
        if len(seen) == 3 or query.awaitTermination(0.2):
            break
    query.stop()
    assert seen == [(0, "first"), (1, "recent"), (2, "old")]
