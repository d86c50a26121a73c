"""Test batch job outputs and rerun behaviour."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from apptrail.functions.cells import DAY_FIRST
from apptrail.operators.offsets import get_group_positions
from apptrail.operators.totals import cells_to_totals
from apptrail.plans.archive.audit import audit_archive
from apptrail.plans.archive.compaction import (
    CompactionError,
    compact_archive,
    read_compacted,
)
from apptrail.plans.archive.replay import replay_counts
from apptrail.plans.counters.cells import (
    export_cells,
    decode_counter_cells,
    history_counts,
    repair_totals,
)
from apptrail.plans.records.loads import load_records
from apptrail.plans.records.quarantine import (
    BadMessageError,
    check_partitions,
    quarantine_bad_records,
    recoverable_counts,
)
from apptrail.plans.topic.positions import consume
from apptrail.plans.users.profiles import build_profiles, read_profiles, upsert_profiles
from apptrail.schemas import STARTUP, TABLE_SCHEMAS
from apptrail.sinks.archive import write_buckets
from apptrail.sinks.job_tables import COUNTER_TOTALS, OFFSETS
from apptrail.sinks.store import Store
from apptrail.sources.archive import read_archive, read_archived_lines
from apptrail.sources.history import read_startups
from apptrail.sources.tables import read_messages, read_table
from apptrail.sources.text import read_text_lines
from tests.comparing import assert_matches_spec, to_multiset, connect_duckdb
from tests.made_up import make_messages, make_startup_line, write_tables


def make_archive_df(spark, *rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["archive_lines"])


def test_load_inserts_only_missing_records(spark, awkward_dir, tmp_path):
    messages = read_messages(spark, awkward_dir)
    path = str(tmp_path / "startups")
    load_records(messages.filter("msg_offset % 3 = 0"), STARTUP, path)
    load_records(messages, STARTUP, path)
    assert_matches_spec(
        load_records(messages, STARTUP, path), "startup_records_load", awkward_dir
    )


def test_quarantine_stores_raw_payload_once_per_profile(spark, tmp_path):
    # Synthetic payloads: invalid UTF-8, a startup without a city, a page visit and a valid startup.
    payloads = [
        b"\xff\xfe",
        make_startup_line(city=None).encode(),
        '{"currentPage": 1}',
        make_startup_line(),
    ]
    messages = read_messages(
        spark, write_tables(tmp_path / "in", log_messages=make_messages(payloads))
    )
    for _ in range(2):
        quarantine_bad_records(messages, str(tmp_path / "out"))
    quarantined_df = spark.read.parquet(str(tmp_path / "out")).select(
        "profile", "reason", "msg_value"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [
            ("all", "malformed", payloads[0]),
            ("validated", "no_marker", payloads[0]),
            ("validated", "missing_required", payloads[1]),
        ]
    )


def test_startups_are_recoverable_from_quarantine_alone(spark, awkward_dir, tmp_path):
    quarantine_bad_records(read_messages(spark, awkward_dir), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "profile=validated"))
    assert_matches_spec(
        recoverable_counts(quarantined_df), "quarantine_recovery", awkward_dir
    )


def test_strict_mode_reports_first_bad_message(spark, tmp_path):
    lines = [make_startup_line(), None, "heartbeat"]
    data_dir = write_tables(
        tmp_path, log_messages=make_messages(lines, first_offset=40)
    )
    messages = read_messages(spark, data_dir)
    with pytest.raises(BadMessageError, match="topic logs, partition 0, at offset 41"):
        check_partitions(messages, strict=True)
    assert (
        check_partitions(messages.filter("msg_offset = 40"), strict=True).first().passed
    )


def test_exported_cells_are_sorted_and_round_trip_to_counts(
    spark, many_slices, awkward_dir, tmp_path
):
    startups = read_startups(spark, awkward_dir)
    cells = export_cells(startups, str(tmp_path / "cells"))
    files = sorted((tmp_path / "cells").glob("part-*"))
    row_keys = [key for file in files for key in pq.read_table(file)["row"].to_pylist()]
    assert len(files) > 1 and row_keys == sorted(row_keys)
    assert {dtype for _, dtype in cells.dtypes} == {"binary"}

    counter_cells = cells.selectExpr(
        "string(row)", "string(family)", "string(qualifier)", "value"
    )
    counter_cells = counter_cells.toDF(
        "row_key", "col_family", "qualifier", "cell_value"
    )
    assert to_multiset(decode_counter_cells(counter_cells).fillna(0)) == to_multiset(
        history_counts(startups)
    )


def test_repair_totals_is_idempotent(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    startups = read_startups(spark, awkward_dir)
    cells = read_table(spark, awkward_dir, "counter_cells")
    store.commit("cells", {COUNTER_TOTALS: cells_to_totals(cells, DAY_FIRST)})
    repaired_totals = to_multiset(
        repair_totals(store, startups).select("row_key", "click_count")
    )
    assert to_multiset(store.read(COUNTER_TOTALS)) == repaired_totals
    assert {row.action for row in repair_totals(store, startups).collect()} == {
        "confirm",
        "keep",
    }
    assert to_multiset(store.read(COUNTER_TOTALS)) == repaired_totals


def test_rerun_from_committed_offsets_reads_no_messages(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    messages = read_messages(spark, awkward_dir)
    positions = get_group_positions(read_table(spark, awkward_dir, "offset_commits"))
    committed_offsets = to_multiset(
        consume(store, messages, positions).select(OFFSETS.columns)
    )
    assert {
        row.n_messages for row in consume(store, messages, positions).collect()
    } == {0}
    assert to_multiset(store.read(OFFSETS)) == committed_offsets


def test_profile_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    messages = read_messages(spark, awkward_dir)
    for batch_df in (messages.filter("msg_offset < 300000"), messages, messages):
        build_profiles(store, read_startups(spark, awkward_dir))
        upsert_profiles(store, batch_df)
    assert_matches_spec(read_profiles(store), "user_profile_upsert", awkward_dir)


def test_archive_appends_and_preserves_edge_case_lines(spark, tmp_path):
    lines = [
        ("202401/01/0005", line)
        for line in ["", "a\r", "\nb", "c\rd", "青", "same", "same"]
    ]
    for _ in range(2):
        write_buckets(make_archive_df(spark, *lines), str(tmp_path))
    assert to_multiset(read_archive(spark, str(tmp_path))) == to_multiset(lines * 2)


def test_archive_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [("202401/01/0005", f"\ufeff{make_startup_line()}")] * 2
    write_buckets(make_archive_df(spark, *lines), str(tmp_path))
    assert to_multiset(read_archive(spark, str(tmp_path))) == to_multiset(lines)
    assert replay_counts(spark, str(tmp_path)).isEmpty()


def test_skewed_minute_bucket_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("apptrail.sinks.archive.FILE_BYTES", 500)
    expected = [("202401/01/0005", str(n)) for n in range(1000)] + [
        ("202401/01/0006", "quiet")
    ] * 9
    skewed_df = spark.range(0, len(expected), 1, 8).selectExpr(
        "if(id < 1000, '202401/01/0005', '202401/01/0006') AS bucket_path",
        "if(id < 1000, string(id), 'quiet') AS line",
    )
    write_buckets(skewed_df, str(tmp_path))
    hot_bucket_files, small_bucket_files = (
        list(tmp_path.glob(f"*/*/minute={m}/part-*")) for m in ("0005", "0006")
    )
    assert (
        len({file.name.split("-")[-2] for file in hot_bucket_files}) >= 4
        and len(small_bucket_files) == 1
    )
    assert max(file.stat().st_size for file in hot_bucket_files) in range(496, 501)
    assert to_multiset(read_archive(spark, str(tmp_path))) == to_multiset(expected)


def test_bucket_range_prunes_partitions(spark, tmp_path):
    buckets = ["202312/31/2359", "202401/01/0000", "202401/01/0005", "202401/02/0000"]
    write_buckets(
        make_archive_df(spark, *((bucket, "x") for bucket in buckets)), str(tmp_path)
    )
    lines = read_archive(spark, str(tmp_path), buckets[1], buckets[2])
    for file in [
        *tmp_path.glob("month=202312/*/*/part-*"),
        *tmp_path.glob("*/day=02/*/part-*"),
    ]:
        file.unlink()
    assert to_multiset(lines) == to_multiset((bucket, "x") for bucket in buckets[1:3])


def test_reads_flat_archives_and_plain_text_files(spark, tmp_path):
    files = {"202401/01/0005": b"a\nb\r\n\xff\r\n", "202401/02/0000": b"c\r\n"}
    for bucket, content in files.items():
        Path(tmp_path, bucket).parent.mkdir(parents=True)
        Path(tmp_path, bucket).write_bytes(content)
    lines = read_archive(spark, str(tmp_path), last_bucket="202401/01/2359")
    assert to_multiset(lines) == to_multiset(
        [("202401/01/0005", "a\nb"), ("202401/01/0005", "�")]
    )
    assert to_multiset(
        read_text_lines(spark, str(tmp_path / "202401/02/0000"))
    ) == to_multiset([("c",)])


def test_audit_reports_missing_and_duplicate_lines(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", log_messages=make_messages(["kept", "lost", "a\r\ntwice"])
    )
    bucket = "202401/01/0000"
    archive_df = make_archive_df(
        spark, *((bucket, line) for line in ["kept", "a", "twice", "twice"])
    )
    report = audit_archive(
        read_messages(spark, data_dir), archive_df, str(tmp_path / "findings")
    )
    assert to_multiset(report) == to_multiset([(bucket, 4, 4, 1, 1)])
    findings = spark.read.parquet(str(tmp_path / "findings"))
    assert to_multiset(findings) == to_multiset(
        [(bucket, "lost", 1, 0), (bucket, "twice", 0, 1)]
    )


def test_compaction_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    lines = read_archived_lines(spark, awkward_dir)
    root = str(tmp_path / "compacted")
    compact_archive(lines.filter("bucket_path < '202401/01/01'"), root)
    compact_archive(lines, root)
    manifest = compact_archive(lines, root)

    assert to_multiset(
        read_compacted(spark, root).select("bucket_path", "line")
    ) == to_multiset(lines)
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT bucket_path[:12], count(DISTINCT bucket_path), count(*), sum(strlen(line) + 2), 1
        FROM archive_lines WHERE regexp_full_match(bucket_path, '[0-9]{6}/[0-9]{2}/[0-9]{4}')
        GROUP BY 1"""
    )
    assert to_multiset(manifest) == to_multiset(expected.fetchall())


def test_compaction_publishes_nothing_if_hourly_reconciliation_fails(spark, tmp_path):
    first_row = ("202401/01/0005", "x")
    compact_archive(make_archive_df(spark, first_row), str(tmp_path))
    with pytest.raises(CompactionError, match="202401/01/00"):
        late_df = make_archive_df(
            spark, first_row, ("202401/01/0006", "late"), ("202401/01/0100", "next")
        )
        compact_archive(late_df, str(tmp_path))
    assert to_multiset(
        read_compacted(spark, str(tmp_path)).select("bucket_path", "line")
    ) == to_multiset([first_row])
