"""Tests for repair, load and erasure jobs, including reruns and interrupted runs."""

from __future__ import annotations

from collections import Counter

from apptrail.plans.archive.repair import archive_repair_job, repair_archive
from apptrail.plans.archive.warehouse import (
    archive_warehouse_load,
    load_archive,
    read_warehouse_table,
    warehouse_inventory,
)
from apptrail.plans.users.erasure import erase_from_archive, user_erasure_job
from apptrail.sources.archive import read_archive, read_archived_lines
from apptrail.sources.tables import read_messages
from tests.comparing import to_multiset, connect_duckdb
from tests.made_up import (
    MINUTE_MS,
    NEW_YEAR_MS,
    append,
    timestamp_from_ms,
    blocked,
    make_history_rows,
    make_messages,
    make_startup_line,
    write_tables,
)


def test_interrupted_repair_resumes_and_rewrites_only_mismatched_buckets(
    spark, tmp_path
):
    root = tmp_path / "archive"
    append(root, "202401/01/0000", "doubled", "doubled", "expired")
    append(root, "202401/01/0001", "right")
    messages = make_messages(
        ["doubled", "lost\r\n", "\ufefflost"], arrived_at=timestamp_from_ms(NEW_YEAR_MS)
    )
    messages += make_messages(
        ["right"], 3, arrived_at=timestamp_from_ms(NEW_YEAR_MS + MINUTE_MS)
    )
    messages += make_messages(
        ["too new"], 4, arrived_at=timestamp_from_ms(NEW_YEAR_MS + 2 * MINUTE_MS)
    )
    messages_df = read_messages(spark, write_tables(tmp_path, log_messages=messages))
    with blocked(root / "month=202401"):
        repair_archive(messages_df, str(root), str(tmp_path / "journal"))
    assert {
        row.n_before
        for row in repair_archive(
            messages_df, str(root), str(tmp_path / "journal")
        ).collect()
    } == {1}
    repaired_rows = [
        ("202401/01/0000", line)
        for line in ("doubled", "expired", "lost", "", "\ufefflost")
    ]
    assert to_multiset(read_archive(spark, str(root))) == to_multiset(
        [*repaired_rows, ("202401/01/0001", "right")]
    )
    assert (root / "202401/01/0001").exists()
    assert spark.read.parquet(str(tmp_path / "journal/*/report")).count() == 4


def test_repair_job_reports_line_counts_before_and_after(spark, awkward_dir):
    archive_counts = Counter(
        (bucket, split_line)
        for bucket, line in read_archived_lines(spark, awkward_dir).collect()
        for split_line in line.split("\r\n")
    )
    messages_sql = """SELECT strftime(arrived_at, '%Y%m/%d/%H%M'), msg_value
        FROM log_messages WHERE msg_value IS NOT NULL"""
    topic_counts = Counter(
        (bucket, split_line)
        for bucket, payload in connect_duckdb(awkward_dir).sql(messages_sql).fetchall()
        for split_line in payload.decode(errors="replace").split("\r\n")
        if bucket <= max(archive_counts)[0]
    )
    expected = [
        (*key, archive_counts[key], topic_counts[key] or archive_counts[key])
        for key in archive_counts | topic_counts
    ]
    assert to_multiset(archive_repair_job(spark, awkward_dir)) == to_multiset(expected)


def test_load_ingests_only_new_lines(spark, tmp_path):
    root = tmp_path / "archive"
    warehouse = str(tmp_path / "warehouse")
    append(root, "202401/05/0000", make_startup_line(), "", '{"currentPage":"home"}')
    append(root, "202401/05/0000", '{"errorMajor":', end="")
    with blocked(tmp_path / "warehouse/page"):
        load_archive(spark, str(root), warehouse)
    append(root, "202401/05/0000", f'"late","createTimeInMs":{NEW_YEAR_MS}}}')
    append(root, "202401/06/0000", make_startup_line())
    for _ in range(2):
        load_archive(spark, str(root), warehouse)
    first_bucket = "202401/05/0000"
    last_bucket = "202401/06/0000"
    assert sorted(map(tuple, warehouse_inventory(spark, warehouse).collect())) == [
        ("error", "2024-01-01", 1, 0, first_bucket, first_bucket),
        ("page", "unknown", 1, 0, first_bucket, first_bucket),
        ("rejected", "unknown", 1, 0, first_bucket, first_bucket),
        ("startup", "2024-01-01", 2, 1, first_bucket, last_bucket),
    ]
    assert read_warehouse_table(spark, warehouse, "page").first().create_time_ms == 0


def test_loaded_record_count_matches_archive_line_count(spark, awkward_dir):
    lines = read_archived_lines(spark, awkward_dir).collect()
    inventory = archive_warehouse_load(spark, awkward_dir).collect()
    assert sum(row.n_records for row in inventory) == sum(
        len(row.line.split("\r\n")) for row in lines
    )


def test_erasure_rewrites_only_files_with_a_listed_user(spark, tmp_path):
    root = tmp_path / "archive"
    journal = str(tmp_path / "journal")
    retained_lines = [make_startup_line(userId="u2"), '{"userId":"u1"', '{"city":"u1"}']
    append(root, "202401/01/0000", '{"userId":"u1","other":1}', *retained_lines)
    append(root, "202401/02/0000", *retained_lines)
    users_df = spark.createDataFrame([("u1",), ("u1",)], "user_id string")
    with blocked(root / "month=202401"):
        erase_from_archive(users_df, str(root), journal)
    assert to_multiset(erase_from_archive(users_df, str(root), journal)) == to_multiset(
        (f"202401/0{day}", 0, 0, 3) for day in (1, 2)
    )
    assert to_multiset(read_archive(spark, str(root)).select("line")) == to_multiset(
        (line,) for line in retained_lines * 2
    )
    assert (root / "202401/02/0000").exists()


def test_erasure_job_reports_counts_per_store_and_day(spark, tmp_path):
    reviews = [
        ("bot", "scripted"),
        ("bot", "shared"),
        ("kept", "SHARED"),
        (None, "shared"),
    ]
    data_dir = write_tables(
        tmp_path,
        user_reviews=[
            {"user_id": user, "verdict": verdict} for user, verdict in reviews
        ],
        startup_logs=make_history_rows(
            [{"user_id": user} for user in ("bot", "bot", "kept", None)],
            received_at=timestamp_from_ms(NEW_YEAR_MS),
        ),
        error_logs=make_history_rows(
            [{"user_id": "bot"}], received_at=timestamp_from_ms(NEW_YEAR_MS - 1)
        ),
        archive_lines=[
            {"bucket_path": "202401/01/0000", "line": '{"userId":"bot"}\r\n'}
        ],
    )
    assert sorted(map(tuple, user_erasure_job(spark, data_dir).collect())) == [
        ("archive_lines", "202401/01", 1, 1, 1),
        ("error_logs", "202312/31", 1, 0, 1),
        ("startup_logs", "202401/01", 2, 2, 1),
    ]
