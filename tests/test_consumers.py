"""Tests that consumers read each message once, respect batch limits and commit correct offsets."""

from __future__ import annotations

import json
import random
import shutil
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from apptrail import cli
from apptrail.folders import Folder
from apptrail.operators import intervals
from apptrail.schemas import POSITION_SCHEMA
from apptrail.sinks.store import Store
from apptrail.sources.tables import create_local_df
from apptrail.sources.topic import KafkaTopic, StoredTopic
from apptrail.streaming import upcoming
from apptrail.streaming.consumer import (
    COMMITS,
    ConsumerBatch,
    allocate_partition_quotas,
    start_consumer,
)
from apptrail.streaming.counters.running import DAILY_COUNTS, start_running_counts
from apptrail.streaming.deployment import CONSUMER_JOBS, Deployment, DeploymentError
from apptrail.streaming.job import JobSettings
from apptrail.workspace import staged
from tests.comparing import to_multiset, count_scanned_rows
from tests.made_up import blocked, publish_messages, make_messages, make_startup_line


def startups(offsets, partition: int = 0) -> list[dict]:
    return [
        make_messages([make_startup_line()], offset, partition_id=partition)[0]
        for offset in offsets
    ]


def read_commits(spark, settings: JobSettings, *columns: str) -> list[tuple]:
    commits_df = (
        Store(spark, settings.store).read(COMMITS).select("commit_id", *columns)
    )
    return [tuple(row[1:]) for row in sorted(commits_df.collect())]


def consume(spark, settings: JobSettings) -> list[list[int]]:
    """Drain the topic and return the sorted offsets of each batch."""
    batches = []

    def record_batch(batch: ConsumerBatch) -> None:
        batches.append(sorted(row.msg_offset for row in batch.rows.collect()))
        batch.commit({})

    start_consumer(
        spark, settings, Store(spark, settings.store), record_batch, 1
    ).awaitTermination()
    return batches


def test_interval_operations_match_set_operations(spark):
    rng = random.Random(0)
    block_size = intervals.BLOCK_SIZE

    def generate_offsets() -> set[int]:
        starts = (
            rng.choice([-block_size, 2**32]) + rng.randrange(3 * block_size)
            for _ in range(60)
        )
        return {
            start + n for start in starts for n in range(rng.choice([1, 2, 64, 700]))
        }

    def to_intervals(offsets: set[int]):
        rows = (
            {"topic": "t", "partition_id": 0, "msg_offset": n}
            for n in [*offsets, min(offsets)]
        )
        return intervals.to_offset_intervals(
            create_local_df(spark, rows, POSITION_SCHEMA)
        )

    def to_offsets(rows: list[Row]) -> list[int]:
        return sorted(
            n for row in rows for n in range(row.from_offset, row.until_offset)
        )

    included = generate_offsets()
    excluded = generate_offsets()
    remaining_df = intervals.with_remaining_count(
        intervals.merged(to_intervals(included), to_intervals(excluded))
    )
    rows = remaining_df.collect()
    expected = sorted(included - excluded)
    assert to_offsets(rows) == expected
    assert len(rows) == sum(
        n - 1 not in included or n - 1 in excluded or n % block_size == 0
        for n in expected
    )
    counts_df = spark.sql(
        "SELECT 't' AS topic, 0L AS partition_id, 900 AS n_before, 333 AS n_after"
    )
    assert (
        to_offsets(intervals.slice_intervals(remaining_df, counts_df).collect())
        == expected[-900:-333]
    )


@pytest.mark.parametrize(
    ("per_partition", "total", "expected"),
    [
        (None, None, [2, 50, 900]),
        (30, None, [2, 30, 30]),
        (None, 62, [2, 30, 30]),
        (9, 2, [0, 1, 1]),
    ],
)
def test_allocates_partition_quotas_fairly(per_partition, total, expected):
    quotas = allocate_partition_quotas(
        {("t", 0): 2, ("t", 1): 50, ("t", 2): 900}, per_partition, total
    )
    assert [quotas["t", partition] for partition in range(3)] == expected


def test_pending_intervals_are_taken_in_order_and_split_at_batch_boundaries():
    bounds = [(20, 30, "b"), (0, 3, "a"), (5, 6, "a")]
    interval = Row("topic", "partition_id", "from_offset", "until_offset", "files")
    pending = upcoming.PendingIntervals(
        interval("t", 0, start, end, [file]) for start, end, file in bounds
    )
    assert pending.covers({("t", 0): 14, ("t", 1): 0}) and not pending.covers(
        {("t", 1): 1}
    )
    ranges, taken = pending.take({("t", 0): 6, ("t", 1): 0})
    assert ranges == [("t", 0, 0, 22, 6, ["a", "b"])]
    assert [(i["from_offset"], i["until_offset"]) for i in taken] == [
        (0, 3),
        (5, 6),
        (20, 22),
    ]
    assert not pending.covers({("t", 0): 9})
    assert pending.take({("t", 0): 8})[0] == [("t", 0, 22, 30, 8, ["b"])]


@pytest.mark.parametrize(
    ("count", "planned"), [(1, 32), (50_000, 200_000), (10**6, 10**6)]
)
def test_read_ahead_is_bounded_regardless_of_backlog(count, planned):
    key = ("t", 0)
    assert upcoming.plan_read_ahead_counts({key: count}, {key: 10**12}) == {
        key: planned
    }


def test_late_message_is_consumed_before_read_ahead_batches(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(upcoming, "BATCHES_AHEAD", 2)
    settings = replace(settings, drain=False, trigger_seconds=0.5, rate_per_partition=4)
    publish_messages(settings, startups(range(10, 18)))
    batches = []

    def process_batch(batch: ConsumerBatch) -> None:
        if batch.number == 1:
            publish_messages(settings, startups([3]))
        offsets = sorted(row.msg_offset for row in batch.rows.collect())
        batch.commit({})
        batches.append(offsets)

    query = start_consumer(
        spark, settings, Store(spark, settings.store), process_batch, 5
    )
    deadline = time.monotonic() + 120
    while len(batches) < 5 and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    assert batches == [[10, 11], [3, 12], [13, 14], [15, 16], [17]]


def test_batch_cleans_up_staged_files(spark, settings):
    publish_messages(settings, startups(range(3)))
    staged_files = []

    def process_batch(batch: ConsumerBatch) -> None:
        staged_files.extend(staged(batch.rows, "test").inputFiles())
        batch.commit({})

    start_consumer(
        spark, settings, Store(spark, settings.store), process_batch, 1
    ).awaitTermination()
    assert staged_files and not any(
        Folder(spark, file).exists() for file in staged_files
    )


def test_out_of_order_files_are_read_in_offset_order(spark, settings):
    publish_messages(settings, startups(range(20, 40)))
    publish_messages(settings, startups(range(20)))
    settings = replace(settings, max_messages_per_batch=20, rate_per_partition=100)
    assert consume(spark, settings) == [list(range(20)), list(range(20, 40))]
    assert read_commits(spark, settings, "until_offset", "n_unread") == [
        (20, 20),
        (40, 0),
    ]


def test_late_offsets_are_read_exactly_once_after_checkpoint_loss(spark, settings):
    publish_messages(settings, startups([2, 3, 8, 9]))
    assert consume(spark, settings) == [[2, 3, 8, 9]]
    shutil.rmtree(settings.checkpoint)
    publish_messages(settings, startups([0, 1, 3, 4, 7, 10]))
    assert consume(spark, replace(settings, rate_per_partition=3)) == [
        [0, 1, 4],
        [7, 10],
    ]
    assert consume(spark, settings) == []
    # The committed offset rewinds so that it does not skip the unread message at offset 7.
    assert read_commits(spark, settings, "until_offset", "n_unread") == [
        (10, 0),
        (5, 2),
        (11, 0),
    ]


def test_first_batch_scans_only_its_own_payloads(spark, settings):
    backlog_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "'logs' AS topic",
        "0L AS partition_id",
        "id AS msg_offset",
        "binary('x') AS msg_value",
    )
    writer = backlog_df.write.option("parquet.block.row.count.limit", 500)
    writer.parquet(settings.topic.path, "append")
    scan_stats = []

    def fail_after_first_commit(batch: ConsumerBatch) -> None:
        scan_stats.append(
            (count_scanned_rows(batch.rows), len(batch.rows.inputFiles()))
        )
        batch.commit({})
        raise OSError("stopped by the test")

    settings = replace(settings, rate_per_partition=100)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        store = Store(spark, settings.store)
        start_consumer(
            spark, settings, store, fail_after_first_commit, 5
        ).awaitTermination()
    assert scan_stats == [(500, 1)]
    assert read_commits(spark, settings, "until_offset", "n_unread") == [(500, 39_500)]
    assert not list(Path(settings.checkpoint).rglob("*.parquet"))


@pytest.mark.parametrize("file_length", [90, 15], ids=["long files", "short files"])
def test_running_counts_respect_batch_limit(spark, settings, file_length):
    settings = replace(settings, max_messages_per_batch=40)
    for run_start in (0, 90):
        for first_offset in range(run_start, run_start + 90, file_length):
            publish_messages(
                settings, startups(range(first_offset, first_offset + file_length))
            )
        start_running_counts(spark, settings).awaitTermination()
    assert read_commits(spark, settings, "n_messages") == [(40,), (40,), (10,)] * 2
    assert to_multiset(Store(spark, settings.store).read(DAILY_COUNTS)) == to_multiset(
        [("2024-01-01", "Elm", 180)]
    )


def test_processing_time_trigger_does_not_starve_new_partition(spark, settings):
    settings = replace(settings, drain=False, trigger_seconds=0.5, rate_per_partition=4)
    publish_messages(settings, startups(range(6)))
    tokens = []

    def process_batch(batch: ConsumerBatch) -> None:
        if batch.number == 1:
            publish_messages(settings, startups([7], partition=1))
        batch.commit({})
        tokens.append(batch.token)

    query = start_consumer(
        spark, settings, Store(spark, settings.store), process_batch, 5
    )
    deadline = time.monotonic() + 120
    while len(tokens) < 3 and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    assert [token.split("-")[1] for token in tokens] == ["0", "1", "2"]
    assert read_commits(spark, settings, "batch_no", "partition_id", "n_messages") == [
        (1, 0, 2),
        (2, 0, 2),
        (2, 1, 1),
        (3, 0, 2),
        (3, 1, 0),
    ]


def test_refetches_from_kafka_only_with_per_partition_limit(
    spark, settings, monkeypatch
):
    publish_messages(settings, startups(range(3)))
    stored_topic = StoredTopic(settings.topic.path)
    fetch_calls = []

    def fake_fetch(topic: KafkaTopic, spark, ranges):
        fetch_calls.append(topic.range_options(ranges))
        return stored_topic.read(spark)

    # Stub the Kafka broker with a file-backed topic.
    monkeypatch.setattr(
        KafkaTopic, "stream", lambda _, spark, *limits: stored_topic.stream(spark)
    )
    monkeypatch.setattr(KafkaTopic, "fetch", fake_fetch)
    kafka_settings = replace(settings, topic=KafkaTopic("broker:9092", "logs"))
    assert consume(spark, kafka_settings) == [[0, 1, 2]] and not fetch_calls
    publish_messages(settings, startups(range(3, 6)))
    assert consume(spark, replace(kafka_settings, rate_per_partition=2)) == [
        [3, 4],
        [5],
    ]
    first_fetch = [
        json.loads(fetch_calls[0][key])
        for key in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert first_fetch == [{"logs": [0]}, {"logs": {"0": 3}}, {"logs": {"0": 5}}]


def test_failed_job_fails_deployment_and_can_restart_independently(
    spark, settings, tmp_path, monkeypatch
):
    publish_messages(
        settings,
        make_messages(
            [make_startup_line(), make_startup_line(city=None), None, "a\r\nb"]
        ),
    )
    archive_dir = tmp_path / "archive"
    jobs_dir = str(tmp_path / "jobs")
    deployment = Deployment(
        spark,
        settings.topic,
        jobs_dir,
        str(archive_dir),
        rate_per_partition=1,
        drain=True,
    )
    with blocked(archive_dir / "month=202401"):
        replace(deployment, drain=False).run()
    assert not spark.streams.active

    deployment.start(CONSUMER_JOBS[2]).awaitTermination()
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--messages",
        settings.topic.path,
        "--folder",
        jobs_dir,
        "--archive",
        str(archive_dir),
    ]
    cli.main(
        ["deploy", *options, "--rate", "1", "--drain", "--verify", settings.topic.path]
    )
    assert sorted(map(tuple, deployment.positions().collect())) == [
        ("archiver", "logs", 0, 0, 4, 4, 3, None),
        ("counter_all", "logs", 0, 0, 4, 4, 2, 2),
        ("counter_validated", "logs", 0, 0, 4, 4, 1, 1),
    ]

    archiver = replace(deployment, members=CONSUMER_JOBS[2:])
    (part_file,) = archive_dir.rglob("part-*")
    part_file.write_bytes(part_file.read_bytes() + b"b\r\n")
    with pytest.raises(DeploymentError, match="archiver is off by 1 in 202401/01/0000"):
        archiver.verify(settings.topic.read(spark))
    publish_messages(settings, startups([4]))
    with pytest.raises(DeploymentError, match="has not read 1 messages"):
        archiver.verify(settings.topic.read(spark))
