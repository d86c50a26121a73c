"""Test that read-ahead drains a backlog in fewer scans without changing batches or commits."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from apptrail.folders import Folder
from apptrail.sinks import store as store_module
from apptrail.sinks.job_tables import COUNTER_TOTALS, OFFSETS
from apptrail.sinks.store import STEP, Store, Table
from apptrail.sources.topic import StoredTopic
from apptrail.streaming import consumer, upcoming
from apptrail.streaming.consumer import COMMITS
from apptrail.streaming.counters import online, paced
from apptrail.streaming.counters.running import (
    DAILY_COUNTS,
    UPDATES,
    start_running_counts,
)
from apptrail.streaming.deployment import Deployment
from tests.comparing import to_multiset
from tests.made_up import publish_messages, make_messages, make_startup_line


@pytest.fixture
def scans(monkeypatch) -> list[int]:
    """Record the number of messages requested by each topic scan."""
    scan_sizes, original_fetch = [], StoredTopic.fetch

    def fetch_spy(topic: StoredTopic, spark, ranges):
        scan_sizes.append(sum(offset_range.n_messages for offset_range in ranges))
        return original_fetch(topic, spark, ranges)

    monkeypatch.setattr(StoredTopic, "fetch", fetch_spy)
    return scan_sizes


def fail_before_commit(patch: pytest.MonkeyPatch, commit_number: int) -> None:
    original_move_to = Folder.move_to

    def move_or_fail(folder: Folder, target: Folder) -> None:
        if target.path.endswith(f"/reached-{commit_number}"):
            raise OSError("the file system went away")
        original_move_to(folder, target)

    patch.setattr(Folder, "move_to", move_or_fail)


def test_uncommitted_steps_stay_invisible_after_failure(spark, tmp_path, monkeypatch):
    table = Table("values", "name string, value bigint", key=("name",), partition="0")

    def commit_steps(store: Store, token: str, *names: str) -> None:
        rows = [
            {"name": name, "value": step, STEP: step} for step, name in enumerate(names)
        ]
        store.commit(token, {table: rows}, steps=len(names))

    store = Store(spark, str(tmp_path), max_parts=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, 3)
        commit_steps(store, "first", *"aaab")
    reopened_store = Store(spark, str(tmp_path), max_parts=1)
    assert (
        to_multiset(store.read(table))
        == to_multiset(reopened_store.read(table))
        == to_multiset([("a", 1)])
    )
    commit_steps(reopened_store, "second", *"ccc")
    assert to_multiset(Store(spark, str(tmp_path)).read(table)) == to_multiset(
        [("a", 1), ("c", 2)]
    )


def test_batches_sharing_a_scan_are_committed_individually(
    spark, settings, scans, monkeypatch
):
    publish_messages(
        settings, make_messages([make_startup_line(), "junk"] * 20, first_offset=4080)
    )
    publish_messages(
        settings, make_messages([make_startup_line(city="Oak")] * 3, partition_id=1)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_before_commit(patch, 6)
        paced.start_paced_consumer(
            spark, settings, rate_per_partition=0.4
        ).awaitTermination()
    store = Store(spark, settings.store)
    assert to_multiset(store.read(OFFSETS)) == to_multiset(
        [("logs", 0, 4090), ("logs", 1, 3)]
    )
    assert to_multiset(store.read(COUNTER_TOTALS)) == to_multiset(
        [("2024-01-01_Elm", 5), ("2024-01-01_Oak", 3)]
    )

    paced.start_paced_consumer(
        spark, settings, rate_per_partition=0.4
    ).awaitTermination()
    assert scans == [4, 39, 2, 28]
    store = Store(spark, settings.store)
    commit_columns = (
        "commit_id",
        "batch_no",
        "until_offset",
        "n_messages",
        "n_startups",
        "n_unread",
    )
    assert to_multiset(
        store.read(COMMITS).filter("partition_id = 0").select(*commit_columns)
    ) == to_multiset(
        [(2 * n - 1, n, 4080 + 2 * n, 2, 1, 40 - 2 * n) for n in range(1, 21)]
    )
    assert to_multiset(store.read(COUNTER_TOTALS)) == to_multiset(
        [("2024-01-01_Elm", 20), ("2024-01-01_Oak", 3)]
    )
    quarantined_df = store.read(online.QUARANTINE).select("msg_offset")
    assert to_multiset(quarantined_df) == to_multiset(
        [(offset,) for offset in range(4081, 4120, 2)]
    )


def test_read_ahead_is_bounded_and_skips_consumed_offsets(
    spark, settings, scans, monkeypatch
):
    monkeypatch.setattr(consumer, "MESSAGES_AHEAD", 3)
    monkeypatch.setattr(upcoming, "BATCHES_AHEAD", 1)
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    messages = make_messages([make_startup_line()] * 14)
    publish_messages(settings, messages[1::2])
    online.start_counter(spark, settings).awaitTermination()
    publish_messages(settings, messages)
    limited_settings = replace(settings, max_messages_per_batch=1, read_ahead=4)
    online.start_counter(spark, limited_settings).awaitTermination()
    assert scans == [7, 1, 2, 2, 2]
    assert to_multiset(
        Store(spark, settings.store).read(COUNTER_TOTALS)
    ) == to_multiset([("2024-01-01_Elm", 14)])


def test_both_deployment_counters_read_ahead(spark, settings, scans, tmp_path):
    publish_messages(
        settings,
        make_messages([make_startup_line(), make_startup_line(city=None), None] * 20),
    )
    jobs_dir = str(tmp_path / "jobs")
    archive_dir = str(tmp_path / "archive")
    deployment = Deployment(
        spark, settings.topic, jobs_dir, archive_dir, rate_per_partition=1, drain=True
    )
    deployment.run()
    assert sorted(scans) == [3, 5, 55, 57, 60]
    deployment.verify(settings.topic.read(spark))
    assert sorted(map(tuple, deployment.positions().collect())) == [
        ("archiver", "logs", 0, 0, 60, 60, 40, None),
        ("counter_all", "logs", 0, 0, 60, 60, 40, 20),
        ("counter_validated", "logs", 0, 0, 60, 60, 20, 12),
    ]


def test_running_counts_respect_batch_limit_with_read_ahead(spark, settings, scans):
    publish_messages(settings, make_messages([make_startup_line()] * 50))
    limited_settings = replace(settings, max_messages_per_batch=4, read_ahead=30)
    start_running_counts(spark, limited_settings).awaitTermination()
    assert scans == [4, 28, 18]
    store = Store(spark, settings.store)
    assert to_multiset(store.read(COMMITS).select("n_messages")) == to_multiset(
        [(4,)] * 12 + [(2,)]
    )
    assert to_multiset(store.read(DAILY_COUNTS)) == to_multiset(
        [("2024-01-01", "Elm", 50)]
    )


@pytest.mark.parametrize(
    ("read_ahead", "expected_scans"), [(0, [2] * 4), (4, [2, 4, 2])]
)
def test_update_feed_includes_every_trigger_regardless_of_read_ahead(
    spark, settings, scans, read_ahead, expected_scans
):
    cities = ["Elm", "Oak", "Elm", "Elm", "Oak", "Elm", None, "Ash"]
    publish_messages(
        settings, make_messages([make_startup_line(city=city) for city in cities])
    )
    limited_settings = replace(
        settings, max_messages_per_batch=2, read_ahead=read_ahead
    )
    start_running_counts(
        spark, limited_settings, publish_updates=True
    ).awaitTermination()
    assert scans == expected_scans
    assert to_multiset(
        Store(spark, settings.store).read(UPDATES).drop("day")
    ) == to_multiset(
        [
            (1, "Elm", 1),
            (1, "Oak", 1),
            (2, "Elm", 3),
            (3, "Elm", 4),
            (3, "Oak", 2),
            (4, "Ash", 1),
        ]
    )
