"""Tests that deployment checks detect every mismatch with minimal reads, shuffles and decoding."""

from __future__ import annotations

from dataclasses import replace

import pytest

from apptrail.operators.dispositions import counted_startups
from apptrail.operators.intervals import (
    INTERVALS_SCHEMA,
    overlay_intervals,
    match_intervals,
)
from apptrail.schemas import POSITION_SCHEMA
from apptrail.streaming import deployment
from apptrail.streaming.deployment import CONSUMER_JOBS, Deployment, DeploymentError
from tests.comparing import to_multiset
from tests.made_up import publish_messages, make_messages, make_startup_line


def test_lines_are_compared_only_where_digests_differ(
    spark, settings, tmp_path, monkeypatch
):
    publish_messages(settings, make_messages(["a", "a", "b"]))
    jobs_dir = str(tmp_path / "jobs")
    archive_dir = tmp_path / "archive"
    jobs = Deployment(
        spark, settings.topic, jobs_dir, str(archive_dir), CONSUMER_JOBS[2:], drain=True
    )
    jobs.run()
    with monkeypatch.context() as patch:
        patch.setattr(
            deployment, "_compare", lambda *_: pytest.fail("all lines were shuffled")
        )
        jobs.verify(settings.topic.read(spark))
    (part_file,) = archive_dir.glob("month=202401/day=01/minute=0000/part-*.txt")
    # Deliberately corrupt the file without changing its line count.
    for content in (b"a\r\nb\r\nb\r\n", b"c\r\nc\r\nb\r\n"):
        part_file.write_bytes(content)
        with pytest.raises(
            DeploymentError, match="archiver is off by -?[12] in 202401/01/0000"
        ):
            jobs.verify(settings.topic.read(spark))


def test_totals_are_verified_without_parsing_fast_path_lines(
    spark, settings, tmp_path, monkeypatch
):
    slow_path_lines = [make_startup_line(city="É"), make_startup_line(city=None)]
    publish_messages(
        settings,
        make_messages(
            [make_startup_line(), '{"errorMajor":"x"}'] * 5 + slow_path_lines
        ),
    )
    jobs_dir = str(tmp_path / "jobs")
    archive_dir = str(tmp_path / "archive")
    jobs = Deployment(
        spark,
        settings.topic,
        jobs_dir,
        archive_dir,
        CONSUMER_JOBS[:2],
        None,
        drain=True,
    )
    jobs.run()
    decoded_lines = []

    def spy_counted_startups(lines, profile):
        decoded_lines.extend(row.line for row in lines.select("line").collect())
        return counted_startups(lines, profile)

    monkeypatch.setattr(deployment, "counted_startups", spy_counted_startups)
    jobs.verify(settings.topic.read(spark))
    assert sorted(decoded_lines) == sorted(slow_path_lines)


def test_all_checks_share_one_scan_of_edge_case_messages(spark, settings, tmp_path):
    # Synthetic messages, some deliberately malformed. The first precedes the starting offset.
    multiline_record = make_startup_line().replace(",", ",\r\n")
    edge_cases = [
        None,
        "",
        "a\r\nb\r\n",
        b"\xff",
        make_startup_line(city=None),
        '{"errorMajor":"x"}',
    ]
    messages = make_messages(
        [make_startup_line(), multiline_record, make_startup_line(), *edge_cases], -1
    )
    publish_messages(settings, messages + messages[1:4])
    jobs_dir = str(tmp_path / "jobs")
    archive_dir = str(tmp_path / "archive")
    jobs = Deployment(
        spark,
        settings.topic,
        jobs_dir,
        archive_dir,
        rate_per_partition=None,
        drain=True,
    )
    jobs.run()
    messages_df = settings.topic.read(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    jobs.verify(messages_df.mapInArrow(count_rows, messages_df.schema))
    assert rows_read.value == len(messages) + 3
    with pytest.raises(DeploymentError, match="counter_all is off by 2 in Elm"):
        jobs.verify(messages_df.distinct())


def test_every_unread_message_counts_as_lag(spark, settings, tmp_path):
    jobs_dir = str(tmp_path / "jobs")
    archive_dir = str(tmp_path / "archive")
    jobs = Deployment(
        spark,
        settings.topic,
        jobs_dir,
        archive_dir,
        CONSUMER_JOBS[1:],
        None,
        drain=True,
    )
    jobs.verify(settings.topic.read(spark))
    publish_messages(settings, make_messages(["a"]))
    jobs.run()
    late_messages = make_messages(
        [None, '{"errorMajor":"x"}', "a\r\nb"], partition_id=1
    )
    publish_messages(settings, late_messages + late_messages[:1])
    replace(jobs, members=CONSUMER_JOBS[2:]).run()
    with pytest.raises(
        DeploymentError, match="counter_validated has not read 4 .* partition 1"
    ):
        jobs.verify(settings.topic.read(spark))


def test_single_join_resolves_interval_set_membership(spark):
    intervals_by_set = {
        "a": [(0, 0, 2), (0, 1, 3), (0, 3, 4)],
        "b": [(0, 2, 5), (1, 0, 1)],
        "c": [],
    }
    interval_sets = {
        name: spark.createDataFrame(
            [("logs", *interval) for interval in intervals], INTERVALS_SCHEMA
        )
        for name, intervals in intervals_by_set.items()
    }
    matched = [("logs", 0, n, n < 4, n >= 2, False) for n in (0, 1, 1, 2, 3, 4)]
    matched.append(("logs", 1, 0, False, True, False))
    unmatched = [
        ("logs", 0, 5),
        ("logs", 1, 1),
        ("other", 0, 1),
        (None, 0, 1),
        ("logs", 0, None),
    ]
    expected = matched + [(*position, None, None, None) for position in unmatched]
    messages_df = spark.createDataFrame([row[:3] for row in expected], POSITION_SCHEMA)
    assert (
        overlay_intervals(interval_sets).filter("from_offset = 2").first().until_offset
        == 4
    )
    assert to_multiset(
        match_intervals(
            messages_df, overlay_intervals(interval_sets), list(interval_sets)
        )
    ) == to_multiset(expected)
