"""Tests that per-message decoding cost stays low for any line content or partition count."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.operators import records
from apptrail.operators.dispositions import (
    UNFILTERED,
    counted_startups,
    with_fast_path_disposition,
)
from apptrail.schemas import STARTUP
from apptrail.sinks.store import Store
from apptrail.sources.tables import create_local_df
from apptrail.streaming import deployment
from apptrail.streaming.consumer import ConsumerBatch, start_consumer
from apptrail.streaming.counters.running import UPDATES, start_running_counts
from apptrail.streaming.deployment import CONSUMER_JOBS, Deployment, DeploymentError
from tests.comparing import to_multiset
from tests.made_up import publish_messages, make_messages, make_startup_line
from tests.test_plain_records import generate_corrupted_lines


def make_lines_df(spark, lines: list[str | None]) -> DataFrame:
    rows = ({"n": n, "line": line} for n, line in enumerate(lines))
    return create_local_df(spark, rows, "n int, line string")


def get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_deployment_decodes_once_to_verify_both_counters(
    spark, settings, tmp_path, monkeypatch
):
    publish_messages(
        settings,
        make_messages([make_startup_line(), make_startup_line(city=None), "junk"]),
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
    decode_calls = []

    def spy_counted_startups(lines, profile):
        decode_calls.append(profile)
        return counted_startups(lines, profile)

    monkeypatch.setattr(deployment, "counted_startups", spy_counted_startups)
    messages_df = settings.topic.read(spark)
    jobs.verify(messages_df)
    assert len(decode_calls) == 1
    for member in jobs.members:
        with pytest.raises(
            DeploymentError, match=f"{member.group} is off by 1 in .*Elm"
        ):
            replace(jobs, members=[member]).verify(messages_df.filter("msg_offset > 0"))


def test_fast_path_accepts_valid_escapes_in_other_record_kinds(spark):
    lines = [
        '{"currentPage":"\\u00e9"}',
        '{"currentPage":"\\u00g9"}',
        '{"a":"\\"errorMajor\\":"}',
    ]
    actual_df = with_fast_path_disposition(
        make_lines_df(spark, lines), UNFILTERED
    ).select("n", "reason")
    assert to_multiset(actual_df) == to_multiset(
        [(0, "other_kind"), (1, None), (2, None)]
    )


def test_decode_skips_parser_for_fast_path_lines(spark, monkeypatch):
    slow_path_lines = [make_startup_line(city="É"), make_startup_line(extra=1)]
    parsed_lines = []
    original_with_fields = records.with_fields

    def spy_with_fields(lines, kinds):
        parsed_lines.extend(
            row.line for row in lines.filter("line IS NOT NULL").collect()
        )
        return original_with_fields(lines, kinds)

    monkeypatch.setattr(records, "with_fields", spy_with_fields)
    startups_df = counted_startups(
        make_lines_df(spark, [make_startup_line()] * 3 + slow_path_lines)
    )
    assert to_multiset(startups_df.select("city")) == to_multiset(
        [("Elm",)] * 3 + [("É",)]
    )
    assert sorted(parsed_lines) == sorted(slow_path_lines)


def test_decode_matches_full_parser(spark):
    lines_df = make_lines_df(spark, [None, "", *generate_corrupted_lines()])
    expected_df = records.with_fields(lines_df, [STARTUP]).filter(
        records.decodes_as(STARTUP)
    )
    actual_df = records.decode(lines_df, STARTUP)
    assert sorted(actual_df.collect()) == sorted(
        expected_df.select("n", "line", *STARTUP.columns).collect()
    )


def test_feed_includes_every_trigger_with_many_partitions(spark, settings):
    # Each batch reads two messages per partition, at offsets near a block boundary.
    messages = [
        message
        for n in range(20)
        for message in make_messages(
            [make_startup_line()] * 8, 4096 * n + 4091, partition_id=n
        )
    ]
    publish_messages(settings, messages)
    limited_settings = replace(settings, max_messages_per_batch=40)
    start_running_counts(
        spark, limited_settings, publish_updates=True
    ).awaitTermination()
    feed_df = (
        Store(spark, settings.store).read(UPDATES).select("trigger_no", "click_count")
    )
    assert to_multiset(feed_df) == to_multiset([(n, 40 * n) for n in range(1, 5)])


def test_batch_filter_does_not_enumerate_every_partition(spark, settings):
    def make_positions(partition: int, *relative_offsets: int) -> list[tuple[int, int]]:
        return [(partition, partition**2 + offset) for offset in relative_offsets]

    for partition in range(40):
        publish_messages(
            settings, make_messages(["x"] * 3, partition**2, partition_id=partition)
        )
    batches, predicate_counts = [], []

    def record_batch(batch: ConsumerBatch) -> None:
        batches.append(
            sorted(batch.rows.select("partition_id", "msg_offset").collect())
        )
        predicate_counts.append(
            len(re.findall(r"msg_offset#\d+L >= \d", get_optimized_plan(batch.rows)))
        )
        batch.commit({})

    limited_settings = replace(settings, rate_per_partition=2)
    start_consumer(
        spark, limited_settings, Store(spark, settings.store), record_batch, 1
    ).awaitTermination()
    assert batches == [
        [
            position
            for partition in range(40)
            for position in make_positions(partition, *relative_offsets)
        ]
        for relative_offsets in ((0, 1), (2,))
    ]
    assert 0 < max(predicate_counts) <= 16


def test_non_object_lines_are_filtered_before_parsing(spark, monkeypatch):
    valid_lines = [make_startup_line(), " {\n}", '{"a":1} and more']
    # Deliberately malformed: truncated, incorrectly quoted, or not a JSON object.
    malformed_lines = [
        make_startup_line()[:-1],
        "{'city':'Elm'}",
        "ping",
        '[{"a":1}]',
        "",
    ]
    lines_df = make_lines_df(spark, valid_lines + malformed_lines)
    well_formed_df = records.with_json_entries(lines_df).filter(
        records.is_well_formed()
    )
    assert to_multiset(well_formed_df.select("line")) == to_multiset(
        [(line,) for line in valid_lines]
    )
    monkeypatch.setattr(
        F, "from_json", lambda col, *_: F.create_map(F.lit("given"), col)
    )
    parser_input_df = (
        records.with_json_entries(lines_df)
        .selectExpr("json_values[0] AS line")
        .dropna()
    )
    assert to_multiset(parser_input_df) == to_multiset(
        [(line,) for line in valid_lines]
    )
