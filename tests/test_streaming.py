"""Test that streaming results are unaffected by batch boundaries, restarts and crashes."""

from __future__ import annotations

import json
import random
import re
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from apptrail.operators.dispositions import (
    UNFILTERED,
    VALIDATED,
    count_by_day_and_city,
    counted_startups,
)
from apptrail.operators.offsets import (
    POSITIONS_SCHEMA,
    get_group_positions,
    filter_unread,
)
from apptrail.operators.totals import cells_to_totals
from apptrail.sinks.job_tables import COUNTER_TOTALS, OFFSETS
from apptrail.sinks.store import Store
from apptrail.sources.archive import read_archive
from apptrail.sources.tables import read_table
from apptrail.sources.text import stream_text_lines
from apptrail.sources.topic import (
    KafkaTopic,
    from_kafka_columns,
    compute_max_batch_size,
)
from apptrail.streaming.counters import (
    cell_sync,
    day_close,
    deduplicated,
    online,
    paced,
    running,
    trending,
)
from apptrail.streaming.errors import launch_failures, spikes
from apptrail.streaming.ingest import archiver, health, routing
from apptrail.streaming.job import JobSettings
from apptrail.streaming.users import newcomers, sessions
from tests.comparing import SPECS, assert_matches_spec, to_multiset, connect_duckdb
from tests.made_up import (
    HOUR_MS,
    MINUTE_MS,
    NEW_YEAR_MS,
    timestamp_from_ms,
    generate_edge_case_tables,
    blocked,
    publish_messages,
    make_messages,
    make_startup_line,
)


def simulate_crash_before_ack(settings: JobSettings) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and ack."""
    commits_dir = Path(settings.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_reordering_and_crash(spark, settings: JobSettings, start_job) -> None:
    """Run a job on three batches of out-of-order edge-case messages, crashing after the second."""
    messages = generate_edge_case_tables(seed=1)["log_messages"]
    random.Random(5).shuffle(messages)
    publish_messages(settings, messages[:500])
    publish_messages(settings, messages[500:1000])
    start_job(spark, settings).awaitTermination()
    simulate_crash_before_ack(settings)
    publish_messages(settings, messages[1000:])
    start_job(spark, settings).awaitTermination()


def stored(spark, settings: JobSettings, table):
    return Store(spark, settings.store).read(table)


@pytest.mark.parametrize(
    ("name", "start", "table"),
    [
        ("bounded_intake_counts", running.start_running_counts, running.DAILY_COUNTS),
        (
            "stream_deduplicated_counts",
            deduplicated.start_deduplicated_counts,
            deduplicated.DEDUPLICATED_COUNTS,
        ),
        (
            "stream_trending_cities",
            trending.start_trending_cities,
            trending.TRENDING_CITIES,
        ),
        ("stream_day_close", day_close.start_day_close, day_close.DAY_REPORT),
        ("stream_user_sessions", sessions.start_user_sessions, sessions.USER_SESSIONS),
        (
            "stream_launch_failures",
            launch_failures.start_launch_failures,
            launch_failures.LAUNCH_FAILURES,
        ),
        (
            "stream_error_spike_alerts",
            spikes.start_error_spike_alerts,
            spikes.ERROR_SPIKES,
        ),
        ("stream_ingest_health", health.start_ingest_health, health.INGEST_HEALTH),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_results_match_spec_after_restart_and_replay(
    spark, settings, awkward_dir, name, start, table
):
    run_with_reordering_and_crash(spark, settings, start)
    assert_matches_spec(stored(spark, settings, table), name, awkward_dir)


def test_detects_duplicates_across_batches_with_same_timestamp(
    spark, settings, monkeypatch
):
    start_job = deduplicated.start_deduplicated_counts
    publish_messages(settings, make_messages([make_startup_line()]))
    start_job(spark, settings).awaitTermination()
    publish_messages(
        settings,
        make_messages(
            [make_startup_line(), make_startup_line(userId="u2")], first_offset=1
        ),
    )

    def fail_commit(*args, **kwargs) -> None:
        raise OSError("the file system went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", fail_commit)
        start_job(spark, settings).awaitTermination()
    # The second batch is planned but uncommitted. Overwrite its timestamp with the first batch's.
    first_log, second_log = (
        Path(settings.checkpoint, "offsets", batch_id) for batch_id in "01"
    )
    timestamp_re = re.compile(r'"batchTimestampMs":\d+')
    second_log.write_text(
        timestamp_re.sub(
            timestamp_re.search(first_log.read_text())[0], second_log.read_text()
        )
    )
    second_log.with_name(".1.crc").unlink(missing_ok=True)
    start_job(spark, settings).awaitTermination()

    counts = stored(spark, settings, deduplicated.DEDUPLICATED_COUNTS).collect()
    assert [(row.click_count, row.n_resent) for row in counts] == [(2, 1)]


def test_duplicate_counts_accumulate_across_batches_without_python_worker(
    spark, settings, capsys
):
    unique_line, repeated_line, late_resend_line = (
        make_startup_line(userId=user) for user in ("u1", "u2", "u3")
    )
    for batch_id, lines in enumerate(
        [
            [unique_line, repeated_line, repeated_line, late_resend_line],
            [repeated_line],
            [late_resend_line, repeated_line],
            [repeated_line],
        ]
    ):
        publish_messages(settings, make_messages(lines, first_offset=10 * batch_id))
    query = deduplicated.start_deduplicated_counts(spark, settings)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan
    counts = stored(spark, settings, deduplicated.DEDUPLICATED_COUNTS).collect()
    assert [(row.click_count, row.n_resent) for row in counts] == [(3, 5)]
    resent_rows = stored(spark, settings, deduplicated.RESENT_STARTUPS).collect()
    resends_by_user = {
        json.loads(row.startup)["user_id"]: row.n_resent for row in resent_rows
    }
    assert resends_by_user == {"u2": 4, "u3": 1}


def test_new_user_state_persists_across_restarts(spark, settings, awkward_dir):
    history_df = read_table(spark, awkward_dir, "startup_logs")
    run_with_reordering_and_crash(
        spark, settings, partial(newcomers.start_new_users, history=history_df)
    )
    assert_matches_spec(
        stored(spark, settings, newcomers.NEW_USERS), "stream_new_users", awkward_dir
    )


def test_routing_writes_each_message_exactly_once(spark, settings, awkward_dir):
    run_with_reordering_and_crash(spark, settings, routing.start_routing)
    routed_df = routing.read_routed(spark, settings.store)
    assert_matches_spec(routed_df.drop("msg_value"), "log_kind_routing", awkward_dir)
    source_df = read_table(spark, awkward_dir, "log_messages")
    assert to_multiset(routed_df.select("msg_value")) == to_multiset(
        source_df.select("msg_value")
    )


@pytest.mark.parametrize(
    ("name", "profile"),
    [("city_counter_job", UNFILTERED), ("validated_city_counter_job", VALIDATED)],
)
def test_counter_persists_totals_offsets_and_quarantined_records(
    spark, settings, awkward_dir, name, profile
):
    positions_df = get_group_positions(read_table(spark, awkward_dir, "offset_commits"))
    cells_df = read_table(spark, awkward_dir, "counter_cells")
    start_job = partial(
        online.start_counter, profile=profile, positions=positions_df, cells=cells_df
    )
    run_with_reordering_and_crash(spark, settings, start_job)

    assert_matches_spec(stored(spark, settings, COUNTER_TOTALS), name, awkward_dir)
    conn = connect_duckdb(awkward_dir)
    conn.execute(f"CREATE TABLE ranges AS {SPECS['consumed_offset_ranges']}")
    conn.execute(f"CREATE TABLE labels AS {SPECS['bad_record_quarantine']}")
    expected_offsets = conn.sql("SELECT topic, partition_id, until_offset FROM ranges")
    assert to_multiset(stored(spark, settings, OFFSETS)) == to_multiset(
        expected_offsets.fetchall()
    )
    expected_quarantine = conn.sql(
        f"""SELECT topic, partition_id, msg_offset, label_{profile.name} AS reason, msg_value
        FROM labels NATURAL JOIN log_messages NATURAL JOIN ranges
        WHERE msg_offset >= from_offset AND reason NOT IN ('counted', 'other_kind')"""
    )
    assert to_multiset(stored(spark, settings, online.QUARANTINE)) == to_multiset(
        expected_quarantine.fetchall()
    )


def test_cell_sync_updates_both_counters_and_preserves_unrelated_cells(
    spark, settings, awkward_dir
):
    cells_df = read_table(spark, awkward_dir, "counter_cells")
    positions_df = get_group_positions(read_table(spark, awkward_dir, "offset_commits"))
    run_with_reordering_and_crash(
        spark,
        settings,
        partial(cell_sync.start_cell_sync, positions=positions_df, cells=cells_df),
    )
    published_df = stored(spark, settings, cell_sync.CELLS)
    published_df = published_df.withColumns(
        {name: published_df[name].cast("string") for name in cell_sync.CELLS.key}
    )
    assert_matches_spec(
        cells_to_totals(published_df, UNFILTERED.layout),
        "city_counter_job",
        awkward_dir,
    )
    assert_matches_spec(
        cells_to_totals(published_df, VALIDATED.layout),
        "validated_city_counter_job",
        awkward_dir,
    )
    unrelated_filter = "col_family NOT IN ('info', 'StatisticData')"
    assert to_multiset(published_df.filter(unrelated_filter)) == to_multiset(
        cells_df.filter(unrelated_filter).select(published_df.columns)
    )


def test_cell_value_wraps_around_on_overflow(spark, settings):
    max_value_rows = [
        ("Elm_2024-01-01", "info", "count", bytes.fromhex("7FFFFFFFFFFFFFFF"))
    ]
    publish_messages(settings, make_messages([make_startup_line()] * 2))
    cells_df = spark.createDataFrame(max_value_rows, cell_sync.CELLS.columns)
    cell_sync.start_cell_sync(spark, settings, cells=cells_df).awaitTermination()
    values_df = stored(spark, settings, cell_sync.CELLS).selectExpr("hex(cell_value)")
    assert to_multiset(values_df) == to_multiset(
        [("8000000000000001",), ("0000000000000002",)]
    )


def test_rate_limited_consumer_commits_all_partitions_after_each_batch(
    spark, settings, monkeypatch
):
    consumed_messages = [
        message | {"partition_id": 1} for message in make_messages(["read already"])
    ]
    publish_messages(
        settings,
        make_messages([make_startup_line(), "junk"] * 3, first_offset=10)
        + consumed_messages,
    )
    commits_df = spark.createDataFrame(
        [(7, "g1", "logs", 0, 11), (8, "g1", "logs", 1, 5)]
    )
    commits_df = commits_df.toDF(
        "commit_id", "group_id", "topic", "partition_id", "until_offset"
    )
    commits_df = commits_df.selectExpr("*", "timestamp_millis(0) AS committed_at")
    start_job = partial(
        paced.start_paced_consumer, commits=commits_df, rate_per_partition=0.4
    )
    original_commit = Store.commit

    def fail_at_second_step(store: Store, token: str, *args, **kwargs) -> None:
        if token == "step-2":
            raise OSError("the file system went away")
        original_commit(store, token, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", fail_at_second_step)
        start_job(spark, settings).awaitTermination()
    start_job(spark, settings).awaitTermination()

    published_df = (
        stored(spark, settings, paced.COMMITS)
        .filter("batch_no IS NOT NULL")
        .orderBy("commit_id")
    )
    columns = ["commit_id", "batch_no", "partition_id", "until_offset"]
    columns += ["n_messages", "n_startups", "n_unread"]
    assert list(map(tuple, published_df.select(*columns).collect())) == [
        (9, 1, 0, 13, 2, 1, 3),
        (10, 1, 1, 5, 0, 0, 0),
        (11, 2, 0, 15, 2, 1, 1),
        (12, 2, 1, 5, 0, 0, 0),
        (13, 3, 0, 16, 1, 0, 0),
        (14, 3, 1, 5, 0, 0, 0),
    ]
    assert to_multiset(stored(spark, settings, COUNTER_TOTALS)) == to_multiset(
        [("2024-01-01_Elm", 2)]
    )
    assert filter_unread(
        settings.topic.read(spark), get_group_positions(published_df)
    ).isEmpty()


def test_counter_resumes_from_stored_offsets_after_checkpoint_loss(spark, settings):
    positions_df = spark.createDataFrame([("logs", 0, 1)], POSITIONS_SCHEMA)
    publish_messages(settings, make_messages([make_startup_line()] * 3))
    online.start_counter(spark, settings, positions=positions_df).awaitTermination()
    shutil.rmtree(settings.checkpoint)
    publish_messages(
        settings, make_messages([make_startup_line(), "heartbeat"], first_offset=3)
    )
    online.start_counter(spark, settings, positions=positions_df).awaitTermination()

    assert to_multiset(stored(spark, settings, COUNTER_TOTALS)) == to_multiset(
        [("2024-01-01_Elm", 3)]
    )
    assert to_multiset(stored(spark, settings, OFFSETS)) == to_multiset(
        [("logs", 0, 5)]
    )


@pytest.mark.parametrize("lost", ["store", "checkpoint"])
def test_restart_fails_if_store_or_checkpoint_is_missing(spark, settings, lost):
    publish_messages(settings, make_messages([make_startup_line()]))
    day_close.start_day_close(spark, settings).awaitTermination()
    shutil.rmtree(getattr(settings, lost))
    with pytest.raises(ValueError, match="checkpoint"):
        day_close.start_day_close(spark, settings)


def test_counter_consumes_new_messages_with_processing_time_trigger(spark, settings):
    query = online.start_counter(
        spark, replace(settings, drain=False, trigger_seconds=0.1)
    )
    try:
        for total in (1, 2):
            publish_messages(
                settings, make_messages([make_startup_line()], first_offset=total)
            )
            query.processAllAvailable()
            assert to_multiset(stored(spark, settings, COUNTER_TOTALS)) == to_multiset(
                [("2024-01-01_Elm", total)]
            )
    finally:
        query.stop()


def test_jobs_use_their_default_trigger_intervals(spark, settings, tmp_path):
    jobs_by_interval = {
        3000: partial(online.start_counter, profile=UNFILTERED),
        5000: partial(online.start_counter, profile=VALIDATED),
        6000: partial(archiver.start_archiver, archive_root=str(tmp_path / "archive")),
    }
    for interval_ms, start_job in jobs_by_interval.items():
        query = start_job(spark, replace(settings, drain=False))
        query.stop()
        assert query._jsq.streamingQuery().trigger().intervalMs() == interval_ms


def test_archiver_writes_each_message_exactly_once(
    spark, settings, awkward_dir, tmp_path
):
    root = str(tmp_path / "archive")
    start_job = partial(
        archiver.start_archiver,
        archive_root=root,
        positions=get_group_positions(read_table(spark, awkward_dir, "offset_commits")),
        stored_lines=read_table(spark, awkward_dir, "archive_lines"),
    )
    run_with_reordering_and_crash(spark, settings, start_job)
    assert_matches_spec(read_archive(spark, root), "raw_archive_job", awkward_dir)


def test_archiver_resumes_interrupted_file_move(spark, settings, tmp_path):
    root = tmp_path / "archive"
    month_end_ms = NEW_YEAR_MS + 31 * 24 * HOUR_MS
    publish_messages(
        settings,
        make_messages(["january"], arrived_at=timestamp_from_ms(month_end_ms - 1))
        + make_messages(
            ["février"], first_offset=1, arrived_at=timestamp_from_ms(month_end_ms)
        ),
    )
    with blocked(root / "month=202402"):
        archiver.start_archiver(spark, settings, str(root)).awaitTermination()
    archiver.start_archiver(spark, settings, str(root)).awaitTermination()

    files = {
        str(f.parent.relative_to(root)): f.read_bytes() for f in root.rglob("part-*")
    }
    assert files == {
        "month=202401/day=31/minute=2359": b"january\r\n",
        "month=202402/day=01/minute=0000": "février\r\n".encode(),
    }
    assert read_archive(spark, str(root)).count() == 2


def test_archiver_appends_to_minute_partition_across_file_rollovers(
    spark, settings, tmp_path
):
    for n in range(3):
        arrived_at = timestamp_from_ms(NEW_YEAR_MS + 5 * MINUTE_MS + 7000 * n)
        publish_messages(
            settings,
            make_messages([f"line {n}"], first_offset=n, arrived_at=arrived_at),
        )
    root = str(tmp_path / "archive")
    settings = replace(settings, max_messages_per_batch=1)
    archiver.start_archiver(
        spark, settings, root, zone="Asia/Shanghai"
    ).awaitTermination()
    assert len(list(Path(root).rglob("part-*"))) == 3
    assert to_multiset(read_archive(spark, root)) == to_multiset(
        ("202401/01/0805", f"line {n}") for n in range(3)
    )


def test_late_event_merges_adjacent_sessions(spark, settings):
    def publish_startup_at(minute: int) -> None:
        line = make_startup_line(startTimeInMs=NEW_YEAR_MS + minute * MINUTE_MS)
        publish_messages(settings, make_messages([line], first_offset=minute + 30))

    for minute in (0, 60, 30, -30):
        publish_startup_at(minute)
    sessions.start_user_sessions(spark, settings).awaitTermination()
    merged_session = (
        "a",
        "u1",
        NEW_YEAR_MS - 30 * MINUTE_MS,
        NEW_YEAR_MS + HOUR_MS,
        4,
        0,
        0,
    )
    assert to_multiset(stored(spark, settings, sessions.USER_SESSIONS)) == to_multiset(
        [merged_session]
    )


def test_startups_arriving_after_day_close_become_corrections(spark, settings):
    cutoff_ms = NEW_YEAR_MS + 25 * HOUR_MS
    publish_messages(
        settings,
        make_messages(
            [make_startup_line()], arrived_at=timestamp_from_ms(cutoff_ms, micros=-1)
        )
        + make_messages(
            [make_startup_line()],
            first_offset=1,
            arrived_at=timestamp_from_ms(cutoff_ms),
        ),
    )
    day_close.start_day_close(spark, settings).awaitTermination()
    assert to_multiset(stored(spark, settings, day_close.DAY_REPORT)) == to_multiset(
        [("2024-01-01", "Elm", 1, 1)]
    )
    corrections_df = stored(spark, settings, day_close.CORRECTIONS)
    assert to_multiset(corrections_df) == to_multiset(
        [("logs", 0, 1, "2024-01-01", "Elm", 0)]
    )


def count_ingested_messages(spark, settings: JobSettings) -> int:
    return (
        stored(spark, settings, health.INGEST_HEALTH)
        .groupBy()
        .sum("n_messages")
        .first()[0]
    )


@pytest.mark.parametrize("file_length", [90, 15], ids=["long files", "short files"])
def test_batches_do_not_exceed_max_batch_size(spark, settings, file_length):
    max_batch_size = compute_max_batch_size(
        rate_per_partition=8, trigger_seconds=5, partitions=1
    )
    settings = replace(settings, max_messages_per_batch=max_batch_size)
    batch_sizes = []
    for run_start in (0, 90):
        for first_offset in range(run_start, run_start + 90, file_length):
            publish_messages(
                settings,
                make_messages([make_startup_line()] * file_length, first_offset),
            )
        query = health.start_ingest_health(spark, settings)
        query.awaitTermination()
        batch_sizes += [progress.numInputRows for progress in query.recentProgress]
    assert max(batch_sizes) <= 40
    assert sum(batch_sizes) == count_ingested_messages(spark, settings) == 180


def test_max_batch_size_applies_with_processing_time_trigger(spark, settings):
    settings = replace(
        settings, drain=False, trigger_seconds=0.1, max_messages_per_batch=40
    )
    query = health.start_ingest_health(spark, settings)
    try:
        publish_messages(settings, make_messages([make_startup_line()] * 90))
        for active_query in sorted(
            spark.streams.active, key=lambda q: q.id == query.id
        ):
            active_query.processAllAvailable()
        batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    finally:
        query.stop()
    assert 0 < max(batch_sizes) <= 40
    assert count_ingested_messages(spark, settings) == 90


def test_ingestion_failure_propagates_to_job(spark, settings):
    settings = replace(
        settings, drain=False, trigger_seconds=0.1, max_messages_per_batch=40
    )
    query = health.start_ingest_health(spark, settings)
    # Write a corrupt Parquet file to force an ingestion failure.
    Path(settings.topic.path, "0.parquet").write_bytes(b"not Parquet at all")
    with pytest.raises(StreamingQueryException, match="0.parquet"):
        query.awaitTermination(120)
    assert query.exception() is not None and not query.isActive


@pytest.mark.parametrize("limits", [(None, 2), (2, None)])
def test_checkpoint_rejects_switch_between_file_and_segment_sources(
    spark, settings, limits
):
    publish_messages(settings, make_messages([make_startup_line()] * 3))
    initial_settings, restart_settings = (
        replace(settings, max_messages_per_batch=limit) for limit in limits
    )
    routing.start_routing(spark, initial_settings).awaitTermination()
    with pytest.raises(ValueError, match="checkpoint"):
        routing.start_routing(spark, restart_settings)


def test_source_table_can_be_a_parquet_directory(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "log_messages")
    messages_df.repartition(3).write.parquet(str(tmp_path / "log_messages.parquet"))
    result_df = health.stream_ingest_health(spark, str(tmp_path))
    assert_matches_spec(result_df, "stream_ingest_health", awkward_dir)


def test_live_updates_emit_only_changes_and_converge_to_totals(spark, awkward_dir):
    updates = sorted(running.live_counter_updates(spark, awkward_dir, 500).collect())
    totals = {}
    for _, day, city, click_count in updates:
        assert click_count > totals.get((day, city), 0)
        totals[day, city] = click_count
    assert len({row.trigger_no for row in updates}) >= 3
    expected = (
        connect_duckdb(awkward_dir).sql(SPECS["bounded_intake_counts"]).fetchall()
    )
    assert to_multiset((*key, total) for key, total in totals.items()) == to_multiset(
        expected
    )


def test_count_transforms_support_text_file_streams(spark, tmp_path):
    (tmp_path / "app.log").write_text(
        f"{make_startup_line()}\nheartbeat\n{make_startup_line()}\n"
    )
    counts_df = count_by_day_and_city(
        counted_startups(stream_text_lines(spark, str(tmp_path)))
    )
    writer = (
        counts_df.writeStream.format("memory")
        .queryName("text_counts")
        .outputMode("complete")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert to_multiset(spark.table("text_counts")) == to_multiset(
        [("2024-01-01", "Elm", 2)]
    )


def test_kafka_starts_each_partition_at_its_stored_offset(spark):
    positions_df = spark.createDataFrame(
        [("logs", 0, 100), ("logs", 2, 7), ("old", 1, 5)], POSITIONS_SCHEMA
    )
    topic = KafkaTopic("broker:9092", "logs", partitions=3)
    options = topic.reader_options(positions_df, max_messages=1500)
    assert json.loads(options.pop("startingOffsets")) == {
        "logs": {"0": 100, "1": -2, "2": 7}
    }
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "logs",
        "maxOffsetsPerTrigger": "1500",
    }
    topic_without_partition_count = KafkaTopic("broker:9092", "logs")
    assert (
        topic_without_partition_count.reader_options(positions_df)["startingOffsets"]
        == "earliest"
    )


def test_kafka_columns_map_to_log_messages_schema(spark, empty_dir):
    kafka_df = spark.createDataFrame(
        [(b"u1", b"text", "logs", 3, 2**33, timestamp_from_ms(0), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    messages_df = from_kafka_columns(kafka_df)
    assert messages_df.dtypes == read_table(spark, empty_dir, "log_messages").dtypes
    assert tuple(messages_df.first())[:5] == ("logs", 3, 2**33, "u1", b"text")
