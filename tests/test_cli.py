"""Tests that the CLI passes its options through to the jobs."""

from __future__ import annotations

import pytest

from apptrail import cli
from apptrail.sinks.job_tables import COUNTER_TOTALS
from apptrail.sinks.store import Store
from apptrail.sources.archive import read_archive
from apptrail.streaming.counters.follower import ARCHIVE_COUNTS
from tests.comparing import assert_matches_spec, to_multiset
from tests.made_up import append, make_messages, make_startup_line, write_tables


@pytest.fixture(autouse=True)
def session_of_the_tests(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def stream(job: str, data_dir: str, tmp_path, *options: str) -> None:
    path_args = [
        "--store",
        str(tmp_path / "store"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    source_args = ["--messages", f"{data_dir}/log_messages.parquet"]
    cli.main(["stream", job, *source_args, *path_args, "--drain", *options])


def test_counter_accepts_profile_commits_cells_and_batch_limit(
    spark, awkward_dir, tmp_path
):
    commits_path, cells_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("offset_commits", "counter_cells")
    )
    options = [
        "--profile",
        "all",
        "--commits",
        commits_path,
        "--cells",
        cells_path,
        "--max-batch",
        "800",
    ]
    stream("counter", awkward_dir, tmp_path, *options)
    totals_df = Store(spark, str(tmp_path / "store")).read(COUNTER_TOTALS)
    assert_matches_spec(totals_df, "city_counter_job", awkward_dir)


def test_archiver_accepts_root_and_time_zone(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", log_messages=make_messages(["hello"]))
    root = str(tmp_path / "archive")
    stream(
        "archiver", data_dir, tmp_path, "--archive", root, "--zone", "America/New_York"
    )
    assert to_multiset(read_archive(spark, root)) == to_multiset(
        [("202312/31/1900", "hello")]
    )


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path):
    lines = ["ping", "pong", make_startup_line()]
    data_dir = write_tables(tmp_path / "in", log_messages=make_messages(lines))
    output = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "keyword_line_filter",
            data_dir,
            "--output",
            output,
            "--keywords",
            "pi",
            "po",
        ]
    )
    assert to_multiset(spark.read.parquet(output).select("line")) == to_multiset(
        [("ping",), ("pong",)]
    )


def test_rate_option_limits_batch_size(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", log_messages=make_messages([make_startup_line()] * 32)
    )
    stream(
        "counter",
        data_dir,
        tmp_path,
        "--rate",
        "4",
        "--partitions",
        "1",
        "--trigger-seconds",
        "4",
    )
    assert Store(spark, str(tmp_path / "store")).latest_commit().path.endswith("002")


def test_replay_and_compact_read_archiver_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", log_messages=make_messages([make_startup_line()])
    )
    root = str(tmp_path / "archive")
    output = str(tmp_path / "out")
    stream("archiver", data_dir, tmp_path, "--archive", root)
    cli.main(["archive", "replay", root, "--output", output])
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [("2024-01-01", "Elm", 1)]
    )
    cli.main(["archive", "compact", root, "--into", str(tmp_path / "compacted")])
    assert spark.read.parquet(str(tmp_path / "compacted")).count() == 1


def test_text_archive_can_be_streamed_and_loaded_as_lines(spark, tmp_path):
    root = tmp_path / "archive"
    store_dir = str(tmp_path / "store")
    lines_dir = str(tmp_path / "lines")
    for bucket in ("202401/01/0000", "202401/01/0001"):
        append(root, bucket, make_startup_line())
    path_args = [
        "--archive",
        str(root),
        "--store",
        store_dir,
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    cli.main(
        ["stream", "follow-archive", *path_args, "--first-bucket", bucket, "--drain"]
    )
    assert Store(spark, store_dir).read(ARCHIVE_COUNTS).collect() == [
        ("2024-01-01", "Elm", 1, bucket)
    ]
    cli.main(["text", str(root), "--into", lines_dir])
    assert [row.line_no for row in spark.read.parquet(lines_dir).collect()] == [1, 1]
