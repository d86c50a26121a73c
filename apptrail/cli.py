"""Command-line interface: ``deploy``, ``stream``, ``archive``, ``text`` and ``run``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apptrail.catalog import discover_jobs
from apptrail.operators.dispositions import PROFILES, VALIDATED
from apptrail.operators.offsets import DEFAULT_GROUP, get_group_positions
from apptrail.plans.archive.audit import audit_archive
from apptrail.plans.archive.compaction import compact_archive
from apptrail.plans.archive.repair import repair_archive
from apptrail.plans.archive.replay import replay_counts
from apptrail.plans.archive.warehouse import load_archive, warehouse_inventory
from apptrail.plans.users.erasure import erase_from_archive
from apptrail.schemas import TABLE_SCHEMAS
from apptrail.session import build_session
from apptrail.sinks.store import Store
from apptrail.sinks.tables import write_table_atomically
from apptrail.sources.archive import read_archive
from apptrail.sources.text import load_text_lines
from apptrail.sources.topic import KafkaTopic, StoredTopic, compute_max_batch_size
from apptrail.streaming.archive_source import BYTES_PER_BATCH, ArchiveSource
from apptrail.streaming.consumer import import_commits
from apptrail.streaming.counters.cell_sync import start_cell_sync
from apptrail.streaming.counters.day_close import start_day_close
from apptrail.streaming.counters.deduplicated import start_deduplicated_counts
from apptrail.streaming.counters.follower import start_archive_follower
from apptrail.streaming.counters.online import start_counter
from apptrail.streaming.counters.paced import RATE_PER_PARTITION, start_paced_consumer
from apptrail.streaming.counters.running import start_running_counts
from apptrail.streaming.counters.trending import start_trending_cities
from apptrail.streaming.deployment import CONSUMER_JOBS, Deployment
from apptrail.streaming.errors.launch_failures import start_launch_failures
from apptrail.streaming.errors.spikes import start_error_spike_alerts
from apptrail.streaming.ingest.archiver import start_archiver
from apptrail.streaming.ingest.health import start_ingest_health
from apptrail.streaming.ingest.loader import start_record_loader
from apptrail.streaming.ingest.routing import start_routing
from apptrail.streaming.job import DEFAULT_TRIGGER_SECONDS, JobSettings
from apptrail.streaming.users.newcomers import start_new_users
from apptrail.streaming.users.sessions import start_user_sessions
from apptrail.workspace import temporary_staging

# Streaming jobs that need only the common settings.
_SIMPLE_STREAMS = {
    "loader": start_record_loader,
    "routing": start_routing,
    "health": start_ingest_health,
    "deduplicated": start_deduplicated_counts,
    "trending": start_trending_cities,
    "day-close": start_day_close,
    "sessions": start_user_sessions,
    "launch-failures": start_launch_failures,
    "error-spikes": start_error_spike_alerts,
}
# Streaming jobs that run as consumers and therefore support per-partition rate limits.
_CONSUMERS = ("counter", "archiver", "running-counts", "cell-sync", "paced-consumer")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="apptrail", description="Spark jobs for app logs."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_deploy_command(
        subparsers.add_parser("deploy", help="run both counters and the archiver")
    )
    stream_parser = subparsers.add_parser("stream", help="start a streaming job")
    _add_stream_commands(stream_parser.add_subparsers(required=True, metavar="JOB"))
    archive_parser = subparsers.add_parser(
        "archive", help="work on an existing text archive"
    )
    _add_archive_commands(archive_parser.add_subparsers(required=True, metavar="JOB"))
    text_parser = subparsers.add_parser(
        "text", help="load plain text files as a table of numbered lines"
    )
    text_parser.add_argument("path", help="text file, or folder of them")
    text_parser.add_argument("--into", required=True, help="new folder for the table")
    text_parser.set_defaults(
        command=lambda spark, args: load_text_lines(spark, args.path, args.into)
    )
    run_parser = subparsers.add_parser("run", help="run a job once over stored tables")
    _add_job_commands(run_parser.add_subparsers(required=True, metavar="JOB"))
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_staging(spark):
        args.command(spark, args)


def _add_deploy_command(parser: argparse.ArgumentParser) -> None:
    _add_topic_arguments(parser)
    per_job_options = {
        "nargs": len(CONSUMER_JOBS),
        "metavar": ("ALL", "VALIDATED", "ARCHIVER"),
    }
    parser.add_argument(
        "--folder", required=True, help="folder for the stores and checkpoints"
    )
    parser.add_argument("--archive", required=True, help="root folder of the archive")
    parser.add_argument(
        "--groups", default=[job.group for job in CONSUMER_JOBS], **per_job_options
    )
    parser.add_argument(
        "--trigger-seconds",
        type=float,
        default=[job.trigger_seconds for job in CONSUMER_JOBS],
        **per_job_options,
    )
    parser.add_argument(
        "--only", nargs="+", metavar="GROUP", help="run just these of the jobs"
    )
    parser.add_argument(
        "--rate",
        type=float,
        default=RATE_PER_PARTITION,
        help="per second, counter and partition",
    )
    parser.add_argument("--commits", help="offset commits to start from")
    parser.add_argument(
        "--group", default=DEFAULT_GROUP, help="whose commits to start from"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once the backlog is read"
    )
    parser.add_argument(
        "--verify", metavar="MESSAGES", help="then check against stored messages"
    )
    parser.set_defaults(command=_deploy)


def _deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    jobs = [
        replace(job, group=group, trigger_seconds=seconds)
        for job, group, seconds in zip(CONSUMER_JOBS, args.groups, args.trigger_seconds)
        if group in (args.only or args.groups)
    ]
    if len(jobs) != len(set(args.only or args.groups)):
        raise SystemExit("--groups must differ, and --only must name some of them")
    topic = _topic_from_args(args)
    deployment = Deployment(
        spark, topic, args.folder, args.archive, jobs, args.rate, args.drain
    )
    commits_df = _read_optional_table(spark, "offset_commits", args.commits)
    deployment.run(
        None if commits_df is None else get_group_positions(commits_df, args.group)
    )
    if args.verify:
        deployment.verify(_read_optional_table(spark, "log_messages", args.verify))
    deployment.positions().show()


def _add_stream_commands(subparsers: argparse._SubParsersAction) -> None:
    counter = _add_stream_parser(subparsers, "counter", start_counter, _start_counter)
    counter.add_argument(
        "--profile", choices=[p.name for p in PROFILES], default=VALIDATED.name
    )
    counter.add_argument("--cells", help="counter cells whose totals are taken over")

    archiver = _add_stream_parser(
        subparsers, "archiver", start_archiver, _start_archiver
    )
    archiver.add_argument("--archive", required=True, help="root folder of the archive")
    archiver.add_argument("--stored-lines", help="archive lines that are taken over")

    running_counts = _add_stream_parser(
        subparsers, "running-counts", start_running_counts, _start_running_counts
    )
    running_counts.add_argument(
        "--publish-updates", action="store_true", help="keep a feed of changes"
    )

    new_users = _add_stream_parser(
        subparsers, "new-users", start_new_users, _start_new_users
    )
    new_users.add_argument("--history", help="startup history whose users are known")

    cell_sync = _add_stream_parser(
        subparsers, "cell-sync", start_cell_sync, _start_cell_sync
    )
    cell_sync.add_argument("--cells", help="counter cells that are taken over")

    paced_consumer = _add_stream_parser(
        subparsers, "paced-consumer", start_paced_consumer, _start_paced_consumer
    )
    paced_consumer.add_argument(
        "--partition-rate",
        type=float,
        default=RATE_PER_PARTITION,
        help="messages a second",
    )

    follower = subparsers.add_parser(
        "follow-archive", help=_summary(start_archive_follower)
    )
    follower.add_argument("--archive", required=True, help="root folder of the archive")
    follower.add_argument("--bytes-per-batch", type=int, default=BYTES_PER_BATCH)
    follower.add_argument(
        "--first-bucket", help="first bucket to look at, as yyyyMM/dd/HHmm"
    )
    _add_progress_arguments(follower)
    follower.set_defaults(command=_follow_archive)

    for resumable_parser in (counter, archiver, cell_sync, paced_consumer):
        resumable_parser.add_argument("--commits", help="offset commits to start from")
        resumable_parser.add_argument(
            "--group", default=DEFAULT_GROUP, help="the job's consumer group"
        )
    for tz_aware_parser in (counter, archiver, running_counts):
        tz_aware_parser.add_argument(
            "--zone", default="UTC", help="time zone of days and minutes"
        )
    for name, start in _SIMPLE_STREAMS.items():
        _add_stream_parser(
            subparsers,
            name,
            start,
            lambda spark, settings, _, fn=start: fn(spark, settings),
        )


def _add_stream_parser(
    subparsers: argparse._SubParsersAction,
    name: str,
    job: Callable,
    start: Callable[[SparkSession, JobSettings, argparse.Namespace], StreamingQuery],
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=_summary(job))
    _add_topic_arguments(parser)
    _add_progress_arguments(parser)
    limit_group = (
        parser if name in _CONSUMERS else parser.add_mutually_exclusive_group()
    )
    limit_group.add_argument("--max-batch", type=int, help="most messages in one batch")
    limit_group.add_argument(
        "--rate", type=float, help="most messages per second and partition"
    )
    parser.set_defaults(
        command=lambda spark, args: start(
            spark, _settings(name, args), args
        ).awaitTermination()
    )
    return parser


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka brokers, as host:port,host:port")
    source_group.add_argument(
        "--messages", help="Parquet file or folder of stored messages"
    )
    parser.add_argument("--topic", default="app-logs", help="Kafka topic")
    parser.add_argument(
        "--partitions", type=int, help="number of partitions of the topic"
    )


def _add_progress_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    parser.add_argument("--trigger-seconds", type=float, help="time between batches")
    parser.add_argument(
        "--drain", action="store_true", help="stop once the backlog is read"
    )


def _topic_from_args(args: argparse.Namespace) -> KafkaTopic | StoredTopic:
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, args.partitions)
    return StoredTopic(args.messages)


def _settings(stream_name: str, args: argparse.Namespace) -> JobSettings:
    settings = JobSettings(
        _topic_from_args(args),
        args.store,
        args.checkpoint,
        args.trigger_seconds,
        args.drain,
        args.max_batch,
    )
    if stream_name in _CONSUMERS:
        group = getattr(args, "group", DEFAULT_GROUP)
        return replace(settings, rate_per_partition=args.rate, group=group)
    if not args.rate:
        return settings
    if not args.partitions:
        raise SystemExit("--rate needs --partitions")
    trigger_seconds = args.trigger_seconds or DEFAULT_TRIGGER_SECONDS
    max_batch_size = compute_max_batch_size(args.rate, trigger_seconds, args.partitions)
    return replace(
        settings, trigger_seconds=trigger_seconds, max_messages_per_batch=max_batch_size
    )


def _follow_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = JobSettings(
        None, args.store, args.checkpoint, args.trigger_seconds, args.drain
    )
    archive = ArchiveSource(args.archive, args.bytes_per_batch, args.first_bucket)
    start_archive_follower(spark, settings, archive).awaitTermination()


def _start_counter(
    spark: SparkSession, settings: JobSettings, args: argparse.Namespace
) -> StreamingQuery:
    profile = next(profile for profile in PROFILES if profile.name == args.profile)
    cells_df = _read_optional_table(spark, "counter_cells", args.cells)
    return start_counter(
        spark, settings, profile, _load_group_offsets(spark, args), cells_df, args.zone
    )


def _start_archiver(
    spark: SparkSession, settings: JobSettings, args: argparse.Namespace
) -> StreamingQuery:
    lines_df = _read_optional_table(spark, "archive_lines", args.stored_lines)
    return start_archiver(
        spark,
        settings,
        args.archive,
        _load_group_offsets(spark, args),
        lines_df,
        args.zone,
    )


def _start_cell_sync(
    spark: SparkSession, settings: JobSettings, args: argparse.Namespace
) -> StreamingQuery:
    cells_df = _read_optional_table(spark, "counter_cells", args.cells)
    return start_cell_sync(spark, settings, _load_group_offsets(spark, args), cells_df)


def _start_paced_consumer(
    spark: SparkSession, settings: JobSettings, args: argparse.Namespace
) -> StreamingQuery:
    commits_df = _read_optional_table(spark, "offset_commits", args.commits)
    rate = args.rate or args.partition_rate
    return start_paced_consumer(spark, settings, commits_df, args.group, rate)


def _start_running_counts(
    spark: SparkSession, settings: JobSettings, args: argparse.Namespace
) -> StreamingQuery:
    return start_running_counts(spark, settings, args.zone, args.publish_updates)


def _start_new_users(
    spark: SparkSession, settings: JobSettings, args: argparse.Namespace
) -> StreamingQuery:
    return start_new_users(
        spark, settings, _read_optional_table(spark, "startup_logs", args.history)
    )


def _load_group_offsets(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    """Return the consumer group's committed offsets.

    Also imports the group's commits into the store so the job can extend that history.
    """
    commits_df = _read_optional_table(spark, "offset_commits", args.commits)
    if commits_df is None:
        return None
    import_commits(
        Store(spark, args.store), commits_df.filter(commits_df.group_id == args.group)
    )
    return get_group_positions(commits_df, args.group)


def _read_optional_table(
    spark: SparkSession, name: str, path: str | None
) -> DataFrame | None:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path) if path else None


def _add_archive_commands(subparsers: argparse._SubParsersAction) -> None:
    def add_command(
        name: str, job: Callable, handler: Callable, **path_options: str
    ) -> None:
        parser = subparsers.add_parser(name, help=_summary(job))
        if "first_bucket" in inspect.signature(job).parameters:
            parser.add_argument(
                "--first-bucket", help="first bucket to look at, as yyyyMM/dd/HHmm"
            )
            parser.add_argument("--last-bucket", help="last bucket to look at")
        parser.add_argument("root", help="root folder of the archive, in either layout")
        parser.add_argument(
            "--output", help="new folder for the result; else some rows are shown"
        )
        for option, help_text in path_options.items():
            parser.add_argument(f"--{option}", required=True, help=help_text)
        parser.set_defaults(
            command=lambda spark, args: _write_or_show(
                handler(spark, args), args.output
            )
        )

    def replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return replay_counts(spark, args.root, args.first_bucket, args.last_bucket)

    def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        messages_df = _read_optional_table(spark, "log_messages", args.messages)
        return audit_archive(messages_df, read_archive(spark, args.root), args.findings)

    def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return repair_archive(
            _read_optional_table(spark, "log_messages", args.messages),
            args.root,
            args.journal,
        )

    def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return compact_archive(read_archive(spark, args.root), args.into)

    def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        load_archive(
            spark, args.root, args.into, args.first_bucket, args.last_bucket
        ).show()
        return warehouse_inventory(spark, args.into)

    def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return erase_from_archive(
            spark.read.parquet(args.users), args.root, args.journal
        )

    messages_help = "stored messages of the topic"
    journal_help = "folder that takes the replaced files"
    add_command("replay", replay_counts, replay)
    add_command(
        "audit",
        audit_archive,
        audit,
        messages=messages_help,
        findings="new folder for the wrong lines",
    )
    add_command(
        "repair", repair_archive, repair, messages=messages_help, journal=journal_help
    )
    add_command(
        "compact", compact_archive, compact, into="root folder of the compacted archive"
    )
    add_command("load", load_archive, load, into="folder of the typed tables")
    add_command(
        "erase",
        erase_from_archive,
        erase,
        users="Parquet with the column user_id",
        journal=journal_help,
    )


def _add_job_commands(subparsers: argparse._SubParsersAction) -> None:
    """Add a subcommand per discovered job, exposing its optional parameters as CLI options."""
    for name, job in discover_jobs().items():
        parser = subparsers.add_parser(name, help=_summary(job))
        parser.add_argument("data_dir", help="folder with the stored tables")
        parser.add_argument(
            "--output", help="new folder for the result; else some rows are shown"
        )
        parameters = list(inspect.signature(job).parameters.values())[2:]
        for parameter in parameters:
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option, default=parameter.default, **_get_argument_options(parameter)
            )
        parser.set_defaults(
            command=_run_job, job=job, parameters=[p.name for p in parameters]
        )


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation == "bool":
        return {"action": "store_true"}
    if parameter.annotation == "Sequence[str]":
        return {"nargs": "+"}
    return {"type": int if parameter.annotation.startswith("int") else str}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.job(
        spark, args.data_dir, **{name: vars(args)[name] for name in args.parameters}
    )
    _write_or_show(result_df, args.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        write_table_atomically(df, output)
    else:
        df.show()


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")
