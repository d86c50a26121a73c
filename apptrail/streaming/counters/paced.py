"""Run the validated counter as a rate-limited consumer that commits its offsets."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apptrail.operators.offsets import DEFAULT_GROUP, get_group_positions
from apptrail.schemas import PARTITION
from apptrail.sinks.store import Store
from apptrail.sources.tables import read_table
from apptrail.streaming.consumer import COMMITS, import_commits
from apptrail.streaming.counters.online import start_counter
from apptrail.streaming.job import JobSettings, run_job_once

RATE_PER_PARTITION = 100


def start_paced_consumer(
    spark: SparkSession,
    settings: JobSettings,
    commits: DataFrame | None = None,
    group: str = DEFAULT_GROUP,
    rate_per_partition: float = RATE_PER_PARTITION,
) -> StreamingQuery:
    """Count validated startups, capping each batch at one trigger interval's quota per partition.

    Existing ``commits`` are imported once. The job resumes from the group's committed offsets and
    appends its own commits to the same table, so lag monitoring needs only that table.
    """
    store = Store(spark, settings.store)
    if commits is not None:
        import_commits(store, commits)
    settings = replace(settings, group=group, rate_per_partition=rate_per_partition)
    return start_counter(
        spark, settings, positions=get_group_positions(store.read(COMMITS), group)
    )


def rate_limited_consumer_job(
    spark: SparkSession,
    data_dir: str,
    group: str = DEFAULT_GROUP,
    rate_per_partition: int = RATE_PER_PARTITION,
) -> DataFrame:
    """Drain the group's backlog and return its new offset commits.

    ``rate_per_partition`` is in messages per second.
    """
    commits = read_table(spark, data_dir, "offset_commits")
    start_query = partial(
        start_paced_consumer,
        commits=commits,
        group=group,
        rate_per_partition=rate_per_partition,
    )
    new_commits = run_job_once(spark, data_dir, start_query, COMMITS).filter(
        "batch_no IS NOT NULL"
    )
    return new_commits.select(
        "batch_no",
        "group_id",
        *PARTITION,
        "until_offset",
        "n_messages",
        "n_startups",
        "n_unread",
    )
