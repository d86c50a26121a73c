"""Running daily counts, with backlog catch-up and a live update feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import format_epoch_day
from apptrail.operators.dispositions import (
    VALIDATED,
    count_by_day_and_city,
    counted_startups,
    count_fast_path_messages,
)
from apptrail.operators.records import with_line
from apptrail.operators.totals import add_to_totals
from apptrail.sinks.job_tables import PARTITION_BY_DAY
from apptrail.sinks.store import STEP, Store, Table
from apptrail.streaming.consumer import ConsumerBatch, start_consumer
from apptrail.streaming.job import DEFAULT_TRIGGER_SECONDS, JobSettings

_COUNTS_SCHEMA = "day string, city string, click_count bigint"
DAILY_COUNTS = Table(
    "daily_counts", _COUNTS_SCHEMA, key=("day", "city"), partition=PARTITION_BY_DAY
)
UPDATES = Table("updates", f"trigger_no bigint, {_COUNTS_SCHEMA}")

# Per-trigger limit, regardless of backlog size: 100 messages/s x 20 partitions x 5 s.
MAX_MESSAGES_PER_BATCH = 10_000


def start_running_counts(
    spark: SparkSession,
    settings: JobSettings,
    zone: str = "UTC",
    publish_updates: bool = False,
) -> StreamingQuery:
    """Maintain running totals of validated startups per day and city, with no late-data cutoff.

    If ``publish_updates`` is set, each trigger also appends its changed totals to ``updates``.
    """

    def process_batch(batch: ConsumerBatch) -> None:
        updated_totals = batch.added_by_step(DAILY_COUNTS, _count_startups(batch, zone))
        if publish_updates:
            updated_totals = batch.keep(updated_totals)
            feed = updated_totals.withColumn(
                "trigger_no", F.col(STEP).cast("long") + batch.number
            )
            batch.commit({DAILY_COUNTS: updated_totals, UPDATES: feed})
        else:
            batch.commit({DAILY_COUNTS: updated_totals})

    store = Store(spark, settings.store)
    return start_consumer(
        spark, settings, store, process_batch, DEFAULT_TRIGGER_SECONDS, reads_ahead=True
    )


def _count_startups(batch: ConsumerBatch, zone: str) -> DataFrame:
    """Count validated startups per batch, day and city.

    Separating fast-path messages adds a shuffle, which pays off when batches share a scan.
    """
    if batch.steps == 1:
        return count_by_day_and_city(
            counted_startups(with_line(batch.rows)), zone, [STEP]
        )
    summary = batch.keep(count_fast_path_messages(batch.rows, VALIDATED, zone, [STEP]))
    fast_path_counts = summary.filter("is_counted").select(
        STEP,
        format_epoch_day("day").alias("day"),
        "city",
        F.col("n_messages").alias("click_count"),
    )
    slow_path_messages = summary.filter("NOT is_counted").select(
        STEP, "msg_value", "n_messages"
    )
    startups = counted_startups(with_line(slow_path_messages))
    slow_path_counts = count_by_day_and_city(
        startups, zone, [STEP], click_count=F.sum("n_messages")
    )
    return add_to_totals(fast_path_counts, slow_path_counts, [STEP, *DAILY_COUNTS.key])


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    max_messages_per_batch: int,
    publish_updates: bool,
) -> Store:
    settings = JobSettings.one_off(spark, data_dir, "running-counts")
    settings = replace(settings, max_messages_per_batch=max_messages_per_batch)
    start_running_counts(
        spark, settings, publish_updates=publish_updates
    ).awaitTermination()
    return Store(spark, settings.store)


def bounded_intake_counts(
    spark: SparkSession,
    data_dir: str,
    max_messages_per_batch: int = MAX_MESSAGES_PER_BATCH,
) -> DataFrame:
    """Drain the backlog in bounded batches and return validated startup counts per day and city."""
    store = _run_until_caught_up(
        spark, data_dir, max_messages_per_batch, publish_updates=False
    )
    return store.read(DAILY_COUNTS)


def live_counter_updates(
    spark: SparkSession,
    data_dir: str,
    max_messages_per_batch: int = MAX_MESSAGES_PER_BATCH,
) -> DataFrame:
    """Return the dashboard change feed: the totals updated by each trigger, numbered from 1."""
    store = _run_until_caught_up(
        spark, data_dir, max_messages_per_batch, publish_updates=True
    )
    return store.read(UPDATES)
