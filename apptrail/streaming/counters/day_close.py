"""Daily city counts, split into on-time startups and late-arriving corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import DAY_MS, HOUR_MS, format_epoch_day
from apptrail.operators.dispositions import counted_startups, with_day_and_city
from apptrail.schemas import POSITION, POSITION_SCHEMA
from apptrail.sinks.job_tables import PARTITION_BY_DAY
from apptrail.sinks.store import Store, Table
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

DAY_REPORT = Table(
    "day_report",
    "day string, city string, on_time_count bigint, late_count bigint",
    key=("day", "city"),
    partition=PARTITION_BY_DAY,
)
CORRECTIONS = Table(
    "corrections", f"{POSITION_SCHEMA}, day string, city string, late_by_ms bigint"
)


def start_day_close(
    spark: SparkSession, settings: JobSettings, grace_ms: int = HOUR_MS
) -> StreamingQuery:
    """Count validated startups as on time or late; a day closes ``grace_ms`` after it ends.

    Lateness is based on broker arrival time rather than a watermark, so it does not depend on
    processing speed or read order. Late startups are also written to ``corrections``.
    """
    startups = with_day_and_city(counted_startups(settings.lines(spark))).selectExpr(
        *POSITION,
        "day",
        "city",
        f"unix_millis(arrived_at) - ((day + 1) * {DAY_MS} + {grace_ms:d}) AS late_by_ms",
    )
    return start_job(startups, settings, Store(spark, settings.store), _close_days)


def _close_days(batch: Batch) -> None:
    startups = batch.keep(batch.rows)
    counts = startups.groupBy("day", "city").agg(
        F.expr("count_if(late_by_ms < 0) AS on_time_count"),
        F.expr("count_if(late_by_ms >= 0) AS late_count"),
    )
    batch.commit(
        {
            DAY_REPORT: batch.added_to(
                DAY_REPORT, counts.withColumn("day", format_epoch_day("day"))
            ),
            CORRECTIONS: startups.filter("late_by_ms >= 0").withColumn(
                "day", format_epoch_day("day")
            ),
        }
    )


def stream_day_close(
    spark: SparkSession, data_dir: str, grace_ms: int = HOUR_MS
) -> DataFrame:
    """Return counts of on-time and late validated startups per day and city."""
    return run_job_once(
        spark, data_dir, partial(start_day_close, grace_ms=grace_ms), DAY_REPORT
    )
