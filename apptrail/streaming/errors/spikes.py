"""Alerts for ten-minute windows whose error rate spikes relative to the previous hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import HOUR_MS, MINUTE_MS, floor_to_multiple
from apptrail.operators.records import decode
from apptrail.schemas import ERROR
from apptrail.sinks.store import Store, Table
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

ERROR_SPIKES = Table(
    "error_spikes",
    "app_id string, window_start_ms bigint, n_errors bigint, previous_hour bigint, alert boolean",
    key=("app_id", "window_start_ms"),
    period=("window_start_ms", "window_start_ms"),
)
WINDOW_MS = 10 * MINUTE_MS


def start_error_spike_alerts(
    spark: SparkSession,
    settings: JobSettings,
    min_errors: int = 5,
    rate_factor: float = 3,
) -> StreamingQuery:
    """Count errors per app and arrival-time window, and flag spikes.

    A window is flagged if it has at least ``min_errors`` errors and its error rate exceeds
    ``rate_factor`` times that of the previous hour. When a count changes, the next six windows
    are also recomputed because their baselines include it.
    """
    key_cols = ERROR_SPIKES.key
    app_window = Window.partitionBy("app_id").orderBy("window_start_ms")
    previous_hour = app_window.rangeBetween(-HOUR_MS, -WINDOW_MS)
    start = F.col("window_start_ms")
    neighbor_starts = F.sequence(
        start - HOUR_MS, start + HOUR_MS, F.lit(WINDOW_MS).cast("bigint")
    )
    is_spike = F.expr(
        f"n_errors >= {min_errors:d} "
        f"AND n_errors * {HOUR_MS // WINDOW_MS} > previous_hour * {rate_factor:f}"
    )

    def process_batch(batch: Batch) -> None:
        updates = batch.keep(batch.rows)
        lookup_keys = batch.keep(
            updates.withColumn("window_start_ms", F.explode(neighbor_starts))
        )
        window_counts = (
            batch.store.read_matching(ERROR_SPIKES, lookup_keys, key_cols)
            .selectExpr(*key_cols, "n_errors", "false AS is_changed")
            .unionByName(updates.selectExpr("*", "true AS is_changed"))
            .groupBy(*key_cols)
            .agg(
                F.expr("max(n_errors) AS n_errors"),
                F.expr("any(is_changed) AS is_changed"),
            )
        )
        window_stats = window_counts.withColumns(
            {
                "previous_hour": F.coalesce(
                    F.sum("n_errors").over(previous_hour), F.lit(0)
                ),
                "is_revised": F.max("is_changed").over(
                    app_window.rangeBetween(-HOUR_MS, 0)
                ),
            }
        )
        batch.commit(
            {
                ERROR_SPIKES: window_stats.filter("is_revised").withColumn(
                    "alert", is_spike
                )
            }
        )

    counts = (
        decode(settings.lines(spark), ERROR)
        .filter("app_id IS NOT NULL")
        .groupBy(
            "app_id",
            floor_to_multiple("unix_millis(arrived_at)", WINDOW_MS).alias(
                "window_start_ms"
            ),
        )
        .agg(F.expr("count(*) AS n_errors"))
    )
    return start_job(counts, settings, Store(spark, settings.store), process_batch)


def stream_error_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error count, previous-hour count and alert flag per app and ten-minute window."""
    return run_job_once(spark, data_dir, start_error_spike_alerts, ERROR_SPIKES)
