"""Compute the expected size of the archive's minute buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.buckets import LINE_END, format_bucket_path
from apptrail.functions.times import (
    MINUTE_MS,
    to_epoch_day,
    floor_to_multiple,
    to_wall_clock_ms,
)
from apptrail.operators.timeline import Timeline
from apptrail.sources.tables import read_messages


def minute_volumes(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count each bucket's messages, bytes and empty wall-clock minutes since the previous one."""
    volumes = (
        messages.filter("msg_value IS NOT NULL")
        .withColumn("clock_ms", to_wall_clock_ms("unix_millis(arrived_at)", zone))
        .groupBy(floor_to_multiple("clock_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr(f"sum(octet_length(msg_value) + {len(LINE_END)}) AS n_bytes"),
        )
    )
    timeline = Timeline.in_blocks(volumes, [], ["minute_ms"], to_epoch_day("minute_ms"))
    return timeline.with_previous("previous_ms", "minute_ms").rows.select(
        format_bucket_path("minute_ms").alias("bucket_path"),
        "n_messages",
        "n_bytes",
        F.expr(f"(minute_ms - previous_ms) div {MINUTE_MS} - 1 AS silent_minutes"),
    )


def archive_minute_volumes(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Return the topic's volume per non-empty minute bucket and the gaps between buckets."""
    return minute_volumes(read_messages(spark, data_dir), zone)
