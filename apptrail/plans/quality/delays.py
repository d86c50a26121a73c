"""Arrival delay profiling, to determine when daily totals can be considered final."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    to_epoch_day,
    format_epoch_day,
    is_clock_set,
)
from apptrail.schemas import ERROR, PAGE_VISIT, STARTUP, RecordKind
from apptrail.sources.history import (
    deduplicate_records,
    read_errors,
    read_page_visits,
    read_startups,
)

# Exclusive upper bounds on the delay. A record is assigned to the first matching band.
DELAY_BANDS = {
    "future": 0,
    "minute": MINUTE_MS,
    "hour": HOUR_MS,
    "day": DAY_MS,
    "week": WEEK_MS,
}


def count_by_delay_band(records_by_kind: Mapping[RecordKind, DataFrame]) -> DataFrame:
    """Count records per kind, arrival day and delay band, with their share of that kind and day."""
    banded_dfs = (
        records.select(
            "log_id",
            F.lit(kind.name).alias("kind"),
            to_epoch_day("unix_millis(received_at)").alias("day"),
            _delay_band(kind.time_column).alias("band"),
        )
        for kind, records in records_by_kind.items()
    )
    counts = deduplicate_records(
        reduce(DataFrame.unionByName, banded_dfs), "kind", "day", "band"
    )
    counts = counts.groupBy("kind", "day", "band").count()
    total = F.sum("count").over(Window.partitionBy("kind", "day"))
    return counts.select(
        "kind",
        format_epoch_day("day").alias("received_day"),
        "band",
        F.col("count").alias("n_records"),
        (F.col("count") / total).alias("share"),
    )


def _delay_band(time_column: str) -> Column:
    when_clauses = " ".join(
        f"WHEN unix_millis(received_at) - {time_column} < {upper_bound_ms} THEN '{band}'"
        for band, upper_bound_ms in DELAY_BANDS.items()
    )
    return F.when(
        is_clock_set(time_column), F.expr(f"CASE {when_clauses} ELSE 'older' END")
    ).otherwise("no_time")


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between device time and arrival for startups, page visits and errors."""
    return count_by_delay_band(
        {
            STARTUP: read_startups(spark, data_dir),
            PAGE_VISIT: read_page_visits(spark, data_dir),
            ERROR: read_errors(spark, data_dir),
        }
    )
