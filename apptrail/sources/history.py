"""Read the typed history tables and filter them to valid records for reporting.

The loader has written some rows twice. These duplicates share a ``log_id`` and are counted once,
whereas records resent by a client have a new ``log_id`` and are counted separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.conditions import all_not_null
from apptrail.functions.times import to_epoch_day, is_clock_set
from apptrail.operators.timeline import Timeline
from apptrail.schemas import ERROR, PAGE_VISIT, STARTUP
from apptrail.sources.tables import read_table


def read_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_logs")


def read_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_visit_logs")


def read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "error_logs")


def filter_timestamped_records(
    records: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Keep records with non-null ``required_cols`` whose device clock was set.

    Adds ``time_ms`` and ``day`` (the UTC epoch day). Does not deduplicate.
    """
    record_types = (STARTUP, PAGE_VISIT, ERROR)
    time_col = next(
        kind.time_column for kind in record_types if kind.time_column in records.columns
    )
    valid_records = records.filter(
        all_not_null(*required_cols) & is_clock_set(time_col)
    )
    return valid_records.withColumns(
        {"time_ms": F.col(time_col), "day": to_epoch_day(time_col)}
    )


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``log_id`` and ``columns``, removing duplicates written by the loader.

    Only these columns are shuffled, and duplicates within a task are removed before the shuffle.
    """
    return records.select("log_id", *columns).distinct()


def deduplicate_timestamped_records(
    records: DataFrame, required_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Apply :func:`filter_timestamped_records` and deduplicate.

    The result contains only ``log_id``, ``required_cols`` and ``extra_cols``.
    """
    return deduplicate_records(
        filter_timestamped_records(records, required_cols), *required_cols, *extra_cols
    )


def build_timeline(
    records: DataFrame, keys: Sequence[str], *required_cols: str
) -> Timeline:
    """Build a per-key timeline of valid, deduplicated records by device time, then ``log_id``."""
    order_cols = ("time_ms", "log_id")
    valid_records = filter_timestamped_records(records, [*keys, *required_cols]).select(
        *keys, *required_cols, *order_cols
    )
    return Timeline.sampled(valid_records, keys, order_cols)
