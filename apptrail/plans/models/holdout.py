"""Splitting a history table into training, validation and time-based holdout sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.times import DAY_MS, to_epoch_day


def first_held_out_day(records: DataFrame, holdout_days: int) -> int:
    """Return the first epoch day of the last ``holdout_days`` by arrival time, or 0 if empty."""
    last_day = records.agg(to_epoch_day("unix_millis(max(received_at))")).first()[0]
    return 0 if last_day is None else last_day - holdout_days + 1


def is_validation() -> Column:
    """Return a predicate for a deterministic 25% validation split, used for model selection."""
    return F.expr("pmod(xxhash64(log_id), 4) = 0")


def received_before(epoch_day: int) -> Column:
    return F.col("received_at") < F.timestamp_millis(F.lit(epoch_day * DAY_MS))
