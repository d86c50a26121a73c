"""Sessionize events, starting a new session whenever inactivity exceeds a gap threshold.

Events in the same gap-sized time slot always belong to the same session. Pre-aggregating by slot
leaves at most one row per key and slot, regardless of event volume, so only those rows need to
be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.functions.times import MINUTE_MS, floor_div

SESSION_GAP_MS = 30 * MINUTE_MS


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], gap_ms: int, agg_exprs: dict[str, str]
) -> DataFrame:
    """Compute ``start_ms``, ``end_ms`` and the SQL aggregates ``agg_exprs`` per key and slot."""
    return events.groupBy(*keys, floor_div("time_ms", gap_ms).alias("slot")).agg(
        F.min("time_ms").alias("start_ms"),
        F.max("time_ms").alias("end_ms"),
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_ms: int, count_columns: Sequence[str]
) -> DataFrame:
    """Merge spans into sessions and sum ``count_columns``. Spans may overlap or be nested."""
    window = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    max_previous_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start_ms") - max_previous_end_ms > gap_ms)
        .withColumn("session_no", F.count_if("is_apart").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *(F.sum(column).alias(column) for column in count_columns),
        )
        .drop("session_no")
    )
