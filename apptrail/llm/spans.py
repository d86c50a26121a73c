"""Utilities for half-open ``(start, end)`` spans within documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged_spans: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(end, merged_spans[-1][1]))
        else:
            merged_spans.append((start, end))
    return merged_spans


def find_gaps(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Return the ranges of ``[0, length)`` not covered by the sorted, disjoint ``spans``."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def merge_overlapping_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping spans grouped by ``keys``. Each group must belong to a single document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") >= prev_max_end, F.lit(True))
    )
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(window))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return with_run_ids.groupBy(*keys, "run").agg(*bounds).drop("run")


def attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Attach each document's spans as ``starts`` and ``ends`` arrays, empty if it has none."""
    doc_spans = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    starts, ends = (
        F.coalesce(F.col(f"spans.{bound}"), F.array()) for bound in ("start", "end")
    )
    return docs.join(doc_spans.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", "text", starts.alias("starts"), ends.alias("ends")
    )
