"""Sets of offsets, represented as half-open intervals ``[from_offset, until_offset)``.

Offsets have gaps, and stored messages may arrive out of order. A single high-water mark therefore
cannot track what has been read, but a set of intervals can, and it is nearly as compact.

No interval crosses a multiple of ``BLOCK_SIZE``. Sets can thus be combined block by block, and a
skewed partition, such as one with a third of all messages, is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.lines import text_literal
from apptrail.functions.times import floor_div
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.timeline import Timeline
from apptrail.schemas import PARTITION
from apptrail.sources.tables import create_local_df

BLOCK_SIZE = 1 << 12
INTERVALS_SCHEMA = (
    "topic string, partition_id bigint, from_offset bigint, until_offset bigint"
)
CONTAINS_OFFSET_SQL = "msg_offset >= from_offset AND msg_offset < until_offset"
# Every row is tested against the listed ranges in turn, and the generated method must stay small
# enough for the JVM to compile.
MAX_LISTED_RANGES = 16

_COUNT_BLOCK_SIZE = 1 << 24


def offset_block(offset: str, size: int = BLOCK_SIZE) -> Column:
    return floor_div(offset, size).alias("block")


def to_offset_intervals(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Convert message offsets to short intervals, grouped by partition and ``group_cols``.

    Offsets are packed into 64-bit bitmaps, one per 64 offsets, before the shuffle.
    """
    bitmaps = messages.groupBy(
        *PARTITION, *group_cols, F.expr("msg_offset & -64 AS base")
    ).agg(F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits"))
    run_starts, run_ends = (
        f"filter(sequence(0, 63), bit -> getbit(bits & ~{shift}(bits, 1), bit) = 1)"
        for shift in ("shiftleft", "shiftrightunsigned")
    )
    runs = f"""if(bits = -1, array(struct(0 AS low, 63 AS high)),
        zip_with({run_starts}, {run_ends}, (low, high) -> struct(low AS low, high AS high)))"""
    return bitmaps.selectExpr("*", f"inline({runs})").selectExpr(
        *PARTITION,
        "base + low AS from_offset",
        "base + high + 1 AS until_offset",
        *group_cols,
    )


def merged(
    intervals: DataFrame, without: DataFrame | None = None, block: int = BLOCK_SIZE
) -> DataFrame:
    """Merge ``intervals`` into a minimal set, excluding the offsets in ``without``.

    Both inputs may contain overlaps. Set ``block`` to a multiple of ``BLOCK_SIZE`` to merge across
    the default block boundaries.
    """

    def to_endpoints(
        df: DataFrame, include_delta: int, exclude_delta: int
    ) -> DataFrame:
        deltas = f"stack(2, from_offset, {include_delta}, {exclude_delta}, until_offset, {-include_delta}, {-exclude_delta})"
        return df.select(
            *PARTITION,
            offset_block("from_offset", block),
            F.expr(f"{deltas} AS (point, held, cut)"),
        )

    endpoints = to_endpoints(intervals, 1, 0)
    if without is not None:
        endpoints = endpoints.union(to_endpoints(without, 0, 1))
    window = f"OVER (PARTITION BY {', '.join(PARTITION)}, block ORDER BY point)"
    return (
        endpoints.repartition(*PARTITION, "block")
        .groupBy(*PARTITION, "block", "point")
        .agg(F.expr("sum(held) AS held"), F.expr("sum(cut) AS cut"))
        .selectExpr(
            "*",
            f"sum(held) {window} > 0 AND sum(cut) {window} = 0 AS is_in",
            f"sum(held) {window} > held AND sum(cut) {window} = cut AS was_in",
        )
        .filter("is_in != was_in")
        .selectExpr("*", f"lead(point) {window} AS until_offset")
        .filter("is_in")
        .selectExpr(*PARTITION, "point AS from_offset", "until_offset")
    )


def overlay_intervals(interval_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Split named interval sets into disjoint intervals, with a membership flag for each set.

    A set may contain overlaps. Adjacent intervals of the same set are merged.
    """
    tagged = reduce(
        DataFrame.union,
        (df.withColumn("name", F.lit(name)) for name, df in interval_sets.items()),
    )
    endpoints = F.expr("stack(2, from_offset, 1, until_offset, -1) AS (point, step)")
    window = f"OVER (PARTITION BY {', '.join(PARTITION)}, block ORDER BY point)"
    return (
        tagged.select(*PARTITION, "name", offset_block("from_offset"), endpoints)
        .repartition(*PARTITION, "block")
        .groupBy(*PARTITION, "block", "point")
        .agg(
            *(
                F.expr(f"sum(if(name = '{name}', step, 0)) AS {name}")
                for name in interval_sets
            )
        )
        .filter(" OR ".join(f"{name} != 0" for name in interval_sets))
        .selectExpr(
            *PARTITION,
            "point AS from_offset",
            f"lead(point) {window} AS until_offset",
            *(f"sum({name}) {window} > 0 AS {name}" for name in interval_sets),
        )
        .filter(" OR ".join(interval_sets))
    )


def summarize_intervals(intervals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate disjoint intervals into each partition's overall range and ``n_messages``."""
    return intervals.groupBy(*PARTITION).agg(
        F.expr("min(from_offset) AS from_offset"),
        F.expr("max(until_offset) AS until_offset"),
        F.expr("sum(until_offset - from_offset) AS n_messages"),
        *extra_aggs,
    )


def in_ranges(column: str, ranges: Iterable[tuple]) -> Column:
    """Test whether ``column`` lies in any half-open range ``(topic, partition_id, low, high)``.

    The predicate uses only simple comparisons, so Parquet can use it to skip row groups and pages.
    """
    predicates = (
        f"topic = {text_literal(topic)} AND partition_id = {partition:d}"
        f" AND {column} >= {low:d}L AND {column} < {high:d}L"
        for topic, partition, low, high, *_ in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


def in_coarse_ranges(column: str, ranges: Sequence[tuple]) -> Column:
    """Build a predicate of bounded size that matches a superset of :func:`in_ranges`.

    It is exact for up to ``MAX_LISTED_RANGES`` ranges. Beyond that, ranges are coalesced across
    partitions, preserving only the widest gaps that no range overlaps.
    """
    if len(ranges) <= MAX_LISTED_RANGES:
        return in_ranges(column, ranges)
    lows, highs = zip(*sorted(span[2:4] for span in ranges))
    gaps = (gap for gap in zip(accumulate(highs, max), lows[1:]) if gap[0] < gap[1])
    gaps = sorted(
        heapq.nlargest(MAX_LISTED_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [lows[0], *chain.from_iterable(gaps), max(highs)]
    spans = zip(bounds[::2], bounds[1::2])
    return F.expr(
        " OR ".join(
            f"{column} >= {low:d}L AND {column} < {high:d}L" for low, high in spans
        )
    )


def filter_by_ranges(messages: DataFrame, ranges: Sequence[tuple]) -> DataFrame:
    """Filter messages to their partition's offset range.

    ``ranges`` has the same format as in :func:`in_ranges`, with at most one range per partition.
    The cost per message does not grow with the number of partitions.
    """
    candidates = messages.filter(in_coarse_ranges("msg_offset", ranges))
    if len(ranges) <= MAX_LISTED_RANGES:
        return candidates
    rows = (
        dict(zip((*PARTITION, "from_offset", "until_offset"), span)) for span in ranges
    )
    bounds = F.broadcast(create_local_df(messages.sparkSession, rows, INTERVALS_SCHEMA))
    joined = candidates.join(bounds, list(PARTITION))
    return joined.filter(CONTAINS_OFFSET_SQL).select(messages.columns)


def match_intervals(
    messages: DataFrame, intervals: DataFrame, flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the messages whose offset lies in one of the intervals.

    If ``flag_cols`` from :func:`overlay_intervals` are given, all messages are kept and get the
    flags of their matching interval, or null if there is none.
    """
    lookup = broadcast_if_small(
        intervals.select(*PARTITION, "from_offset", "until_offset", *flag_cols)
    )
    lookup = lookup.toDF(
        "wanted_topic", "wanted_partition", "wanted_from", "wanted_until", *flag_cols
    )
    in_interval = F.expr(
        "topic = wanted_topic AND partition_id = wanted_partition"
        " AND msg_offset >= wanted_from AND msg_offset < wanted_until"
    )
    in_block = floor_div("msg_offset", BLOCK_SIZE) == floor_div(
        "wanted_from", BLOCK_SIZE
    )
    joined = messages.join(
        lookup, in_interval & in_block, "left" if flag_cols else "left_semi"
    )
    return joined.drop(
        "wanted_topic", "wanted_partition", "wanted_from", "wanted_until"
    )


def with_remaining_count(intervals: DataFrame) -> DataFrame:
    """Add ``n_left``, the number of offsets in this and all later intervals of the partition.

    The intervals must be disjoint.
    """
    df = intervals.withColumn("backwards", F.bitwise_not("from_offset"))
    block = floor_div("backwards", _COUNT_BLOCK_SIZE)
    timeline = Timeline.in_blocks(df, PARTITION, ["backwards"], block)
    counted_intervals = timeline.with_running(
        n_left=("sum", "until_offset - from_offset")
    ).rows
    return counted_intervals.select(*intervals.columns, "n_left")


def slice_intervals(counted_intervals: DataFrame, counts: DataFrame) -> DataFrame:
    """Slice each partition's intervals from ``n_before`` to ``n_after`` remaining offsets."""
    bounds = {
        "from_offset": F.expr("from_offset + greatest(n_left - n_before, 0)"),
        "until_offset": F.expr(
            "from_offset + least(n_left - n_after, until_offset - from_offset)"
        ),
    }
    sliced = counted_intervals.join(counts, list(PARTITION)).withColumns(bounds)
    return (
        sliced.filter("from_offset < until_offset")
        .select(counted_intervals.columns)
        .drop("n_left")
    )
