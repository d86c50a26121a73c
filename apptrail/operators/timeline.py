"""Window functions for skewed keys that are too large for a single task.

A standard window shuffles all rows for a key to one task, and in app logs a single user id or
topic partition can account for a third of the rows. :class:`Timeline` range-partitions these hot
keys into slices and evaluates the window within each slice. State from preceding slices (the
*carry*) is computed from one summary row per slice and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.operators.joins import broadcast_if_small
from apptrail.workspace import checkpointed, staged

# Sample about one split point per SLICE_ROWS rows, up to MAX_SPLIT_POINTS in total.
# Larger inputs get larger slices, keeping split points and carries small enough to broadcast.
SLICE_ROWS = 20_000
MAX_SPLIT_POINTS = 20_000

# Keys with fewer split points than this are small enough not to need splitting.
MIN_SPLIT_POINTS_PER_KEY = 3

SLICE = "slice_no"

_FAN_OUT = 32
_UP_TO_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class _WindowStep:
    """SQL expressions that define one window column.

    ``local`` computes the value within a slice. ``carry`` is a window function over the aggregates
    of preceding slices. ``merge`` is a template that combines them as ``{0}`` and ``{1}``.
    """

    name: str
    local: str
    carry: str
    merge: str = "coalesce({0}, {1}.last_value)"

    @property
    def carried(self) -> str:
        return f"{self.name}_carry"


@dataclass(frozen=True)
class Timeline:
    """``rows`` partitioned by non-null ``keys`` and sorted by ``order``, which is unique per key.

    Methods take SQL expressions and return a new timeline with additional columns.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_slices: bool = False
    has_few_slices: bool = False

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Split hot keys at sampled points, so slices adapt to the rows' distribution over time.

        Exact duplicate rows are dropped. Split points only affect how work is distributed, and
        sampling them costs one scan. Falls back to standard windows if there are no hot keys.
        """
        sort_key = f"struct({', '.join(order)})"
        sample_hash = f"xxhash64({', '.join([*keys, *order])})"
        split_points = checkpointed(
            rows.filter(f"pmod({sample_hash}, {SLICE_ROWS}) = 0")
            .selectExpr(*keys, f"{sort_key} AS cut", f"{sample_hash} AS draw")
            .distinct()
            .orderBy("draw")
            .limit(MAX_SPLIT_POINTS)
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(cut)) AS cuts"))
            .filter(f"size(cuts) >= {MIN_SPLIT_POINTS_PER_KEY}")
        )
        max_points_per_key = split_points.selectExpr("max(size(cuts))").first()[0]
        if not max_points_per_key:
            return cls(rows.distinct(), tuple(keys), tuple(order))

        # Materialize the rows: each step reads them twice, for the local window and the carries.
        rows = staged(
            _with_slice_no(
                rows, split_points, max_points_per_key, keys, sort_key
            ).distinct(),
            "slices",
        )
        return cls(
            rows, tuple(keys), tuple(order), has_slices=True, has_few_slices=True
        )

    @classmethod
    def in_blocks(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
    ) -> Timeline:
        """Split every key by ``block``, which must be non-decreasing in the sort order.

        This avoids the sampling scan. Use it when each block is guaranteed to be small.
        """
        return cls(
            rows.withColumn(SLICE, block), tuple(keys), tuple(order), has_slices=True
        )

    def with_previous(self, name: str, value: str) -> Timeline:
        """Add the previous row's ``value``, which may only be null in a key's leading rows."""
        return self._with(
            _WindowStep(
                name, f"lag({value}) OVER ({self._window()})", self._last(value)
            )
        )

    def with_latest(self, name: str, value: str) -> Timeline:
        """Forward-fill the last non-null ``value`` up to and including each row into ``name``."""
        local_expr = f"last({value}, true) OVER ({self._window()} {_UP_TO_ROW})"
        return self._with(_WindowStep(name, local_expr, self._last(value)))

    def with_running(self, **aggregations: tuple[str, str]) -> Timeline:
        """Add a running ``sum``, ``min`` or ``max`` column for each ``name=(agg_func, value)``."""
        return self._with(
            *(
                _WindowStep(
                    name,
                    local=f"{agg_func}({value}) OVER ({self._window()} {_UP_TO_ROW})",
                    carry=f"{agg_func}({agg_func}({value}))",
                    merge=_MERGE_TEMPLATES[agg_func],
                )
                for name, (agg_func, value) in aggregations.items()
            )
        )

    def with_run_no(self, value: str, continues: str) -> Timeline:
        """Add ``previous``, ``starts_run`` and ``run_no``, which numbers a key's runs from 1.

        A row extends the current run if the ``continues`` predicate is true. The predicate can
        reference the previous row's ``value`` as ``previous``.
        """
        rows = self.with_previous("previous", value).rows
        rows = rows.selectExpr(
            "*", f"previous IS NULL OR NOT ({continues}) AS starts_run"
        )
        return replace(self, rows=rows).with_running(run_no=("sum", "int(starts_run)"))

    def _window(self) -> str:
        return _window_over(
            [*self.keys, SLICE] if self.has_slices else self.keys, self.order
        )

    def _last(self, value: str) -> str:
        sortable_value = f"struct({', '.join(self.order)}, {value} AS last_value)"
        return f"last(max(if({value} IS NULL, NULL, {sortable_value})), true)"

    def _with(self, *steps: _WindowStep) -> Timeline:
        rows = self.rows.selectExpr(
            "*", *(f"{step.local} AS {step.name}" for step in steps)
        )
        if not self.has_slices:
            return replace(self, rows=rows)

        slice_key = [*self.keys, SLICE]
        carry_window = f"{_window_over(self.keys, [SLICE])} {_BEFORE_ROW}"
        carries = (
            self.rows.filter(f"{SLICE} IS NOT NULL")
            .groupBy(slice_key)
            .agg(
                *(
                    F.expr(f"{step.carry} OVER ({carry_window}) AS {step.carried}")
                    for step in steps
                )
            )
        )
        if self.has_few_slices:
            carries = broadcast_if_small(carries)
        merged_columns = {
            step.name: F.expr(step.merge.format(step.name, step.carried))
            for step in steps
        }
        rows = rows.join(carries, slice_key, "left").withColumns(merged_columns)
        return replace(self, rows=rows.drop(*(step.carried for step in steps)))


def _with_slice_no(
    rows: DataFrame,
    split_points: DataFrame,
    max_points_per_key: int,
    keys: Sequence[str],
    place: str,
) -> DataFrame:
    """Add the count of the key's split points at or before each row, or null for unsplit keys.

    Each range join narrows a row's sort key (``place``) to one of at most ``_FAN_OUT`` ranges, so
    a row is compared with only a few dozen split points even if its key has thousands.
    """
    split_points = split_points.selectExpr(
        *keys, "posexplode(array_prepend(cuts, NULL)) AS (cut_no, cut)"
    )
    strides = [_FAN_OUT**level for level in range(max_points_per_key.bit_length())]
    rows = rows.withColumn(SLICE, F.lit(0))
    for stride in reversed(
        [stride for stride in strides if stride <= max_points_per_key]
    ):
        parent_range_no = f"cut_no - cut_no % {stride * _FAN_OUT}"
        ranges = split_points.filter(f"cut_no % {stride} = 0").selectExpr(
            *(f"{key} AS range_{key}" for key in keys),
            f"{parent_range_no} AS wider_no",
            "cut_no",
            "cut",
            f"lead(cut) OVER ({_window_over([*keys, parent_range_no], ['cut_no'])}) AS next_cut",
        )
        join_conditions = [
            *(f"{key} = range_{key}" for key in keys),
            f"{SLICE} = wider_no",
            f"(cut IS NULL OR cut <= {place})",
            f"(next_cut IS NULL OR {place} < next_cut)",
        ]
        joined = rows.join(
            broadcast_if_small(ranges), F.expr(" AND ".join(join_conditions)), "left"
        )
        rows = joined.withColumn(SLICE, F.col("cut_no")).select(rows.columns)
    return rows


def _window_over(partition: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition)} " if partition else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"
