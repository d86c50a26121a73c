"""Convert totals by row key to and from counter cells, and apply increments to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.cells import CellLayout, total_from_bytes, total_to_bytes


def cells_to_totals(cells: DataFrame, layout: CellLayout) -> DataFrame:
    """Decode one counter's cells into ``row_key`` and ``click_count``, for any row key format."""
    counter_cells = cells.filter(layout.holds_total())
    return counter_cells.select(
        "row_key", total_from_bytes("cell_value").alias("click_count")
    )


def totals_to_cells(totals: DataFrame, layout: CellLayout) -> DataFrame:
    """Encode totals as cells with binary ``row``, ``family``, ``qualifier`` and ``value``."""
    return totals.select(
        F.encode("row_key", "UTF-8").alias("row"),
        F.lit(layout.family.encode()).alias("family"),
        F.lit(layout.qualifier.encode()).alias("qualifier"),
        total_to_bytes("click_count").alias("value"),
    )


def add_to_totals(
    totals: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to ``totals`` by key, summing each non-key column. New keys start at 0."""
    sums = (
        F.expr(f"sum({name}) AS {name}") for name in totals.columns if name not in key
    )
    return totals.unionByName(increments).groupBy(*key).agg(*sums)


def running_totals(
    totals: DataFrame, increments: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    """Return totals after each increment. Expects at most one row per key and ``order_column``."""
    over_clause = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {order_column} ROWS UNBOUNDED PRECEDING)"
    sums = (
        f"sum({name}) {over_clause} AS {name}"
        for name in totals.columns
        if name not in key
    )
    rows = totals.unionByName(increments, allowMissingColumns=True)
    return rows.selectExpr(order_column, *key, *sums).filter(
        f"{order_column} IS NOT NULL"
    )
