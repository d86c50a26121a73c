"""Expand aggregated counts back into individual rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

_COPIES_PER_CHUNK = 10_000


def replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row ``count_expr`` (SQL) times, exploding in chunks to bound array size."""
    chunks = df.filter(f"{count_expr} > 0").selectExpr(
        "*",
        f"explode(sequence(bigint({count_expr}), 1L, -{_COPIES_PER_CHUNK}L)) AS copies_left",
    )
    explode_expr = f"explode(array_repeat(0, int(least(copies_left, {_COPIES_PER_CHUNK})))) AS copy"
    return chunks.selectExpr("*", explode_expr).select(df.columns)
