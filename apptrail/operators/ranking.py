"""Per-group rankings, shares and modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    score_col: str,
    tiebreak_cols: Sequence[str],
    places: int,
) -> DataFrame:
    """Return the top ``places`` rows per group by score, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    window = Window.partitionBy(*group).orderBy(F.desc(score_col), *tiebreak_cols)
    return df.withColumn("place", F.row_number().over(window)).filter(
        f"place <= {places:d}"
    )


def with_share(df: DataFrame, group: Sequence[str], count_col: str) -> DataFrame:
    """Add ``share``, each row's fraction of its group's ``count_col`` total.

    Group columns must not be null.
    """
    totals = df.groupBy(*group).agg(F.sum(count_col).alias("group_total"))
    share = f"{count_col} / group_total AS share"
    return df.join(totals, list(group)).selectExpr(*df.columns, share)


def mode_per_group(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent ``value_col``, breaking ties by the smallest value."""
    counts = df.groupBy(*group, value_col).count()
    return top_per_group(counts, group, "count", [value_col], places=1).select(
        *group, value_col
    )
