"""Size-checked broadcasts and pruning filters that avoid shuffling the large side of a join."""

from __future__ import annotations

import heapq
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.times import DAY_MS, to_epoch_day
from apptrail.workspace import checkpointed

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
MAX_LISTED_DAYS = 10_000
MAX_DAY_RANGES = 32


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, is_stored: bool = False
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is within the row and byte limits.

    Spark estimates an aggregate to be as large as its input, so it would start shuffling the other
    side of a join before learning the actual size. Above ``max_rows`` or ``BROADCAST_BYTES``, the
    join shuffles as usual. The checkpoint is skipped if ``df`` is cached or ``is_stored`` is set.
    """
    if not (is_stored or df.is_cached):
        df = checkpointed(df)
    n_rows, n_bytes = df.selectExpr("count(*)", f"sum({_row_size_sql(df)})").first()
    return (
        F.broadcast(df)
        if n_rows <= max_rows and (n_bytes or 0) <= BROADCAST_BYTES
        else df
    )


def _row_size_sql(df: DataFrame) -> str:
    """Build SQL that estimates row size: eight bytes per column, plus variable-length values."""
    sizes = [f"{8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            value = f"to_json(`{name}`)" if "<" in dtype else f"`{name}`"
            sizes.append(f"coalesce(octet_length({value}), 0)")
    return " + ".join(sizes)


def build_time_range_filter(
    df: DataFrame, first_ms: str, last_ms: str, margin_ms: int = 0
) -> Column:
    """Build a predicate that matches every time range within ``margin_ms`` of a range in ``df``.

    It lists ranges of whole days, so Parquet can evaluate it against a file's min/max statistics.
    The ranges are split at the widest gaps between the covered days.
    """
    first_day = to_epoch_day(f"{first_ms} - {margin_ms}")
    last_day = to_epoch_day(f"{last_ms} + {margin_ms}")
    covered_days = df.select(F.explode(F.sequence(first_day, last_day))).distinct()
    days = sorted(day for (day,) in covered_days.take(MAX_LISTED_DAYS + 1))
    if not 0 < len(days) <= MAX_LISTED_DAYS:
        return F.lit(bool(days))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    gaps = sorted(
        heapq.nlargest(MAX_DAY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [days[0], *chain.from_iterable(gaps), days[-1]]
    overlap_predicates = (
        f"({last_ms} >= {start * DAY_MS} AND {first_ms} < {(end + 1) * DAY_MS})"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(overlap_predicates))
