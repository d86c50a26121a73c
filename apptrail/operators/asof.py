"""As-of joins that enrich each event with the state in effect at its event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from apptrail.operators.timeline import Timeline


def with_latest_state(
    events: DataFrame,
    states: DataFrame,
    join_keys: Sequence[str],
    value_cols: Sequence[str],
    max_age_ms: int | None = None,
) -> DataFrame:
    """Match each event with the latest state for the same key at or before its event time.

    Both inputs need ``join_keys``, ``time_ms`` and ``log_id``. Duplicates count once, and ties
    between states at the same time go to the highest ``log_id``. The inputs are unioned into one
    timeline, which avoids pairwise row comparisons.

    Returns that timeline: ``join_keys``, ``time_ms``, ``is_event`` and a ``state`` struct with the
    ``log_id``, ``time_ms`` and ``value_cols`` of the state in effect. State rows match themselves.
    The struct is null for events with no matching state, or none within ``max_age_ms``.
    """
    common_cols = [*join_keys, "time_ms", "log_id"]
    combined = states.selectExpr(
        *common_cols, "false AS is_event", *value_cols
    ).unionByName(
        events.selectExpr(*common_cols, "true AS is_event"), allowMissingColumns=True
    )
    state_expr = (
        f"if(is_event, NULL, struct({', '.join(['log_id', 'time_ms', *value_cols])}))"
    )
    is_fresh = (
        "true" if max_age_ms is None else f"time_ms - state.time_ms <= {max_age_ms}"
    )
    return (
        Timeline.sampled(combined, join_keys, ["time_ms", "is_event", "log_id"])
        .with_latest("state", state_expr)
        .rows.selectExpr(
            *join_keys, "time_ms", "is_event", f"if({is_fresh}, state, NULL) AS state"
        )
    )
