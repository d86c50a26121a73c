"""Classify log lines for the startup counters as either counted or skipped with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.cells import CITY_FIRST, DAY_FIRST, CellLayout, city_label
from apptrail.functions.conditions import all_not_null
from apptrail.functions.lines import contains_any, may_have_key
from apptrail.functions.times import (
    to_epoch_day,
    format_epoch_day,
    is_in_date_range,
    to_wall_clock_ms,
)
from apptrail.operators import records
from apptrail.operators.plain_startups import parse_plain_startup
from apptrail.schemas import ERROR, MARKERS, PAGE_VISIT, RECORD_KINDS, STARTUP

# Columns that must be non-null in a validated startup.
REQUIRED_COLUMNS = ("city", "user_id", "app_id")
# Columns used to derive a startup's day and city grouping key.
COUNTING_COLUMNS = ("start_time_ms", "city")
OTHER_MARKERS = (ERROR.marker, PAGE_VISIT.marker)

COUNTED = "counted"
OTHER_KIND = "other_kind"


@dataclass(frozen=True)
class CounterProfile:
    """Configuration of a startup counter: validation, cell layout and trigger interval."""

    name: str
    validates: bool
    layout: CellLayout
    trigger_seconds: float


UNFILTERED = CounterProfile(
    "all", validates=False, layout=CITY_FIRST, trigger_seconds=3
)
VALIDATED = CounterProfile(
    "validated", validates=True, layout=DAY_FIRST, trigger_seconds=5
)
PROFILES = (UNFILTERED, VALIDATED)


def has_marker() -> Column:
    return contains_any("line", MARKERS)


def lacks_required_field() -> Column:
    """Check for a missing required field, only on lines that contain the startup marker."""
    return contains_any("line", [STARTUP.marker]) & ~all_not_null(*REQUIRED_COLUMNS)


def passes_validation() -> Column:
    return has_marker() & ~lacks_required_field()


def is_other_kind() -> Column:
    """Check whether the error or page marker is a top-level key, not just text in a value."""
    return records.has_any_key(OTHER_MARKERS)


def disposition(profile: CounterProfile) -> Column:
    """Return the first applicable reason to skip a line, or ``counted`` if there is none.

    Requires the startup columns from :func:`apptrail.operators.records.with_fields`.
    """
    skip_conditions = {
        "no_marker": ~has_marker() if profile.validates else None,
        "malformed": ~records.is_well_formed(),
        OTHER_KIND: is_other_kind(),
        "unknown_field": records.has_unknown_key(STARTUP),
        "bad_type": ~records.has_valid_numbers(STARTUP),
        "missing_required": lacks_required_field() if profile.validates else None,
        "bad_time": ~is_in_date_range("start_time_ms"),
    }
    labels = [
        F.when(condition, reason)
        for reason, condition in skip_conditions.items()
        if condition is not None
    ]
    return F.coalesce(*labels, F.lit(COUNTED))


def with_fast_path_disposition(
    lines: DataFrame,
    profile: CounterProfile,
    columns: Sequence[str] = tuple(STARTUP.columns),
    line: str = "line",
) -> DataFrame:
    """Add startup ``columns`` and ``reason`` for lines that the fast path recognises as valid.

    Other lines get a null reason and must fall back to :func:`disposition`. ``columns`` must
    include the start time. ``line`` may also name a binary payload column.
    """
    required_cols = ("app_version", *REQUIRED_COLUMNS) if profile.validates else ()
    reason = F.when(F.col("is_other"), OTHER_KIND).when(
        is_in_date_range("start_time_ms"), COUNTED
    )
    return (
        lines.withColumn(
            "plain", parse_plain_startup(line, columns, required_cols, OTHER_MARKERS)
        )
        .selectExpr("* EXCEPT (plain)", "plain.*")
        .withColumn("reason", reason)
        .drop("is_other")
    )


def prefilter_messages(
    messages: DataFrame, profile: CounterProfile, keeps_others: bool = False
) -> DataFrame:
    """Use the fast path to drop other record kinds and flag valid startups as ``is_counted``.

    Flagged messages get ``COUNTING_COLUMNS`` in place of their payload; the rest need full
    decoding. With ``keeps_others``, other record kinds are retained with a null payload.
    """
    labelled = with_fast_path_disposition(
        messages, profile, COUNTING_COLUMNS, "msg_value"
    )
    if not keeps_others:
        labelled = labelled.filter(f"reason IS DISTINCT FROM '{OTHER_KIND}'")
    return labelled.selectExpr(
        "* EXCEPT (reason, msg_value)",
        f"reason <=> '{COUNTED}' AS is_counted",
        "if(reason IS NULL, msg_value, NULL) AS msg_value",
    )


def count_fast_path_messages(
    messages: DataFrame,
    profile: CounterProfile,
    time_zone: str,
    group_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate fast-path startups into ``n_messages`` by epoch day and city in a single pass.

    Messages that need full decoding are grouped by payload and ``passthrough_cols`` instead.
    """
    prefiltered = prefilter_messages(
        messages.select(*group_cols, *passthrough_cols, "msg_value"), profile
    )
    fast_path_keys = (
        f"if(is_counted, {name}, NULL) AS {name}" for name in ("day", "city")
    )
    fallback_keys = (
        f"if(is_counted, NULL, {name}) AS {name}" for name in passthrough_cols
    )
    return (
        with_day_and_city(prefiltered, time_zone)
        .groupBy(
            *group_cols,
            "is_counted",
            "msg_value",
            *map(F.expr, (*fast_path_keys, *fallback_keys)),
        )
        .agg(F.expr("count(*) AS n_messages"))
    )


def is_quarantined(disposition_col: str) -> Column:
    """Check whether a line is quarantined. Page visits and errors are valid, though not counted."""
    return F.expr(f"{disposition_col} NOT IN ('{COUNTED}', '{OTHER_KIND}')")


def counted_startups(
    lines: DataFrame, profile: CounterProfile = VALIDATED
) -> DataFrame:
    """Return the startup lines counted under ``profile``, with their typed columns.

    Lines that cannot have a start time, about half of the traffic, are dropped before parsing.
    """
    # Without the generator, each filter predicate would revalidate the payload's encoding.
    lines = lines.withColumn("line", F.explode(F.array("line")))
    candidates = lines.filter(may_have_key("line", STARTUP.time_key))
    startups = records.decode(candidates, STARTUP).filter(
        is_in_date_range("start_time_ms")
    )
    return startups.filter(passes_validation()) if profile.validates else startups


def with_day_and_city(startups: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Set each startup's grouping key: ``day`` (epoch day in ``time_zone``) and ``city``.

    A start time outside the supported date range gives a null day.
    """
    local_ms = F.when(
        is_in_date_range("start_time_ms"), to_wall_clock_ms("start_time_ms", time_zone)
    )
    return (
        startups.withColumn("local_ms", local_ms)
        .withColumns({"day": to_epoch_day("local_ms"), "city": city_label("city")})
        .drop("local_ms")
    )


def count_by_day_and_city(
    startups: DataFrame,
    time_zone: str = "UTC",
    group_cols: Sequence[str] = (),
    **counts: Column,
) -> DataFrame:
    """Aggregate ``counts`` (``click_count`` by default) by day (``yyyy-MM-dd``) and city.

    ``group_cols`` lists additional columns to group by.
    """
    counts = counts or {"click_count": F.count("*")}
    return (
        with_day_and_city(startups, time_zone)
        .groupBy(*group_cols, "day", "city")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("day", format_epoch_day("day"))
    )


def with_usable_kind(lines: DataFrame) -> DataFrame:
    """Add ``kind``: the name of the record kind the line is valid for, or null if there is none."""
    kind_conditions = {
        STARTUP: records.decodes_as(STARTUP) & is_in_date_range("start_time_ms"),
        ERROR: records.decodes_as(ERROR),
        PAGE_VISIT: records.decodes_as(PAGE_VISIT),
    }
    kind_name = F.coalesce(
        *(F.when(condition, kind.name) for kind, condition in kind_conditions.items())
    )
    return records.with_fields(lines, RECORD_KINDS).select(
        *lines.columns, kind_name.alias("kind")
    )
