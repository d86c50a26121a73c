"""Date arithmetic on epoch milliseconds, independent of the session time zone.

Jobs group and join on *epoch days* (days since 1970-01-01) and format them as a final step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Timestamps from 1582-10-16 through 9999-12-30, inclusive, have a Gregorian date with a
# four-digit year in every time zone.
MIN_VALID_TIME_MS = -12_219_206_400_000
MAX_VALID_TIME_MS = 253_402_214_399_999


def is_in_date_range(ms: str) -> Column:
    """Check whether a device timestamp is in the supported date range. Never returns null."""
    return F.expr(
        f"{ms} IS NOT NULL AND {ms} BETWEEN {MIN_VALID_TIME_MS} AND {MAX_VALID_TIME_MS}"
    )


def is_clock_set(ms: str) -> Column:
    """Check whether a device timestamp is valid and after the epoch. Unset clocks report <= 0."""
    return F.expr(f"{ms} IS NOT NULL AND {ms} BETWEEN 1 AND {MAX_VALID_TIME_MS}")


def floor_to_multiple(value: str, width: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``width``."""
    return F.expr(f"{value} - pmod({value}, {width})")


def floor_div(value: str, width: int) -> Column:
    """Divide ``value`` by ``width``, rounding down."""
    return F.expr(f"({value} - pmod({value}, {width})) div {width}")


def to_wall_clock_ms(ms: str, time_zone: str) -> Column:
    """Shift a timestamp so that, read as UTC, it gives the wall-clock time in ``time_zone``."""
    if time_zone == "UTC":
        return F.expr(ms)
    return F.unix_millis(
        F.from_utc_timestamp(F.expr(f"timestamp_millis({ms})"), time_zone)
    )


def to_epoch_day(ms: str) -> Column:
    """Convert epoch milliseconds to the epoch day in UTC."""
    return floor_div(ms, DAY_MS)


def format_epoch_day(epoch_day: str) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return F.expr(f"string(date_from_unix_date(int({epoch_day})))")


def iso_weekday(epoch_day: str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7). Epoch day 0 was a Thursday."""
    return F.expr(f"int(pmod({epoch_day} + 3, 7) + 1)")


def truncate_to_week(epoch_day: str) -> Column:
    """Truncate an epoch day to the Monday that starts its week."""
    return F.expr(f"{epoch_day} - pmod({epoch_day} + 3, 7)")


def truncate_to_month(epoch_day: str) -> Column:
    """Truncate an epoch day to the first day of its month."""
    return F.expr(
        f"{epoch_day} - dayofmonth(date_from_unix_date(int({epoch_day}))) + 1"
    )
