"""Path formatting and parsing for the raw archive's minute buckets."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from apptrail.functions.times import DAY_MS, HOUR_MS, MINUTE_MS

# A bucket's path is its arrival minute as yyyyMM/dd/HHmm. Its lines are CRLF-terminated.
BUCKET_PATH_PATTERN = r"\A[0-9]{6}/[0-9]{2}/[0-9]{4}\z"
LINE_END = "\r\n"


def format_bucket_path(wall_clock_ms: str) -> Column:
    """Format a wall-clock time, in milliseconds since 1970-01-01 00:00, as a bucket path.

    Avoids ``date_format``, which uses the session time zone, where some local times do not exist.
    """
    ms_of_day = f"pmod({wall_clock_ms}, {DAY_MS})"
    date = f"date_from_unix_date(int(({wall_clock_ms} - {ms_of_day}) div {DAY_MS}))"
    year_month = f"year({date}) * 100 + month({date})"
    hour_minute = (
        f"{ms_of_day} div {HOUR_MS} * 100 + {ms_of_day} % {HOUR_MS} div {MINUTE_MS}"
    )
    widths = {year_month: 6, f"day({date})": 2, hour_minute: 4}
    parts = (f"lpad(string({part}), {width}, '0')" for part, width in widths.items())
    return F.expr(" || '/' || ".join(parts))


def parse_bucket_end(path: str | None) -> datetime | None:
    """Return the bucket's end time in UTC, or None if the path is not a valid minute."""
    try:
        start = datetime.strptime(path or "", "%Y%m/%d/%H%M")
        return start.replace(tzinfo=timezone.utc) + timedelta(minutes=1)
    except (ValueError, OverflowError):
        return None


def is_bucket(path: str) -> Column:
    return F.col(path).rlike(BUCKET_PATH_PATTERN)
