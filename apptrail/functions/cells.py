"""Cell encoding for the counter store: two row key layouts and 8-byte totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_BYTES = 8
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PART_LENGTH = len("yyyy-MM-dd_")


@dataclass(frozen=True)
class CellLayout:
    """A counter's column family, qualifier and row key order (day first or city first)."""

    family: str
    qualifier: str
    day_first: bool

    def row_key(self, day: str = "day", city: str = "city") -> Column:
        prefix, suffix = (day, city) if self.day_first else (city, day)
        return F.concat(prefix, F.lit("_"), suffix)

    def holds_total(self) -> Column:
        """Check whether a ``counter_cells`` row stores a total in this layout."""
        return (
            (F.col("col_family") == self.family)
            & (F.col("qualifier") == self.qualifier)
            & (F.octet_length("cell_value") == TOTAL_BYTES)
        )

    def day_in_key(self, row_key: str = "row_key") -> Column:
        """Extract the day from the row key.

        Returns null unless a valid, underscore-delimited date is at the expected end of the key.
        """
        pattern = (
            rf"\A({_DATE_PATTERN})_" if self.day_first else rf"_({_DATE_PATTERN})\z"
        )
        return F.regexp_extract(row_key, pattern, 1).try_cast("date").cast("string")

    def city_in_key(self, row_key: str = "row_key") -> Column:
        """Extract the city from the row key by position, since it may contain underscores."""
        start = _DATE_PART_LENGTH + 1 if self.day_first else 1
        return F.expr(
            f"substring({row_key}, {start}, length({row_key}) - {_DATE_PART_LENGTH})"
        )


# The column families and qualifiers of the counter store.
CITY_FIRST = CellLayout(family="info", qualifier="count", day_first=False)
DAY_FIRST = CellLayout(family="StatisticData", qualifier="clickCount", day_first=True)


def city_label(city: str) -> Column:
    """Return the city key for startup counts. A null city shares a row with the string "null"."""
    return F.expr(f"coalesce({city}, 'null')")


def total_to_bytes(total: str) -> Column:
    """Encode a total as an 8-byte signed big-endian integer."""
    return F.expr(f"unhex(lpad(hex({total}), {2 * TOTAL_BYTES}, '0'))")


def total_from_bytes(value: str) -> Column:
    """Decode the output of :func:`total_to_bytes`. A negative base makes ``conv`` keep the sign."""
    return F.expr(f"bigint(conv(hex({value}), 16, -10))")
