"""Row-level predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null. Empty strings count as non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns) or "true")
