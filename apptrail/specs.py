"""Reference SQL queries that define each job's expected output for testing.

A job's query is in ``<job>.sql`` next to its code and runs on DuckDB, with the stored tables as
views. Shared definitions are in ``spec_terms.sql``. The queries favour obvious correctness over
performance and are never run by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_PATH = _PACKAGE_DIR / "spec_terms.sql"


def load_specs() -> dict[str, str]:
    """Load the full reference query for each job that has one, keyed by job function name."""
    return {
        path.stem: with_shared_sql(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.glob("*/**/*.sql"))
    }


def with_shared_sql(query: str, extra_lines_sql: str | None = None) -> str:
    """Prepend the shared SQL to a query. ``extra_lines_sql`` selects additional lines to decode."""
    shared_sql = _SHARED_SQL_PATH.read_text(encoding="utf-8")
    if extra_lines_sql:
        shared_sql = shared_sql.replace(
            "/* more lines */", f"UNION ALL BY NAME {extra_lines_sql}"
        )
    return f"{shared_sql}\nSELECT * FROM (\n{query})"
