"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from apptrail.specs import load_specs

SPECS = load_specs()

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table under ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_spec(result_df: DataFrame, spec_name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the named SQL spec, and return the row count."""
    return assert_matches_statement(result_df, SPECS[spec_name], data_dir)


def assert_matches_statement(
    result_df: DataFrame, statement: str, data_dir: str
) -> int:
    expected = connect_duckdb(data_dir).sql(statement)
    expected_types = [_SPARK_TYPES[str(column_type)] for column_type in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"
    return actual_rows.total()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its file scans."""
    df.collect()

    def sum_scan_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(plan.plan())
        return sum(
            sum_scan_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
