"""Readers for stored tables: one Parquet file or directory per table under a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apptrail.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_messages")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS r) LIMIT 0"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker deserializes it."""
    return spark.createDataFrame(to_arrow_table(rows, schema), _parse_schema(schema))


def to_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Convert row mappings to an Arrow table. Missing columns are null; extra keys are ignored."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(_parse_schema(schema)))


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)
