"""Writers for plain Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from io import BytesIO

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from apptrail.folders import Folder
from apptrail.sources.tables import to_arrow_table


def append_new_rows(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Append rows whose key is not already in the table, and return the table.

    The load is idempotent: a rerun adds nothing, and a retry after a partial load adds the rest.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    if Folder(spark, path).names():
        existing_keys = reader.parquet(path).select(*key_cols)
        df = df.join(existing_keys, list(key_cols), "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)
    return reader.parquet(path)


def write_table_atomically(df: DataFrame, path: str) -> DataFrame:
    """Write a table atomically and return it. The path must not already exist."""
    spark = df.sparkSession
    with Folder(spark, path).publishing() as staging_dir:
        df.write.mode("append").parquet(staging_dir.path)
    return spark.read.schema(df.schema).parquet(path)


def write_local_rows(rows: Iterable[Mapping], schema: str, folder: Folder) -> None:
    """Write a small set of driver-side rows as a new table, without starting a Spark job."""
    buffer = BytesIO()
    pq.write_table(to_arrow_table(rows, schema), buffer)
    (folder / "part-00000.parquet").write_bytes(buffer.getvalue())
