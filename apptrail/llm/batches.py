"""Helpers for applying Python functions to rows exchanged with the JVM as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limit the rows materialized as Python objects at once, since each may hold a whole document.
BATCH_ROWS = 512


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_of(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, table.num_rows, BATCH_ROWS):
        yield from zip(
            *(column.to_pylist() for column in table.slice(start, BATCH_ROWS).columns)
        )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, BATCH_ROWS)):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def rows_to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(rows_to_batches(rows, schema), schema)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` ranges whose sizes sum to at most ``max_size``.

    An element larger than ``max_size`` gets its own range.
    """
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(ends.searchsorted(ends[start] - sizes[start] + max_size, "right")),
        )
        yield start, stop
        start = stop


def split_batches_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of ``text``, or one oversized document."""
    for batch in batches:
        for start, stop in slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition, streaming its rows as tuples."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            transform(chain.from_iterable(map(rows_of, batches))), arrow_schema
        )

    return df.mapInArrow(process_partition, schema)


def flat_map(
    df: DataFrame, transform: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``transform`` with each row's column values and flatten the results."""
    return map_partitions(
        df, lambda rows: (out for row in rows for out in transform(*row)), schema
    )
