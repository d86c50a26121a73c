"""Tables loaded incrementally from the topic's messages.

Each table is partitioned by offset block and has a ledger of the offset intervals already loaded,
whether or not they produced rows. Each load:

1. pushes down a filter that excludes the longest loaded ranges from the message scan;
2. subtracts the ledger from the remaining offsets to find the new intervals;
3. reads payloads only for those intervals, and scans only their blocks of the table to skip rows
   already written by an interrupted load;
4. appends the rows to the table, and then the intervals to the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from apptrail.folders import Folder
from apptrail.operators.intervals import (
    INTERVALS_SCHEMA,
    offset_block,
    summarize_intervals,
    in_ranges,
    merged,
    to_offset_intervals,
    match_intervals,
)
from apptrail.schemas import POSITION
from apptrail.sources.tables import create_empty_df
from apptrail.workspace import checkpointed

TABLE_BLOCK = 1 << 24
# Only the longest ranges are pushed down. Offsets in the rest are read and checked in the ledger.
MAX_PUSHDOWN_RANGES = 256


def append_new_messages(
    messages: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform and append the messages that have not been loaded yet, and return the table.

    ``transform`` must preserve the topic, partition and offset columns. Messages may arrive in any
    order, and rerunning an interrupted load appends only the missing rows.
    """
    spark = messages.sparkSession
    table_dir = Folder(spark, path)
    ledger_dir = Folder(spark, f"{path}/_loaded/intervals")
    output_df = transform(messages)
    new_intervals = merged(to_offset_intervals(messages))
    reader = spark.read.schema(
        StructType([*output_df.schema, StructField("block", LongType())])
    )
    if table_dir.names() or ledger_dir.names():
        loaded_intervals = create_empty_df(spark, INTERVALS_SCHEMA)
        if ledger_dir.names():
            loaded_intervals = spark.read.schema(INTERVALS_SCHEMA).parquet(
                ledger_dir.path
            )
        loaded_ranges = merged(loaded_intervals, block=TABLE_BLOCK).orderBy(
            F.expr("from_offset - until_offset")
        )
        messages = messages.filter(
            ~in_ranges("msg_offset", loaded_ranges.take(MAX_PUSHDOWN_RANGES))
        )
        new_intervals = checkpointed(
            merged(to_offset_intervals(messages), without=loaded_intervals)
        )
        blocks = F.collect_set(offset_block("from_offset", TABLE_BLOCK)).alias("blocks")
        new_ranges = summarize_intervals(new_intervals, blocks).collect()
        if not new_ranges:
            return reader.parquet(path).drop("block")
        partition_filter = F.col("block").isin(
            {block for row in new_ranges for block in row.blocks}
        )
        existing_df = reader.parquet(path).filter(
            partition_filter & in_ranges("msg_offset", new_ranges)
        )
        messages = match_intervals(
            messages.filter(in_ranges("msg_offset", new_ranges)), new_intervals
        )
        output_df = transform(
            messages.join(existing_df.select(*POSITION), list(POSITION), "left_anti")
        )
    output_df = output_df.select("*", offset_block("msg_offset", TABLE_BLOCK))
    output_df.write.parquet(path, mode="append", partitionBy="block")
    new_intervals.write.parquet(ledger_dir.path, mode="append")
    return reader.parquet(path).drop("block")
