"""Run both counters on one stream and write their totals as binary key-value store cells."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.cells import TOTAL_BYTES, total_from_bytes, total_to_bytes
from apptrail.functions.times import format_epoch_day
from apptrail.operators import records
from apptrail.operators.dispositions import (
    COUNTED,
    PROFILES,
    disposition,
    with_day_and_city,
)
from apptrail.operators.offsets import DEFAULT_GROUP, get_group_positions
from apptrail.schemas import STARTUP
from apptrail.sinks.job_tables import PARTITION_BY_ROW_KEY_DAY, CELLS_TOKEN
from apptrail.sinks.store import Store, Table
from apptrail.sources.tables import read_table
from apptrail.streaming.consumer import ConsumerBatch, start_consumer
from apptrail.streaming.job import DEFAULT_TRIGGER_SECONDS, JobSettings, run_job_once

CELLS = Table(
    "cells",
    "row_key binary, col_family binary, qualifier binary, cell_value binary",
    key=("row_key", "col_family", "qualifier"),
    partition=PARTITION_BY_ROW_KEY_DAY,
)


def start_cell_sync(
    spark: SparkSession,
    settings: JobSettings,
    positions: DataFrame | None = None,
    cells: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert both counters' totals into the cells table, leaving other cells unchanged.

    ``cells`` are imported once. Each line is parsed once for both counters, and each batch commits
    only the changed cells, together with the next offsets.
    """
    store = Store(spark, settings.store)
    if cells is not None:
        store.commit(
            CELLS_TOKEN,
            {CELLS: cells.select([F.col(c).cast("binary") for c in CELLS.columns])},
        )

    def process_batch(batch: ConsumerBatch) -> None:
        increments = batch.keep(_compute_increments(batch.keep(_summary(batch.rows))))
        batch.commit(
            {
                CELLS: _apply_increments(
                    store.read_matching(CELLS, increments, CELLS.key), increments
                )
            }
        )

    return start_consumer(
        spark, settings, store, process_batch, DEFAULT_TRIGGER_SECONDS, positions
    )


def _summary(messages: DataFrame) -> DataFrame:
    startups = records.with_fields(records.with_line(messages), [STARTUP])
    counted_flags = {
        f"n_{profile.name}": disposition(profile) == COUNTED for profile in PROFILES
    }
    flagged = with_day_and_city(startups.withColumns(counted_flags))
    return flagged.groupBy("day", "city").agg(
        *(F.count_if(name).alias(name) for name in counted_flags)
    )


def _compute_increments(summary: DataFrame) -> DataFrame:
    daily_counts = summary.withColumn("day", format_epoch_day("day"))
    profile_increments = (
        daily_counts.filter(f"n_{profile.name} > 0").select(
            profile.layout.row_key().cast("binary").alias("row_key"),
            F.lit(profile.layout.family.encode()).alias("col_family"),
            F.lit(profile.layout.qualifier.encode()).alias("qualifier"),
            F.col(f"n_{profile.name}").alias("n"),
        )
        for profile in PROFILES
    )
    return (
        reduce(DataFrame.union, profile_increments)
        .groupBy(*CELLS.key)
        .agg(F.sum("n").alias("n"))
    )


def _apply_increments(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Add increments to the stored cells, treating missing or wrong-length values as 0.

    Totals wrap around on 64-bit overflow, matching the key-value store.
    """
    previous_total = F.when(
        F.length("cell_value") == TOTAL_BYTES, total_from_bytes("cell_value")
    ).otherwise(0)
    total_sql = (
        f"coalesce(try_add(before, n), before - {2**63 - 1} - 1 + n - {2**63 - 1} - 1)"
    )
    cells = increments.join(stored, list(CELLS.key), "left").withColumn(
        "before", previous_total
    )
    return cells.withColumn("cell_value", total_to_bytes(total_sql))


def counter_cell_sync_job(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Update the stored cells starting from the group's offsets, and return all cells."""
    positions = get_group_positions(
        read_table(spark, data_dir, "offset_commits"), group
    )
    start_query = partial(
        start_cell_sync,
        positions=positions,
        cells=read_table(spark, data_dir, "counter_cells"),
    )
    cells = run_job_once(spark, data_dir, start_query, CELLS)
    return cells.selectExpr(
        *(f"string({c}) AS {c}" for c in CELLS.key), "hex(cell_value) AS value_hex"
    )
