"""Bulk operations on the counter store: backfill from history, readback and repair."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.cells import CITY_FIRST, DAY_FIRST, total_from_bytes
from apptrail.functions.conditions import all_not_null
from apptrail.functions.times import is_in_date_range
from apptrail.operators.dispositions import (
    PROFILES,
    REQUIRED_COLUMNS,
    VALIDATED,
    CounterProfile,
    count_by_day_and_city,
)
from apptrail.operators.totals import totals_to_cells, cells_to_totals
from apptrail.sinks.job_tables import CELLS_TOKEN, COUNTER_TOTALS
from apptrail.sinks.store import Store
from apptrail.sinks.tables import write_table_atomically
from apptrail.sources.history import deduplicate_records, read_startups
from apptrail.sources.tables import read_table
from apptrail.workspace import checkpointed, new_temp_path


def history_counts(startups: DataFrame) -> DataFrame:
    """Compute ``all_count`` and ``validated_count`` per day and city from the typed history."""
    in_range = startups.filter(is_in_date_range("start_time_ms"))
    in_range = in_range.withColumn("is_valid", all_not_null(*REQUIRED_COLUMNS))
    return count_by_day_and_city(
        deduplicate_records(in_range, "start_time_ms", "city", "is_valid"),
        all_count=F.count("*"),
        validated_count=F.count_if("is_valid"),
    )


def _select_counter_totals(counts: DataFrame, profile: CounterProfile) -> DataFrame:
    """Select ``row_key`` and non-zero ``click_count`` for one counter profile."""
    totals = counts.select(profile.layout.row_key(), f"{profile.name}_count")
    return totals.toDF("row_key", "click_count").filter("click_count > 0")


def export_cells(startups: DataFrame, path: str) -> DataFrame:
    """Write both counters' cells for a bulk load, range-partitioned and sorted by row-key bytes."""
    counts = checkpointed(history_counts(startups))
    unfiltered, validated = (
        totals_to_cells(_select_counter_totals(counts, p), p.layout) for p in PROFILES
    )
    return write_table_atomically(
        unfiltered.unionByName(validated).orderBy("row", "family"), path
    )


def counter_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cells of both layouts and return them with keys as strings and values in hex."""
    return export_cells(
        read_startups(spark, data_dir), new_temp_path(spark, "cells")
    ).selectExpr(
        "string(row) AS row_key",
        "string(family) AS col_family",
        "string(qualifier) AS qualifier",
        "hex(value) AS value_hex",
    )


def decode_counter_cells(cells: DataFrame) -> DataFrame:
    """Decode both counters' totals into one row per day and city, with null for a missing cell.

    Skips cells that belong to other columns, have the wrong length or lack a valid date in the key.
    """
    is_validated = DAY_FIRST.holds_total()
    day = F.when(is_validated, DAY_FIRST.day_in_key()).otherwise(
        CITY_FIRST.day_in_key()
    )
    city = F.when(is_validated, DAY_FIRST.city_in_key()).otherwise(
        CITY_FIRST.city_in_key()
    )
    total = total_from_bytes("cell_value")
    return (
        cells.filter(is_validated | CITY_FIRST.holds_total())
        .withColumns({"day": day, "city": city})
        .filter("day IS NOT NULL")
        .groupBy("day", "city")
        .agg(
            F.max(F.when(~is_validated, total)).alias("all_count"),
            F.max(F.when(is_validated, total)).alias("validated_count"),
        )
    )


def counter_store_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counter store as a table of totals per day and city."""
    return decode_counter_cells(read_table(spark, data_dir, "counter_cells"))


def repair_totals(store: Store, startups: DataFrame) -> DataFrame:
    """Reconcile the validated counter with a recount of the history and report the action per key.

    Keys missing from the history keep their total. Only new or changed totals are upserted, so
    the repair is idempotent. The counter that owns ``store`` must be stopped while this runs.
    """
    recount = _select_counter_totals(history_counts(startups), VALIDATED).toDF(
        "row_key", "validated_count"
    )
    stored = store.read(COUNTER_TOTALS).withColumnRenamed("click_count", "stored_count")
    report = checkpointed(
        stored.join(recount, "row_key", "full").selectExpr(
            "row_key",
            "stored_count",
            "coalesce(validated_count, stored_count) AS click_count",
            """CASE WHEN stored_count IS NULL THEN 'insert'
                    WHEN validated_count IS NULL THEN 'keep'
                    WHEN validated_count = stored_count THEN 'confirm'
                    ELSE 'update' END AS action""",
        )
    )
    corrections = report.filter("action IN ('insert', 'update')")
    store.commit(f"repair-{uuid.uuid4().hex}", {COUNTER_TOTALS: corrections})
    return report


def counter_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a durable copy of the validated counter's cells from the startup history."""
    store = Store(spark, new_temp_path(spark, "repaired-totals"))
    cells = read_table(spark, data_dir, "counter_cells")
    store.commit(CELLS_TOKEN, {COUNTER_TOTALS: cells_to_totals(cells, DAY_FIRST)})
    return repair_totals(store, read_startups(spark, data_dir))
