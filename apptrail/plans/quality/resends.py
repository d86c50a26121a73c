"""Deduplication of reloaded rows and client resends in the startup history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.schemas import STARTUP
from apptrail.sinks.tables import write_table_atomically
from apptrail.sources.history import read_startups
from apptrail.workspace import new_temp_path


def deduplicate_startups(startups: DataFrame) -> DataFrame:
    """Return one row per distinct startup, keeping the ``log_id`` of its first arrival.

    ``n_sent`` is the number of times the client sent it; ``n_rows`` is its input row count.
    """
    deliveries = startups.groupBy("log_id", "received_at", *STARTUP.columns).count()
    return (
        deliveries.groupBy(*STARTUP.columns)
        .agg(
            F.expr("min_by(log_id, struct(received_at, log_id)) AS log_id"),
            F.expr("count(*) AS n_sent"),
            F.expr("sum(count) AS n_rows"),
        )
        .select("log_id", *STARTUP.columns, "n_sent", "n_rows")
    )


def resent_record_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated startup history and return the written table."""
    deduplicated = deduplicate_startups(read_startups(spark, data_dir))
    return write_table_atomically(deduplicated, new_temp_path(spark, "clean-startups"))
