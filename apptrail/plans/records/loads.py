"""Loading the topic into one typed table per record kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apptrail.operators.records import decode, with_line
from apptrail.schemas import ERROR, PAGE_VISIT, POSITION, STARTUP, RecordKind
from apptrail.sinks.message_tables import append_new_messages
from apptrail.sources.tables import read_messages
from apptrail.workspace import new_temp_path


def decode_records(messages: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the position and typed columns of every message that decodes as ``kind``."""
    return decode(with_line(messages), kind).select(*POSITION, *kind.columns)


def load_records(messages: DataFrame, kind: RecordKind, path: str) -> DataFrame:
    """Idempotently append records of ``kind`` to the table at ``path`` and return the table."""
    return append_new_messages(
        messages, path, lambda batch: decode_records(batch, kind)
    )


def startup_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load app startups into a typed table, allowing missing fields and any timestamp."""
    return load_records(
        read_messages(spark, data_dir), STARTUP, new_temp_path(spark, "startups")
    )


def page_visit_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load page visits into a typed table. Missing numeric fields default to 0."""
    return load_records(
        read_messages(spark, data_dir), PAGE_VISIT, new_temp_path(spark, "visits")
    )


def error_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load app errors into a typed table, including full stack traces."""
    return load_records(
        read_messages(spark, data_dir), ERROR, new_temp_path(spark, "errors")
    )
