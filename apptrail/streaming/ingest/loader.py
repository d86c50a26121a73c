"""Incrementally load incoming messages into the three typed record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apptrail.plans.records.loads import load_records
from apptrail.schemas import POSITION, RECORD_KINDS
from apptrail.streaming.job import DEFAULT_TRIGGER_SECONDS, JobSettings


def start_record_loader(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
    """Append new records to the ``startup``, ``error`` and ``page`` tables in the store directory.

    The checkpoint prevents rereading input from earlier runs. Each table also tracks its own
    offsets, so a replay or a lost checkpoint does not create duplicates.
    """

    def load_batch(messages: DataFrame, _: int) -> None:
        messages.persist()
        try:
            for kind in RECORD_KINDS:
                load_records(messages, kind, f"{settings.store}/{kind.name}")
        finally:
            messages.unpersist()

    payloads = settings.messages(spark).select(*POSITION, "msg_value")
    writer = settings.writer(payloads, DEFAULT_TRIGGER_SECONDS)
    return settings.start(writer.foreachBatch(load_batch), spark)
