"""Route topic messages to one directory per record kind, without parsing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apptrail.folders import Folder
from apptrail.functions.lines import detect_record_kind
from apptrail.schemas import POSITION, POSITION_SCHEMA
from apptrail.sources.tables import create_empty_df
from apptrail.streaming.job import DEFAULT_TRIGGER_SECONDS, JobSettings

ROUTED_SCHEMA = f"{POSITION_SCHEMA}, msg_value binary, kind string"


def start_routing(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
    """Write raw payloads partitioned by ``kind``: ``startup``, ``error``, ``page`` or ``unknown``.

    Spark's file sink logs the files of each batch, so readers see every message exactly once.
    """
    kind = detect_record_kind("line").alias("kind")
    routed = settings.lines(spark).select(*POSITION, "msg_value", kind)
    writer = settings.writer(routed, DEFAULT_TRIGGER_SECONDS)
    return settings.start(
        writer.format("parquet").partitionBy("kind"), spark, settings.store
    )


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    """Read all routed messages. Filtering on ``kind`` enables partition pruning."""
    if not Folder(spark, root).names():
        return create_empty_df(spark, ROUTED_SCHEMA)
    return spark.read.schema(ROUTED_SCHEMA).parquet(root)


def log_kind_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``kind`` partition that each message was routed to."""
    settings = JobSettings.one_off(spark, data_dir, "routing")
    start_routing(spark, settings).awaitTermination()
    return read_routed(spark, settings.store).drop("msg_value")
