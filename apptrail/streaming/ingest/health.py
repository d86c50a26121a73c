"""Hourly ingestion health metrics per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import HOUR_MS, floor_to_multiple
from apptrail.operators.dispositions import with_usable_kind
from apptrail.schemas import ERROR, PAGE_VISIT, PARTITION, STARTUP
from apptrail.sinks.store import Store, Table
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

INGEST_HEALTH = Table(
    "ingest_health",
    "topic string, partition_id bigint, hour_start_ms bigint, n_messages bigint, "
    "n_startups bigint, n_errors bigint, n_views bigint, n_unusable bigint, n_bytes bigint",
    key=(*PARTITION, "hour_start_ms"),
)


def start_ingest_health(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
    """Count each partition's messages by arrival hour and usable record kind."""
    metrics = (
        with_usable_kind(settings.lines(spark))
        .groupBy(
            *PARTITION,
            floor_to_multiple("unix_millis(arrived_at)", HOUR_MS).alias(
                "hour_start_ms"
            ),
        )
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr(f"count_if(kind = '{STARTUP.name}') AS n_startups"),
            F.expr(f"count_if(kind = '{ERROR.name}') AS n_errors"),
            F.expr(f"count_if(kind = '{PAGE_VISIT.name}') AS n_views"),
            F.expr("count_if(kind IS NULL) AS n_unusable"),
            F.expr("sum(coalesce(octet_length(msg_value), 0)) AS n_bytes"),
        )
    )
    return start_job(metrics, settings, Store(spark, settings.store), _upsert_health)


def _upsert_health(batch: Batch) -> None:
    batch.commit({INGEST_HEALTH: batch.rows})


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts by kind (including unusable) and total bytes per partition and hour."""
    return run_job_once(spark, data_dir, start_ingest_health, INGEST_HEALTH)
