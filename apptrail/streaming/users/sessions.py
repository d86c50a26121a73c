"""Streaming sessionization of startup, page visit and error events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.operators.events import parse_user_events
from apptrail.operators.sessions import (
    SESSION_GAP_MS,
    merge_spans,
    aggregate_slot_spans,
)
from apptrail.schemas import APP_USER, ERROR, PAGE_VISIT, RECORD_KINDS, STARTUP
from apptrail.sinks.store import Store, Table
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

USER_SESSIONS = Table(
    "user_sessions",
    "app_id string, user_id string, start_ms bigint, end_ms bigint, "
    "n_startups bigint, n_views bigint, n_errors bigint",
    key=(*APP_USER, "start_ms"),
    deleted_if="n_startups + n_views + n_errors = 0",
    period=("start_ms", "end_ms"),
)
_COUNT_EXPRS = {
    "n_startups": f"count_if(kind = '{STARTUP.name}')",
    "n_views": f"count_if(kind = '{PAGE_VISIT.name}')",
    "n_errors": f"count_if(kind = '{ERROR.name}')",
}


def start_user_sessions(
    spark: SparkSession, settings: JobSettings, gap_ms: int = SESSION_GAP_MS
) -> StreamingQuery:
    """Incrementally upsert sessions, including open ones. Late events may extend or merge them.

    ``session_window`` would either drop late events or emit all sessions at every trigger, so
    each batch is instead merged with the stored sessions for the same users and days.
    """

    def process_batch(batch: Batch) -> None:
        spans_df = batch.keep(
            aggregate_slot_spans(batch.rows, APP_USER, gap_ms, _COUNT_EXPRS).drop(
                "slot"
            )
        )
        existing_df = batch.keep(
            batch.store.read_matching(USER_SESSIONS, spans_df, APP_USER, gap_ms)
        )
        merged_df = batch.keep(
            merge_spans(
                existing_df.unionByName(spans_df), APP_USER, gap_ms, list(_COUNT_EXPRS)
            )
        )
        upserts_df = merged_df.join(existing_df, USER_SESSIONS.columns, "left_anti")
        superseded_df = existing_df.join(
            merged_df, list(USER_SESSIONS.key), "left_anti"
        )
        tombstones_df = superseded_df.withColumns(dict.fromkeys(_COUNT_EXPRS, F.lit(0)))
        batch.commit({USER_SESSIONS: upserts_df.unionByName(tombstones_df)})

    events_df = parse_user_events(settings.lines(spark), RECORD_KINDS).select(
        *APP_USER, "kind", "time_ms"
    )
    return start_job(events_df, settings, Store(spark, settings.store), process_batch)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions per app and user (30-minute inactivity gap), with event counts by kind."""
    return run_job_once(spark, data_dir, start_user_sessions, USER_SESSIONS)
