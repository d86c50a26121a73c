"""Detect startups followed by an error from the same user within one minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import MINUTE_MS, floor_to_multiple
from apptrail.operators.events import parse_user_events
from apptrail.operators.joins import broadcast_if_small
from apptrail.schemas import APP_USER, ERROR, POSITION, POSITION_SCHEMA, STARTUP
from apptrail.sinks.store import Store, Table
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

HORIZON_MS = MINUTE_MS

# Startups and errors seen so far, bucketed into one-minute frames. A startup belongs to the frame
# it began in. An error is duplicated into both frames that could contain a matching startup.
FRAMED_EVENTS = Table(
    "framed_events",
    f"{POSITION_SCHEMA}, app_id string, user_id string, app_version string, "
    "is_error boolean, time_ms bigint, frame_ms bigint",
    period=("frame_ms", "frame_ms"),
)
LAUNCH_FAILURES = Table(
    "launch_failures",
    f"{POSITION_SCHEMA}, app_id string, user_id string, app_version string, "
    "n_errors bigint, first_error_ms bigint",
    key=POSITION,
)
_FRAME_KEY = (*APP_USER, "frame_ms")


def start_launch_failures(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
    """Maintain one row per failed startup, whether the startup or its errors arrive first.

    A stream-stream join would pair every startup of a high-volume user with all of their errors.
    Instead, each batch recomputes only the affected frames.
    """
    frames_expr = (
        f"if(is_error, array(minute_ms - {HORIZON_MS}, minute_ms), array(minute_ms))"
    )
    events = (
        parse_user_events(settings.lines(spark), [STARTUP, ERROR])
        .withColumn("is_error", F.col("kind") == ERROR.name)
        .withColumn("minute_ms", floor_to_multiple("time_ms", HORIZON_MS))
        .withColumn("frame_ms", F.expr(f"explode({frames_expr})"))
        .select(FRAMED_EVENTS.columns)
    )
    return start_job(events, settings, Store(spark, settings.store), _recount_frames)


def _recount_frames(batch: Batch) -> None:
    incoming = batch.keep(batch.rows)
    events = batch.store.read_matching(FRAMED_EVENTS, incoming, _FRAME_KEY).unionByName(
        incoming
    )
    events = events.withColumn("phase", F.expr(f"pmod(time_ms, {HORIZON_MS})"))
    error_stats = broadcast_if_small(
        batch.keep(_find_startups_followed_by_errors(events))
    )
    failures = events.filter("NOT is_error").join(error_stats, [*_FRAME_KEY, "phase"])
    batch.commit({FRAMED_EVENTS: incoming, LAUNCH_FAILURES: failures})


def _find_startups_followed_by_errors(events: DataFrame) -> DataFrame:
    """Return the startup times, as frame and ``phase``, that have errors 0 to 60,000 ms later.

    ``phase`` is the millisecond offset within a minute. A startup matches errors at or after its
    phase in the same minute, and at or before its phase in the next minute. Both counts are running
    totals over a frame's 60,000 possible phases, which also bounds the rows each task sorts.
    """
    same_minute_error = f"is_error AND time_ms < frame_ms + {HORIZON_MS}"
    next_minute_error = f"is_error AND time_ms >= frame_ms + {HORIZON_MS}"
    phase_stats = events.groupBy(*_FRAME_KEY, "phase").agg(
        F.expr("any(NOT is_error) AS has_startup"),
        F.expr(f"count_if({same_minute_error}) AS n_this"),
        F.expr(f"count_if({next_minute_error}) AS n_next"),
        F.expr(f"min(time_ms) FILTER (WHERE {same_minute_error}) AS this_ms"),
        F.expr(f"min(time_ms) FILTER (WHERE {next_minute_error}) AS next_ms"),
    )
    desc_window = Window.partitionBy(*_FRAME_KEY).orderBy(F.desc("phase"))
    asc_window = Window.partitionBy(*_FRAME_KEY).orderBy("phase")
    return phase_stats.select(
        *_FRAME_KEY,
        "phase",
        "has_startup",
        (F.sum("n_this").over(desc_window) + F.sum("n_next").over(asc_window)).alias(
            "n_errors"
        ),
        F.least(
            F.min("this_ms").over(desc_window), F.min("next_ms").over(asc_window)
        ).alias("first_error_ms"),
    ).filter("has_startup AND n_errors > 0")


def stream_launch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return startups with errors within one minute, plus the error count and first error time."""
    return run_job_once(spark, data_dir, start_launch_failures, LAUNCH_FAILURES)
