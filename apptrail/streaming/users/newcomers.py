"""Detect new users of each app from the startup stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.conditions import all_not_null
from apptrail.operators.records import decode
from apptrail.schemas import APP_USER, POSITION, STARTUP
from apptrail.sinks.lookup import LookupTable
from apptrail.sinks.store import Store, Table
from apptrail.sources.history import read_startups
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

NEW_USERS = Table(
    "new_users",
    "app_id string, user_id string, first_arrival_ms bigint, city string, app_version string",
    key=APP_USER,
)


def start_new_users(
    spark: SparkSession, settings: JobSettings, history: DataFrame | None = None
) -> StreamingQuery:
    """Record the first startup of each (app, user) pair that is not in the startup ``history``.

    Startups are ordered by broker arrival time, so a row is updated if partitions are consumed
    out of order. The history is loaded once into a lookup table. Each batch is aggregated to one
    row per user and then looks up only those users.
    """
    path = f"{settings.store}/_lookups/known_users"
    known = LookupTable(spark, path, "app_id string, user_id string", APP_USER)
    if history is not None and not known.exists():
        known.publish(
            history.filter(all_not_null(*APP_USER)).select(*APP_USER).distinct()
        )
    first_startup_expr = F.min(
        F.struct("arrived_at", *POSITION, "city", "app_version")
    ).alias("first")
    first_startups_df = (
        decode(settings.lines(spark), STARTUP)
        .filter(all_not_null(*APP_USER))
        .groupBy(*APP_USER)
        .agg(first_startup_expr)
        .selectExpr(
            *APP_USER,
            "unix_millis(first.arrived_at) AS first_arrival_ms",
            "first.city",
            "first.app_version",
        )
    )
    process_batch = partial(_record_new_users, known if known.exists() else None)
    store = Store(spark, settings.store)
    return start_job(
        first_startups_df, settings, store, process_batch, large_state=True
    )


def _record_new_users(known: LookupTable | None, batch: Batch) -> None:
    users_df = batch.rows
    if known:
        users_df = batch.keep(users_df)
        users_df = users_df.join(known.matching(users_df), list(APP_USER), "left_anti")
    batch.commit({NEW_USERS: users_df})


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in the topic who have no startup history for that app."""
    start_query = partial(start_new_users, history=read_startups(spark, data_dir))
    return run_job_once(spark, data_dir, start_query, NEW_USERS)
