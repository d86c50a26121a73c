"""User profile table, backfilled from the history and updated incrementally from the topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lines import may_have_key
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.offsets import advance_positions, filter_unread
from apptrail.operators.records import decode, with_line
from apptrail.schemas import APP_USER, STARTUP
from apptrail.sinks.job_tables import OFFSETS
from apptrail.sinks.store import Store, Table
from apptrail.sources.history import (
    read_startups,
    filter_timestamped_records,
    deduplicate_timestamped_records,
)
from apptrail.sources.tables import read_messages
from apptrail.workspace import checkpointed, new_temp_path

# The city and version timestamps allow merging late-arriving startups without reading the history.
PROFILES = Table(
    "profiles",
    "app_id string, user_id string, n_startups bigint, first_start_ms bigint, "
    "last_start_ms bigint, last_city string, last_version string, status string, "
    "last_city_ms bigint, last_version_ms bigint",
    key=APP_USER,
)

_HISTORY_TOKEN = "startup-history"
_LOWEST_OFFSET = -(2**63)


def build_profiles(store: Store, startups: DataFrame) -> None:
    """Backfill the profile table from the typed history. Later calls on a store are no-ops."""
    history = deduplicate_timestamped_records(
        startups, APP_USER, "time_ms", "city", "app_version"
    )
    profiles = store.read(PROFILES).unionByName(
        _startups_to_profiles(history, "unchanged")
    )
    store.commit(_HISTORY_TOKEN, {PROFILES: _merge_profiles(profiles)})


def upsert_profiles(store: Store, messages: DataFrame) -> None:
    """Merge the startups in ``messages`` into the stored profiles.

    Consumed offsets are committed with the profiles, so a message is never applied twice.
    """
    committed_offsets = store.read(OFFSETS)
    new_messages = filter_unread(
        messages, broadcast_if_small(committed_offsets, is_stored=True), _LOWEST_OFFSET
    )
    lines = with_line(new_messages).filter(may_have_key("line", STARTUP.time_key))
    updates = checkpointed(
        _merge_profiles(
            _startups_to_profiles(
                filter_timestamped_records(decode(lines, STARTUP), APP_USER), "inserted"
            )
        )
    )
    profiles = _merge_profiles(
        store.read_matching(PROFILES, updates, APP_USER).unionByName(updates)
    )
    store.commit(
        f"messages-{uuid.uuid4().hex}",
        {PROFILES: profiles, OFFSETS: advance_positions(committed_offsets, messages)},
    )


def read_profiles(store: Store) -> DataFrame:
    """Read the profiles. ``status`` shows whether each came from the history, the topic or both."""
    return store.read(PROFILES).drop("last_city_ms", "last_version_ms")


def _startups_to_profiles(startups: DataFrame, status: str) -> DataFrame:
    return startups.selectExpr(
        *APP_USER,
        "1L AS n_startups",
        "time_ms AS first_start_ms",
        "time_ms AS last_start_ms",
        "city AS last_city",
        "app_version AS last_version",
        f"'{status}' AS status",
        "if(city IS NULL, NULL, time_ms) AS last_city_ms",
        "if(app_version IS NULL, NULL, time_ms) AS last_version_ms",
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*APP_USER).agg(
        F.expr("sum(n_startups) AS n_startups"),
        F.expr("min(first_start_ms) AS first_start_ms"),
        F.expr("max(last_start_ms) AS last_start_ms"),
        F.expr("max(struct(last_city_ms, last_city)).last_city AS last_city"),
        F.expr(
            "max(struct(last_version_ms, last_version)).last_version AS last_version"
        ),
        F.expr("if(min(status) = max(status), min(status), 'updated') AS status"),
        F.expr("max(last_city_ms) AS last_city_ms"),
        F.expr("max(last_version_ms) AS last_version_ms"),
    )


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profiles from the startup history, upsert from the topic and return the result."""
    store = Store(spark, new_temp_path(spark, "profiles"))
    build_profiles(store, read_startups(spark, data_dir))
    upsert_profiles(store, read_messages(spark, data_dir))
    return read_profiles(store)
