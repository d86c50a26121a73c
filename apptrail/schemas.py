"""Schemas for the three log record kinds and the stored tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A mapping from a top-level JSON key to a typed column."""

    key: str
    column: str
    type: str = "string"
    zero_if_absent: bool = False
    zero_if_null: bool = False

    @property
    def is_number(self) -> bool:
        return self.type != "string"


@dataclass(frozen=True)
class RecordKind:
    """A record schema. Clients send no type field, so a marker key identifies the kind."""

    name: str
    marker: str
    needs_marker: bool
    time_column: str
    fields: tuple[Field, ...]

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def time_key(self) -> str:
        return next(
            field.key for field in self.fields if field.column == self.time_column
        )

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)


# The JSON keys that the mobile clients send, with their types and defaults.
COMMON_FIELDS = (
    Field("userId", "user_id"),
    Field("appId", "app_id"),
    Field("appPlatform", "app_platform"),
)
STARTUP = RecordKind(
    name="startup",
    marker="appVersion",
    needs_marker=False,
    time_column="start_time_ms",
    fields=(
        *COMMON_FIELDS,
        Field("appVersion", "app_version"),
        Field("startTimeInMs", "start_time_ms", "bigint"),
        Field("activeTimeInMs", "active_time_ms", "bigint"),
        Field("city", "city"),
    ),
)
PAGE_VISIT = RecordKind(
    name="page",
    marker="currentPage",
    needs_marker=True,
    time_column="create_time_ms",
    fields=(
        *COMMON_FIELDS,
        Field(
            "pageViewCntInSession",
            "page_view_cnt",
            "int",
            zero_if_absent=True,
            zero_if_null=True,
        ),
        Field("currentPage", "current_page"),
        Field(
            "pageVisitIndex",
            "page_visit_index",
            "int",
            zero_if_absent=True,
            zero_if_null=True,
        ),
        Field("nextPage", "next_page"),
        Field("stayDurationInSecs", "stay_secs", "bigint", zero_if_absent=True),
        Field("createTimeInMs", "create_time_ms", "bigint", zero_if_absent=True),
    ),
)
ERROR = RecordKind(
    name="error",
    marker="errorMajor",
    needs_marker=True,
    time_column="create_time_ms",
    fields=(
        *COMMON_FIELDS,
        Field("errorMajor", "error_major"),
        Field("errorInDetail", "error_detail"),
        Field("createTimeInMs", "create_time_ms", "bigint"),
    ),
)

# In order of precedence, for lines that match more than one kind.
RECORD_KINDS = (STARTUP, ERROR, PAGE_VISIT)
MARKERS = tuple(kind.marker for kind in RECORD_KINDS)

APP_USER = ("app_id", "user_id")
PARTITION = ("topic", "partition_id")
POSITION = (*PARTITION, "msg_offset")
POSITION_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"

# Timestamps are stored as UTC without a time zone. Reading them as instants keeps every result
# independent of the session time zone.
TABLE_SCHEMAS = {
    "log_messages": f"{POSITION_SCHEMA}, msg_key string, msg_value binary, arrived_at timestamp",
    "offset_commits": (
        "commit_id bigint, group_id string, topic string, partition_id bigint, "
        "until_offset bigint, committed_at timestamp"
    ),
    "counter_cells": (
        "row_key string, col_family string, qualifier string, cell_value binary, "
        "written_at timestamp"
    ),
    "user_reviews": (
        "review_id bigint, user_id string, reviewed_at timestamp, verdict string, held_out boolean"
    ),
    "archive_lines": "bucket_path string, line string",
    "startup_logs": f"log_id bigint, received_at timestamp, {STARTUP.schema}",
    "page_visit_logs": f"log_id bigint, received_at timestamp, {PAGE_VISIT.schema}",
    "error_logs": f"log_id bigint, received_at timestamp, {ERROR.schema}",
}
