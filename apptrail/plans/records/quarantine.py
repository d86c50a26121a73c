"""Invalid message handling: quarantine, fail-fast validation and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.conditions import all_not_null
from apptrail.functions.lines import contains_any
from apptrail.functions.times import is_in_date_range
from apptrail.operators import records
from apptrail.operators.dispositions import (
    PROFILES,
    REQUIRED_COLUMNS,
    count_by_day_and_city,
    disposition,
    is_other_kind,
    is_quarantined,
    with_usable_kind,
)
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.plain_records import matches_valid_payload
from apptrail.schemas import PARTITION, POSITION, STARTUP
from apptrail.session import split_codegen_stage
from apptrail.sinks.tables import append_new_rows
from apptrail.sources.tables import read_messages
from apptrail.workspace import new_temp_path, staged


class BadMessageError(ValueError):
    """Raised when strict validation finds a message that no job can process."""


def quarantine_bad_records(messages: DataFrame, root: str) -> DataFrame:
    """Label every message under both counter profiles and quarantine the invalid ones.

    Each profile gets a table ``root/profile=<name>`` with the position, rejection reason and
    raw payload. The result has the position, ``label_all`` and ``label_validated``.
    """
    labels = {f"label_{profile.name}": profile for profile in PROFILES}
    labelled = records.with_fields(records.with_line(messages), [STARTUP]).withColumns(
        {label: disposition(profile) for label, profile in labels.items()}
    )
    payload = F.coalesce(
        *(F.when(is_quarantined(label), F.col("msg_value")) for label in labels)
    )
    dispositions = staged(
        labelled.select(*POSITION, *labels, payload.alias("msg_value")), "ledger"
    )
    for label, profile in labels.items():
        quarantined = dispositions.filter(is_quarantined(label))
        quarantined = quarantined.selectExpr(
            *POSITION, f"{label} AS reason", "msg_value"
        )
        append_new_rows(quarantined, f"{root}/profile={profile.name}", POSITION)
    return dispositions.drop("msg_value")


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return each message's disposition under both profiles."""
    return quarantine_bad_records(
        read_messages(spark, data_dir), new_temp_path(spark, "quarantine")
    )


def check_partitions(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Validate each partition and report the offset at which a fail-fast job would stop.

    ``n_blocked`` counts the messages at or after that offset. With ``strict``, an invalid message
    raises :class:`BadMessageError` with its position instead. Only messages that do not match the
    valid-payload pattern are decoded.
    """
    unverified = split_codegen_stage(
        messages.filter(~matches_valid_payload("msg_value"))
    )
    failed_partitions = broadcast_if_small(
        with_usable_kind(records.with_line(unverified))
        .filter("kind IS NULL")
        .groupBy(*PARTITION)
        .agg(F.expr("count(*) AS n_bad"), F.expr("min(msg_offset) AS first_bad_offset"))
    )
    if strict and (first_failure := failed_partitions.orderBy(*PARTITION).first()):
        raise BadMessageError(
            f"bad message in topic {first_failure.topic}, partition {first_failure.partition_id}, "
            f"at offset {first_failure.first_bad_offset}"
        )
    return (
        messages.join(failed_partitions, list(PARTITION), "left")
        .groupBy(*PARTITION)
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("coalesce(max(n_bad), 0) AS n_bad"),
            F.expr("max(first_bad_offset) AS first_bad_offset"),
            F.expr("count_if(msg_offset >= first_bad_offset) AS n_blocked"),
            F.expr("max(n_bad) IS NULL AS passed"),
        )
    )


def strict_validation_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check whether each topic partition would pass a fail-fast load."""
    return check_partitions(read_messages(spark, data_dir), strict)


def recoverable_counts(messages: DataFrame) -> DataFrame:
    """Count startups per day and city that were rejected only for keys not in the schema.

    Both counters exclude these records, so the counts can be added to both. ``messages`` may be
    the topic or a quarantine table.
    """
    candidates = records.with_line(messages).filter(
        contains_any("line", [STARTUP.marker])
    )
    recovered = records.with_fields(candidates, [STARTUP]).filter(
        records.has_unknown_key(STARTUP)
        & ~is_other_kind()
        & records.has_valid_numbers(STARTUP)
        & all_not_null(*REQUIRED_COLUMNS)
        & is_in_date_range("start_time_ms")
    )
    return count_by_day_and_city(recovered, recovered_count=F.count("*"))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections to daily city counts from startups rejected only for unknown fields."""
    return recoverable_counts(read_messages(spark, data_dir))
