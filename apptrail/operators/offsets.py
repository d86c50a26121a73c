"""Consumer group offsets: committed positions, unread messages and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.times import floor_to_multiple, floor_div
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.timeline import Timeline
from apptrail.schemas import PARTITION
from apptrail.workspace import checkpointed

DEFAULT_GROUP = "g1"
POSITIONS_SCHEMA = "topic string, partition_id bigint, until_offset bigint"

# Offsets are unique within a partition, so a block never holds more messages than this.
OFFSET_BLOCK = 1 << 16


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if an earlier offset was higher."""
    latest_offset = F.max_by("until_offset", "commit_id").alias("until_offset")
    return commits.groupBy("group_id", *PARTITION).agg(latest_offset)


def get_group_positions(commits: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Return the next offset to read in each partition for which ``group`` has a commit."""
    return get_latest_commits(commits.filter(F.col("group_id") == group)).drop(
        "group_id"
    )


def fill_missing_positions(
    positions: DataFrame, fallback: DataFrame | None
) -> DataFrame:
    """Add the ``fallback`` position for each partition missing from ``positions``."""
    if fallback is None:
        return positions
    return positions.unionByName(fallback.join(positions, list(PARTITION), "left_anti"))


def filter_unread(
    messages: DataFrame, positions: DataFrame, default_offset: int = 0
) -> DataFrame:
    """Return the messages at or after their partition's position (``default_offset`` if none)."""
    return (
        messages.join(positions, list(PARTITION), "left")
        .filter(f"msg_offset >= coalesce(until_offset, {default_offset:d})")
        .drop("until_offset")
    )


def advance_positions(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Advance the positions past ``messages``. Idle partitions keep their current position."""
    next_offsets = messages.selectExpr(*PARTITION, "msg_offset + 1 AS until_offset")
    max_offset = F.max("until_offset").alias("until_offset")
    return positions.unionByName(next_offsets).groupBy(*PARTITION).agg(max_offset)


def compute_backlog(messages: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute the backlog at each distinct ``(topic, partition_id, probe_offset)``.

    The result adds ``n_unread`` and ``oldest_unread_ms``: the count and earliest arrival time of
    the messages at or after the probe offset.

    This avoids a range join between messages and probes. Each offset block without a probe is
    aggregated into one row before the shuffle, and the backlog comes from running aggregates in
    descending offset order.
    """
    probes = probes.select(*PARTITION, "probe_offset")
    probed_blocks = (
        probes.select(
            *PARTITION, floor_to_multiple("probe_offset", OFFSET_BLOCK).alias("block")
        )
        .distinct()
        .withColumn("probed", F.lit(True))
    )
    message_points = (
        messages.withColumn("block", floor_to_multiple("msg_offset", OFFSET_BLOCK))
        .join(broadcast_if_small(probed_blocks), [*PARTITION, "block"], "left")
        .selectExpr(
            *PARTITION,
            "if(probed, msg_offset, block) AS probe_offset",
            "unix_millis(arrived_at) AS arrived_ms",
        )
    )
    points = checkpointed(
        message_points.unionByName(probes, allowMissingColumns=True)
        .groupBy(*PARTITION, "probe_offset")
        .agg(
            F.count("arrived_ms").alias("n_messages"),
            F.min("arrived_ms").alias("arrived_ms"),
            F.expr("any(arrived_ms IS NULL) AS is_probe"),
        )
        .withColumn("backwards", F.bitwise_not("probe_offset"))
    )
    return (
        Timeline.in_blocks(
            points, PARTITION, ["backwards"], floor_div("backwards", OFFSET_BLOCK)
        )
        .with_running(
            n_unread=("sum", "n_messages"), oldest_unread_ms=("min", "arrived_ms")
        )
        .rows.filter("is_probe")
        .select(*probes.columns, "n_unread", "oldest_unread_ms")
    )
