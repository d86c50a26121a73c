"""Consumer group offsets and lag."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.offsets import (
    DEFAULT_GROUP,
    compute_backlog,
    get_group_positions,
    fill_missing_positions,
    get_latest_commits,
)
from apptrail.schemas import PARTITION
from apptrail.sinks.job_tables import OFFSETS
from apptrail.sinks.store import Store
from apptrail.sources.tables import read_messages, read_table
from apptrail.workspace import checkpointed, new_temp_path


def unread_ranges(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's unread offset range from ``positions``, with an exclusive end."""
    stored_offsets = broadcast_if_small(
        positions.withColumnRenamed("until_offset", "stored_offset")
    )
    offsets = messages.join(stored_offsets, list(PARTITION), "left").selectExpr(
        *PARTITION,
        "stored_offset",
        "if(msg_offset >= coalesce(stored_offset, 0), msg_offset, NULL) AS read_offset",
    )
    return (
        offsets.unionByName(stored_offsets, allowMissingColumns=True)
        .groupBy(*PARTITION)
        .agg(
            F.expr("max(stored_offset) AS stored_offset"),
            F.expr("count(read_offset) AS n_messages"),
            F.expr("min(read_offset) AS from_offset"),
            F.expr(
                "coalesce(max(read_offset) + 1, max(stored_offset), 0) AS until_offset"
            ),
        )
    )


def consume(
    store: Store, messages: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """Advance the store's offsets past ``messages`` and return the consumed ranges.

    Partitions with no stored offset start at ``positions``.
    """
    ranges = checkpointed(
        unread_ranges(messages, fill_missing_positions(store.read(OFFSETS), positions))
    )
    store.commit(f"run-{uuid.uuid4().hex}", {OFFSETS: ranges})
    return ranges


def consumed_offset_ranges(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Return the offset range that one incremental run of ``group`` consumes in each partition."""
    positions = get_group_positions(
        read_table(spark, data_dir, "offset_commits"), group
    )
    store = Store(spark, new_temp_path(spark, "offsets"))
    return consume(store, read_messages(spark, data_dir), positions)


def lag_by_group(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag and status for every partition of the topics it reads."""
    positions = get_latest_commits(commits).withColumnRenamed(
        "until_offset", "stored_offset"
    )
    offset_bounds = messages.groupBy(*PARTITION).agg(
        F.expr("min(msg_offset) AS start_offset"),
        F.expr("max(msg_offset) + 1 AS end_offset"),
    )
    group_offsets = checkpointed(
        positions.select("group_id", "topic")
        .distinct()
        .join(offset_bounds, "topic")
        .join(positions, ["group_id", *PARTITION], "left")
        .withColumn("probe_offset", F.expr("coalesce(stored_offset, 0)"))
    )
    return group_offsets.join(
        compute_backlog(messages, group_offsets), [*PARTITION, "probe_offset"]
    ).selectExpr(
        "group_id",
        *PARTITION,
        "stored_offset",
        "end_offset",
        "n_unread",
        "oldest_unread_ms",
        """CASE WHEN stored_offset IS NULL THEN 'uncommitted'
                WHEN stored_offset < start_offset THEN 'expired'
                WHEN stored_offset > end_offset THEN 'ahead'
                WHEN n_unread = 0 THEN 'current'
                ELSE 'behind' END AS status""",
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and flag committed offsets that are out of range."""
    commits = read_table(spark, data_dir, "offset_commits")
    return lag_by_group(read_messages(spark, data_dir), commits)
