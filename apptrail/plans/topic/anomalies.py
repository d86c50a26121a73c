"""Offset anomalies that indicate reprocessed or lost messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import floor_div
from apptrail.operators.offsets import OFFSET_BLOCK, compute_backlog
from apptrail.operators.timeline import Timeline
from apptrail.schemas import PARTITION
from apptrail.sources.tables import read_messages, read_table
from apptrail.workspace import checkpointed


def find_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find commits that moved an offset backwards, with the number of messages replayed."""
    columns = ["commit_id", "group_id", *PARTITION, "until_offset", "previous_offset"]
    commits = commits.select("group_id", *PARTITION, "commit_id", "until_offset")
    timeline = Timeline.sampled(commits, ["group_id", *PARTITION], ["commit_id"])
    commits = timeline.with_previous("previous_offset", "until_offset").rows
    rewinds = checkpointed(
        commits.filter("until_offset < previous_offset").select(columns)
    )
    bounds = rewinds.selectExpr(
        "*", "explode(array(until_offset, previous_offset)) AS probe_offset"
    )
    return (
        bounds.join(compute_backlog(messages, bounds), [*PARTITION, "probe_offset"])
        .groupBy(columns)
        .agg(F.expr("max(n_unread) - min(n_unread) AS n_replayed"))
    )


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group rewind and the number of messages at risk of double counting."""
    commits = read_table(spark, data_dir, "offset_commits")
    return find_rewinds(commits, read_messages(spark, data_dir))


def find_gaps(messages: DataFrame) -> DataFrame:
    """Find each missing offset range between two messages, with the later one's arrival time."""
    return (
        Timeline.in_blocks(
            messages, PARTITION, ["msg_offset"], floor_div("msg_offset", OFFSET_BLOCK)
        )
        .with_previous("previous_offset", "msg_offset")
        .rows.filter("msg_offset > previous_offset + 1")
        .selectExpr(
            *PARTITION,
            "previous_offset + 1 AS from_offset",
            "msg_offset AS until_offset",
            "msg_offset - previous_offset - 1 AS n_missing",
            "unix_millis(arrived_at) AS resumed_ms",
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset gaps in each partition, which indicate lost messages."""
    return find_gaps(read_messages(spark, data_dir))
