"""Processing a consumer group's backlog in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apptrail.operators.dispositions import (
    VALIDATED,
    count_by_day_and_city,
    counted_startups,
)
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.offsets import DEFAULT_GROUP, get_group_positions, filter_unread
from apptrail.operators.records import with_line
from apptrail.operators.totals import add_to_totals, cells_to_totals
from apptrail.schemas import POSITION
from apptrail.sources.tables import read_messages, read_table


def unread_lines(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Return the position and line of every message that ``group`` has not yet consumed."""
    positions = get_group_positions(
        read_table(spark, data_dir, "offset_commits"), group
    )
    unread = filter_unread(
        read_messages(spark, data_dir), broadcast_if_small(positions)
    )
    return with_line(unread).select(*POSITION, "line")


def caught_up_totals(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Return the validated counter's totals with the backlog applied, without persisting them."""
    counts = count_by_day_and_city(
        counted_startups(unread_lines(spark, data_dir, group))
    )
    increments = counts.select(
        VALIDATED.layout.row_key().alias("row_key"), "click_count"
    )
    totals = cells_to_totals(
        read_table(spark, data_dir, "counter_cells"), VALIDATED.layout
    )
    return add_to_totals(totals, increments, ["row_key"])
