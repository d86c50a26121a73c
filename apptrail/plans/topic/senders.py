"""Detection of high-volume senders (heavy hitters) with a frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.sources.tables import read_messages

# Task sketches are merged in this many groups first, so that no task has to merge them all.
MERGE_GROUPS = 256


def heavy_senders(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every key with at least ``min_share`` of keyed messages, and none below half of that.

    A sketch that tracks ``20 / min_share`` keys has an error below ``min_share / 4``, so the
    threshold is set midway between the two bounds. Memory use is independent of key cardinality.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        messages.filter("msg_key IS NOT NULL")
        .groupBy(F.expr(f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(msg_key, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS n_messages"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(n_messages) AS n_total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_total")
        .filter(F.col("count") >= F.col("n_total") * (0.75 * min_share))
        .selectExpr("item AS msg_key", "count AS est_messages", "n_total")
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report estimated counts for keys that account for about 0.2% or more of keyed messages."""
    return heavy_senders(read_messages(spark, data_dir))
