"""Page sequence analysis: funnel conversion and the most frequent navigation paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.times import HOUR_MS, floor_div
from apptrail.operators.ranking import top_per_group
from apptrail.operators.sessions import SESSION_GAP_MS
from apptrail.schemas import APP_USER
from apptrail.sources.history import (
    build_timeline,
    read_page_visits,
    filter_timestamped_records,
)

CHECKOUT_STEPS = ("cart", "checkout", "payment", "order_done")


def compute_funnel(
    visits: DataFrame, steps: Sequence[str], window_ms: int
) -> DataFrame:
    """Count the users per app who reached each funnel step in order within ``window_ms``."""
    views = filter_timestamped_records(visits, [*APP_USER, "current_page"])
    user_counts = (
        _furthest_steps(views, steps, window_ms).groupBy("app_id", "furthest").count()
    )
    step_counts = (
        views.select("app_id")
        .distinct()
        .select("app_id", F.posexplode(F.lit(list(steps))).alias("step", "page"))
        .join(user_counts, "app_id", "left")
        .groupBy("app_id", F.expr("step + 1 AS step_no"), "page")
        .agg(F.expr("sum(if(furthest > step, count, 0)) AS n_users"))
    )
    prev_step_users = F.lag("n_users").over(
        Window.partitionBy("app_id").orderBy("step_no")
    )
    return step_counts.withColumn(
        "conversion", F.try_divide("n_users", prev_step_users)
    )


def _furthest_steps(
    views: DataFrame, steps: Sequence[str], window_ms: int
) -> DataFrame:
    """Return the furthest funnel step (1-based) reached by each user.

    Of all sequences that reach a step, the latest to start has the most time left, so a running
    maximum of start times avoids a self-join on views. No sequence exceeds ``window_ms``, so each
    user's timestamps are partitioned into overlapping frames of twice that length.
    """
    step_flags = (
        F.bool_or(F.col("current_page") == page).alias(f"is_{n}")
        for n, page in enumerate(steps, 1)
    )
    step_events = (
        views.filter(F.col("current_page").isin(list(steps)))
        .groupBy(*APP_USER, "time_ms")
        .agg(*step_flags)
        .withColumn("slot", floor_div("time_ms", max(window_ms, 1)))
        .selectExpr("*", "explode(array(slot - 1, slot)) AS frame")
        .selectExpr("*", "if(is_1, time_ms, NULL) AS start_1")
    )
    lookback = Window.partitionBy(*APP_USER, "frame").orderBy("time_ms")
    lookback = lookback.rowsBetween(Window.unboundedPreceding, -1)
    for n in range(2, len(steps) + 1):
        step_events = step_events.withColumn(
            "start", F.max(f"start_{n - 1}").over(lookback)
        ).withColumn(
            f"start_{n}",
            F.expr(f"if(is_{n} AND time_ms - start <= {window_ms:d}, start, NULL)"),
        )
    furthest_sql = " + ".join(
        f"int(count(start_{n}) > 0)" for n in range(1, len(steps) + 1)
    )
    return step_events.groupBy(*APP_USER).agg(F.expr(f"{furthest_sql} AS furthest"))


def page_funnel(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str] = CHECKOUT_STEPS,
    window_ms: int = HOUR_MS,
) -> DataFrame:
    """Report funnel conversion per step, by default from cart to completed order within an hour."""
    return compute_funnel(read_page_visits(spark, data_dir), steps, window_ms)


def find_top_paths(
    visits: DataFrame, top_n: int = 20, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each app's top paths of three consecutive views, with gaps of at most ``gap_ms``."""
    page_columns = ["page_1", "page_2", "page_3"]
    path_counts = (
        build_timeline(visits, APP_USER, "current_page")
        .with_previous("second", "struct(time_ms, current_page)")
        .with_previous("first", "second")
        .rows.filter(f"time_ms - second.time_ms <= {gap_ms:d}")
        .filter(f"second.time_ms - first.time_ms <= {gap_ms:d}")
        .selectExpr(
            *APP_USER,
            "first.current_page AS page_1",
            "second.current_page AS page_2",
            "current_page AS page_3",
        )
        .groupBy("app_id", *page_columns)
        .agg(
            F.expr("count(*) AS n_paths"), F.expr("count(DISTINCT user_id) AS n_users")
        )
    )
    top_paths = top_per_group(path_counts, ["app_id"], "n_paths", page_columns, top_n)
    return top_paths.select("app_id", "place", *page_columns, "n_paths", "n_users")


def top_page_paths(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Report the ``top_n`` most common three-page paths in each app."""
    return find_top_paths(read_page_visits(spark, data_dir), top_n)
