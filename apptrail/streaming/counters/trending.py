"""Top cities by startup count over one-hour sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.cells import city_label
from apptrail.functions.times import HOUR_MS, MINUTE_MS, floor_to_multiple
from apptrail.operators.dispositions import counted_startups
from apptrail.operators.ranking import top_per_group
from apptrail.sinks.store import Store, Table
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

TRENDING_CITIES = Table(
    "trending_cities",
    "window_start_ms bigint, place int, city string, click_count bigint",
    key=("window_start_ms", "place"),
    period=("window_start_ms", "window_start_ms"),
)
WINDOW_MS = HOUR_MS
SLIDE_MS = 10 * MINUTE_MS


def start_trending_cities(
    spark: SparkSession, settings: JobSettings, places: int = 5
) -> StreamingQuery:
    """Maintain the top cities per window, updating past windows as late startups arrive.

    Counts only increase, so a window's new top cities must come from its previous top cities
    or those updated by the batch. No other cities need to be read again.
    """

    def process_batch(batch: Batch) -> None:
        updates = batch.keep(batch.rows)
        previous_top = batch.store.read_matching(
            TRENDING_CITIES, updates, ["window_start_ms"]
        )
        candidates = (
            previous_top.drop("place")
            .unionByName(updates)
            .groupBy("window_start_ms", "city")
            .agg(F.expr("max(click_count) AS click_count"))
        )
        top_cities = top_per_group(
            candidates, ["window_start_ms"], "click_count", ["city"], places
        )
        batch.commit({TRENDING_CITIES: top_cities})

    window_starts = (
        f"sequence(last_start_ms - {WINDOW_MS - SLIDE_MS}, last_start_ms, {SLIDE_MS}L)"
    )
    counts = (
        counted_startups(settings.lines(spark))
        .select(
            city_label("city").alias("city"),
            floor_to_multiple("start_time_ms", SLIDE_MS).alias("last_start_ms"),
        )
        .selectExpr(f"explode({window_starts}) AS window_start_ms", "city")
        .groupBy("window_start_ms", "city")
        .agg(F.expr("count(*) AS click_count"))
    )
    return start_job(
        counts, settings, Store(spark, settings.store), process_batch, large_state=True
    )


def stream_trending_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by validated startups per one-hour window (ten-minute slide)."""
    return run_job_once(spark, data_dir, start_trending_cities, TRENDING_CITIES)
