"""Daily startup counts per city from the typed history: top cities and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.times import format_epoch_day
from apptrail.operators.dispositions import REQUIRED_COLUMNS
from apptrail.operators.ranking import top_per_group
from apptrail.sources.history import (
    deduplicate_records,
    read_startups,
    filter_timestamped_records,
)


def city_day_counts(startups: DataFrame) -> DataFrame:
    """Count startups that have a city, user and app as ``click_count`` per city and epoch day."""
    valid = deduplicate_records(
        filter_timestamped_records(startups, REQUIRED_COLUMNS), "city", "day"
    )
    return valid.groupBy("city", "day").agg(F.expr("count(*) AS click_count"))


def rank_top_cities(startups: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top cities by startup count, with their share of the daily total."""
    counts = city_day_counts(startups)
    totals = counts.groupBy("day").agg(F.expr("sum(click_count) AS day_total"))
    top_cities = top_per_group(counts, ["day"], "click_count", ["city"], top_n)
    return top_cities.join(totals, "day").select(
        format_epoch_day("day").alias("day"),
        "place",
        "city",
        "click_count",
        F.expr("click_count / day_total AS share"),
    )


def top_cities_daily(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cities with the most valid startups on each day."""
    return rank_top_cities(read_startups(spark, data_dir), top_n)


def city_trend(startups: DataFrame) -> DataFrame:
    """Return daily counts with a running total, 7-day moving average and day-over-day change.

    Missing days count as 0.
    """
    city_window = Window.partitionBy("city").orderBy("day")
    total = F.sum("click_count")
    previous_day_count = F.coalesce(
        total.over(city_window.rangeBetween(-1, -1)), F.lit(0)
    )
    trend = city_day_counts(startups).withColumns(
        {
            "running_total": total.over(city_window),
            "avg_7d": total.over(city_window.rangeBetween(-6, 0)) / 7,
            "day_change": F.col("click_count") - previous_day_count,
        }
    )
    return trend.withColumn("day", format_epoch_day("day"))


def city_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend of valid startups for each city."""
    return city_trend(read_startups(spark, data_dir))
