"""Week-ahead forecast of daily startups per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import format_epoch_day
from apptrail.operators.dispositions import REQUIRED_COLUMNS
from apptrail.plans.models.holdout import first_held_out_day, received_before
from apptrail.sources.history import (
    deduplicate_records,
    read_startups,
    filter_timestamped_records,
)
from apptrail.workspace import checkpointed

DAYS_PER_WEEK = 7

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.6

# Startup count at which a day has the same weight as the historical average for its weekday.
LEVEL_PRIOR_STARTUPS = 100
# Startup count at which a city's weekday estimate has the same weight as the pooled seasonality.
SEASONALITY_PRIOR_STARTUPS = 20

# Seasonal naive forecast (same weekday last week), shrunk towards the historical average unless
# the count is large or far from that average.
_FORECAST_SQL = f"""usual + (last - usual) * greatest(
    last / (last + {LEVEL_PRIOR_STARTUPS}), 1 - try_divide(4 * (usual + 1), pow(last - usual, 2)))"""


def weekly_forecast(startups: DataFrame) -> DataFrame:
    """Forecast the last seven days from startups that occurred and were received before them.

    Each city's forecast uses its own counts for that weekday. Small counts are shrunk towards the
    city's share of the daily total across all cities. Counts are roughly Poisson, and the forecast
    is their median, which minimises absolute error.
    """
    cutoff = first_held_out_day(startups, DAYS_PER_WEEK)
    valid_startups = filter_timestamped_records(startups, REQUIRED_COLUMNS).withColumn(
        "was_known", received_before(cutoff)
    )
    counts = checkpointed(
        deduplicate_records(
            valid_startups.filter(f"day < {cutoff + DAYS_PER_WEEK}"),
            "city",
            "day",
            "was_known",
        )
        .groupBy("city", "day")
        .agg(
            F.expr("count(*) AS actual_count"),
            F.expr("count_if(was_known) AS known_count"),
        )
    )
    history = counts.filter(f"day < {cutoff} AND known_count > 0").selectExpr(
        "city",
        f"pmod(day - {cutoff}, {DAYS_PER_WEEK}) AS days_ahead",
        f"({cutoff} - 1 - day) div {DAYS_PER_WEEK} AS weeks_ago",
        "known_count",
    )
    decay = f"pow({WEEKLY_DECAY}, weeks_ago)"
    total_weight = (
        history.select("weeks_ago").distinct().selectExpr(f"sum({decay})").first()[0]
        or 1
    )
    weekday_stats = history.groupBy("city", "days_ahead").agg(
        F.expr(f"sum(known_count * {decay}) / {total_weight!r}D AS usual"),
        F.expr("sum(if(weeks_ago = 0, known_count, 0)) AS last"),
    )
    totals = weekday_stats.groupBy("days_ahead").agg(
        *(F.sum(c).alias(c) for c in ("usual", "last"))
    )
    factor = f"try_divide({_FORECAST_SQL}, sum(usual) OVER ()) AS factor"
    seasonal_factors = F.broadcast(
        checkpointed(totals.selectExpr("days_ahead", factor))
    )

    city_volumes = weekday_stats.groupBy("city").agg(F.sum("usual").alias("volume"))
    forecast_grid = city_volumes.withColumn(
        "days_ahead", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
    )
    city_weight = f"greatest(own, pooled) / (greatest(own, pooled) + {SEASONALITY_PRIOR_STARTUPS})"
    means = (
        forecast_grid.join(weekday_stats, ["city", "days_ahead"], "left")
        .join(seasonal_factors, "days_ahead", "left")
        .fillna(0, ["usual", "last", "factor"])
        .withColumns(
            {"own": F.expr(_FORECAST_SQL), "pooled": F.expr("volume * factor")}
        )
        .selectExpr(
            "city",
            f"{cutoff}L + days_ahead AS day",
            f"pooled + {city_weight} * (own - pooled) AS mean",
        )
    )
    return means.join(counts, ["city", "day"], "left").select(
        "city",
        format_epoch_day("day").alias("day"),
        F.expr("coalesce(actual_count, 0) AS actual_count"),
        F.expr("if(mean < ln(2), 0D, double(floor(mean + 1 / 3))) AS forecast"),
    )


def city_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual valid startups per city for each of the last seven days."""
    return weekly_forecast(read_startups(spark, data_dir))
