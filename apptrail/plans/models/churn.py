"""Churn prediction: which users will not open an app in the next two weeks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.times import to_epoch_day
from apptrail.plans.models.holdout import first_held_out_day
from apptrail.schemas import APP_USER
from apptrail.sources.history import read_startups, filter_timestamped_records
from apptrail.workspace import checkpointed

HORIZON_DAYS = 14

# Aggregates over a user's active days, where `age` is the number of days before the scoring date.
# The lookback is capped at four weeks so that features are comparable for any length of history.
FEATURES = {
    "log_idle_days": "ln(min(age))",
    "idle_weeks": "least(min(age), 28) / 7",
    "log_days_last_week": "ln(1 + count_if(age <= 7))",
    "log_days_last_4_weeks": "ln(1 + count_if(age <= 28))",
    "log_tenure_days": "ln(least(max(age), 28))",
}


def churn_scores(startups: DataFrame) -> DataFrame:
    """Return each user's churn score at the start of the two-week holdout, with the actual label.

    A logistic regression is trained on a snapshot from two weeks earlier, whose labels are known
    by the cutoff. To avoid leakage, the model sees no records that started or arrived after it.
    """
    cutoff = first_held_out_day(startups, HORIZON_DAYS)
    training_as_of = cutoff - HORIZON_DAYS
    active_days = (
        filter_timestamped_records(startups, APP_USER)
        .groupBy(*APP_USER, "day")
        .agg(to_epoch_day("unix_millis(min(received_at))").alias("received_day"))
    )
    user_features = checkpointed(
        active_days.selectExpr(
            "*", f"explode(array({training_as_of}, {cutoff})) AS as_of"
        )
        .filter(f"as_of = {cutoff} OR received_day < {cutoff}")
        .selectExpr(
            "*", "if(greatest(day, received_day) < as_of, as_of - day, NULL) AS age"
        )
        .groupBy(*APP_USER, "as_of")
        .agg(
            F.expr(
                f"count_if(day >= as_of AND day < as_of + {HORIZON_DAYS}) = 0 AS churned"
            ),
            *(F.expr(f"{feature} AS {name}") for name, feature in FEATURES.items()),
        )
        .filter("log_idle_days IS NOT NULL")
    )
    user_features = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(user_features)
    training = user_features.filter(f"as_of = {training_as_of}").withColumn(
        "label", F.expr("double(churned)")
    )
    holdout = user_features.filter(f"as_of = {cutoff}")
    if training.select("label").distinct().count() < 2:
        # Training needs both classes, so fall back to a heuristic that increases with idle time.
        score = F.expr(f"1 / (1 + {HORIZON_DAYS} / exp(log_idle_days))")
    else:
        model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(training)
        holdout = model.transform(holdout)
        score = vector_to_array(F.col("probability"))[1]
    return holdout.select(*APP_USER, "churned", score.alias("churn_score"))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted churn probability and actual outcome for the last 14 days."""
    return churn_scores(read_startups(spark, data_dir))
