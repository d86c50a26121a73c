"""Test that the models match or outperform simple baselines on holdout days."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from apptrail.plans.models.abnormal_users import (
    abnormal_user_detection,
    screened_city_counts,
)
from apptrail.plans.models.churn import churn_prediction, churn_scores
from apptrail.plans.models.error_category import error_category_prediction
from apptrail.plans.models.forecast import city_count_forecast, weekly_forecast
from apptrail.plans.models.holdout import first_held_out_day, received_before
from apptrail.plans.models.next_page import next_page_prediction
from apptrail.plans.models.segments import MEASURES, segment_users
from apptrail.sources.history import read_startups
from tests import held_out
from tests.comparing import to_multiset, connect_duckdb
from tests.made_up import (
    DAY_MS,
    HOUR_MS,
    NEW_YEAR_MS,
    timestamp_from_ms,
    make_history_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / n_positives / (~labels).sum()


def merged(result_df, expected: pd.DataFrame, join_keys: list[str]) -> pd.DataFrame:
    """Join actual and expected rows, asserting a one-to-one match on ``join_keys``."""
    joined = result_df.toPandas().merge(
        expected, "outer", on=join_keys, indicator=True, validate="1:1"
    )
    assert set(joined["_merge"]) == {"both"}
    return joined


def test_churn_auc_meets_idle_time_baseline(spark, data_dir, large_dir):
    join_keys = ["app_id", "user_id", "churned"]
    users = merged(
        churn_prediction(spark, data_dir),
        held_out.load_churn_holdout(data_dir),
        join_keys,
    )
    assert users.churn_score.between(0, 1).all()
    if data_dir == large_dir:
        baseline_auc = area_under_curve(users.baseline, users.churned)
        assert area_under_curve(users.churn_score, users.churned) >= baseline_auc


@pytest.mark.parametrize(
    ("model", "days", "outcome"),
    [(churn_scores, 14, "churned"), (weekly_forecast, 7, "actual_count")],
)
def test_predictions_ignore_data_received_after_cutoff(
    spark, sample_root, model, days, outcome
):
    startups = read_startups(spark, str(sample_root / "sf0.01"))
    is_before_cutoff = received_before(first_held_out_day(startups, days))
    masked_df = startups.withColumn(
        "user_id", F.when(is_before_cutoff, F.col("user_id"))
    )
    assert to_multiset(model(masked_df).drop(outcome)) == to_multiset(
        model(startups).drop(outcome)
    )


def test_next_page_accuracy_meets_most_frequent_transition_baseline(
    spark, data_dir, large_dir
):
    join_keys = ["log_id", "app_id", "current_page", "next_page"]
    views = merged(
        next_page_prediction(spark, data_dir),
        held_out.load_next_page_holdout(data_dir),
        join_keys,
    )
    for prediction, known_pages in zip(views.predicted_page, views.known):
        assert (
            prediction in known_pages
            if isinstance(known_pages, np.ndarray)
            else prediction is None
        )
    if data_dir == large_dir:
        baseline_correct = (views.baseline == views.next_page).sum()
        assert (views.predicted_page == views.next_page).sum() >= baseline_correct


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, large_dir):
    join_keys = ["city", "day", "actual_count"]
    forecasts = merged(
        city_count_forecast(spark, data_dir),
        held_out.load_city_day_holdout(data_dir),
        join_keys,
    )
    assert (forecasts.forecast >= 0).all() and np.isfinite(forecasts.forecast).all()
    if data_dir == large_dir:
        baseline_error = (forecasts.baseline - forecasts.actual_count).abs().sum()
        assert (
            forecasts.forecast - forecasts.actual_count
        ).abs().sum() < baseline_error


def test_error_category_accuracy_meets_exception_only_baseline(
    spark, data_dir, large_dir
):
    expected = held_out.load_error_category_holdout(data_dir)
    errors = merged(
        error_category_prediction(spark, data_dir), expected, ["log_id", "error_major"]
    )
    assert set(errors.predicted_major) <= set(errors.known[0])
    if data_dir == large_dir:
        errors = errors.dropna(subset="error_major")
        baseline_correct = (errors.baseline == errors.error_major).sum()
        assert (errors.predicted_major == errors.error_major).sum() >= baseline_correct


RECEIVED_LATER = {"received_at": timestamp_from_ms(NEW_YEAR_MS + 30 * DAY_MS)}


def test_exception_digits_distinguish_many_error_categories(spark, tmp_path):
    train_rows = [
        {"error_major": f"kind {n}", "error_detail": f"HTTP {n}: failed"}
        for n in range(400, 600)
    ]
    data_dir = write_tables(
        tmp_path,
        error_logs=make_history_rows(
            train_rows * 3 + [row | RECEIVED_LATER for row in train_rows]
        ),
    )
    predictions = error_category_prediction(spark, data_dir).drop("log_id")
    assert to_multiset(predictions) == to_multiset(
        (row["error_major"],) * 2 for row in train_rows
    )


def test_error_detail_tokens_resolve_ambiguous_exception(spark, tmp_path):
    train_rows = [
        {"error_major": name, "error_detail": f"Failure: at {name}.run"}
        for name in ("db", "ui")
    ]
    data_dir = write_tables(
        tmp_path,
        error_logs=make_history_rows(
            train_rows * 100 + [row | RECEIVED_LATER for row in train_rows]
        ),
    )
    assert to_multiset(
        error_category_prediction(spark, data_dir).drop("log_id")
    ) == to_multiset([("db",) * 2, ("ui",) * 2])


def test_page_family_does_not_override_deterministic_transitions(spark, tmp_path):
    transitions = [
        {
            "app_id": "a",
            "current_page": f"article/{n}",
            "next_page": f"article/{n + 1}" if n % 3 else "home",
        }
        for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        page_visit_logs=make_history_rows(
            transitions * 5 + [row | RECEIVED_LATER for row in transitions]
        ),
    )
    assert (
        next_page_prediction(spark, data_dir)
        .where("predicted_page = next_page")
        .count()
        == 300
    )


def test_forecast_captures_weekly_seasonality_per_city(spark, tmp_path):
    rng = np.random.default_rng(0)
    start_ms = NEW_YEAR_MS + HOUR_MS
    rows = [
        {
            "city": city,
            "start_time_ms": start_ms + day * DAY_MS,
            "received_at": timestamp_from_ms(start_ms + day * DAY_MS),
        }
        for day in range(35)
        for city, is_peak_day in (("Office", day % 7 < 5), ("Beach", day % 7 >= 5))
        for _ in range(rng.poisson(200 if is_peak_day else 80))
    ]
    data_dir = write_tables(
        tmp_path, startup_logs=make_history_rows(rows, user_id="u", app_id="a")
    )
    join_keys = ["city", "day", "actual_count"]
    forecasts = merged(
        city_count_forecast(spark, data_dir),
        held_out.load_city_day_holdout(data_dir),
        join_keys,
    )
    assert (forecasts.forecast - forecasts.actual_count).abs().sum() <= (
        forecasts.baseline - forecasts.actual_count
    ).abs().sum()


def test_forecast_includes_city_with_only_old_history(spark, tmp_path):
    old_rows = [{"city": "Elm", "start_time_ms": NEW_YEAR_MS - 140 * DAY_MS}] * 300
    data_dir = write_tables(
        tmp_path,
        startup_logs=make_history_rows(
            [*old_rows, RECEIVED_LATER], user_id="u", app_id="a"
        ),
    )
    assert city_count_forecast(spark, data_dir).where("forecast > 0").count() == 1


@pytest.mark.parametrize(
    ("category", "predicted"), [("Memory", "Memory"), (None, None)]
)
def test_error_category_prediction_with_single_training_row(
    spark, tmp_path, category, predicted
):
    rows = [
        {"error_major": category},
        {"received_at": timestamp_from_ms(NEW_YEAR_MS + 30 * DAY_MS)},
    ]
    data_dir = write_tables(tmp_path, error_logs=make_history_rows(rows))
    assert (
        error_category_prediction(spark, data_dir).where("log_id = 1").first()[2]
        == predicted
    )


def standardised_points(users: pd.DataFrame) -> np.ndarray:
    features = np.log1p(users[list(MEASURES)].to_numpy(dtype=float))
    return (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), 1
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_segment_inertia_is_near_brute_force_optimum(spark, awkward_dir):
    users = segment_users(read_startups(spark, awkward_dir)).toPandas()
    points = standardised_points(users)
    assignments = itertools.product([0], *[range(4)] * (len(points) - 1))
    min_inertia = min(
        compute_inertia(points, np.array(assignment)) for assignment in assignments
    )
    assert set(users.segment) == {0, 1, 2, 3}
    assert compute_inertia(points, users.segment.to_numpy()) <= 1.05 * min_inertia


def find_best_inertia(points: np.ndarray, restarts: int = 20) -> float:
    """Return the lowest inertia across random restarts of k-means (Lloyd's algorithm)."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_segments_cover_all_users_with_inertia_near_reference_kmeans(spark, large_dir):
    startups = read_startups(spark, large_dir)
    expected = connect_duckdb(large_dir).sql(
        """SELECT user_id, count(*), count(DISTINCT start_time_ms // 86400000),
            coalesce(avg(active_time_ms) FILTER (active_time_ms BETWEEN 0 AND 86400000), 0) / 1000
        FROM (SELECT DISTINCT * FROM startup_logs)
        WHERE user_id IS NOT NULL AND start_time_ms BETWEEN 1 AND 253402214399999 GROUP BY ALL"""
    )
    users = segment_users(startups)
    assert to_multiset(users.drop("segment")) == to_multiset(expected.fetchall())
    users = users.toPandas()
    points = standardised_points(users)
    assert compute_inertia(
        points, users.segment.to_numpy()
    ) <= 1.05 * find_best_inertia(points)


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    rows = [{"user_id": user_id} for user_id in "abcc"]
    data_dir = write_tables(
        tmp_path, startup_logs=make_history_rows(rows, start_time_ms=NEW_YEAR_MS)
    )
    users = segment_users(read_startups(spark, data_dir))
    assert to_multiset(users.select("user_id", "segment")) == to_multiset(
        [("a", 0), ("b", 0), ("c", 1)]
    )


def test_anomaly_detection_flags_only_bots_and_shared_ids(spark, tmp_path):
    rng = random.Random(9)

    def make_startups(
        user_id: str, daily_multiplier: int, **column_choices
    ) -> list[dict]:
        return [
            {
                "user_id": user_id,
                "start_time_ms": NEW_YEAR_MS
                + day * DAY_MS
                + rng.randrange(24 * HOUR_MS),
                "active_time_ms": rng.randrange(600_000),
                "city": "Elm",
                "app_version": "1",
                **{
                    column: rng.choice(values)
                    for column, values in column_choices.items()
                },
            }
            for day in range(10)
            for _ in range(rng.randint(1, 3) * daily_multiplier)
        ]

    startups = [row for n in range(60) for row in make_startups(f"person{n}", 1)]
    startups += make_startups("flood", 30) + make_startups(
        "replay", 2, active_time_ms=[1000]
    )
    startups += make_startups(
        "shared", 2, city=list("ABCDEFGH"), app_version=list("12345")
    )
    views = [
        {"user_id": f"person{n}", "stay_secs": 20} for n in range(60) for _ in range(30)
    ]
    views += [{"user_id": "crawler", "stay_secs": 1}] * 90
    data_dir = write_tables(
        tmp_path,
        startup_logs=make_history_rows(startups, app_id="a"),
        page_visit_logs=make_history_rows(views, create_time_ms=NEW_YEAR_MS),
    )
    scores = abnormal_user_detection(spark, data_dir)
    assert scores.count() == 64
    flagged_ids = {row.user_id for row in scores.where("is_abnormal").collect()}
    assert flagged_ids == {"flood", "replay", "shared", "crawler"}
    totals = (
        screened_city_counts(spark, data_dir)
        .groupBy()
        .sum("click_count", "excluded_count")
    )
    n_excluded = sum(row["user_id"] in flagged_ids for row in startups)
    assert to_multiset(totals) == to_multiset(
        [(len(startups) - n_excluded, n_excluded)]
    )


def test_factory_default_id_scores_highest_and_anomaly_rate_is_low(spark, large_dir):
    scores = abnormal_user_detection(spark, large_dir).toPandas().set_index("user_id")
    assert scores.anomaly_score.idxmax() == scores.n_startups.idxmax()
    assert 0 < scores.is_abnormal.mean() < 0.02
