"""Tests that the sketch-based jobs stay within their error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from apptrail.plans.pages.traffic import approx_stay_percentiles
from apptrail.plans.topic.senders import heavy_senders
from apptrail.plans.users.sketches import approx_active_users
from tests.comparing import connect_duckdb
from tests.made_up import DAY_MS, NEW_YEAR_MS, make_history_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with groups too large for the sketches to represent exactly."""
    rng = random.Random(6)
    startups = [
        {
            "user_id": f"u{rng.randrange(40_000)}",
            "start_time_ms": NEW_YEAR_MS + rng.randrange(40 * DAY_MS),
        }
        for _ in range(60_000)
    ]
    visits = [{"stay_secs": int(rng.lognormvariate(5, 2))} for _ in range(60_000)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        startup_logs=make_history_rows(startups, app_id="a"),
        page_visit_logs=make_history_rows(visits, app_id="a", current_page="home"),
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_user_estimates_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""SELECT app_id, period,
            date_trunc(period, make_timestamp(start_time_ms * 1000))::DATE::TEXT,
            count(DISTINCT user_id)
        FROM startup_logs, unnest(['day', 'week', 'month']) AS periods(period)
        WHERE app_id IS NOT NULL AND user_id IS NOT NULL
            AND start_time_ms BETWEEN 1 AND 253402214399999
        GROUP BY ALL""")
    estimates = {
        tuple(row[:3]): row.est_users
        for row in approx_active_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact.fetchall()}, rel=0.05
    )


def test_stay_percentile_rank_error_is_within_one_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT app_id, current_page, list_sort(list(stay_secs))
        FROM (SELECT DISTINCT * FROM page_visit_logs)
        WHERE app_id IS NOT NULL AND current_page IS NOT NULL AND stay_secs BETWEEN 1 AND 86400
        GROUP BY ALL"""
    )
    durations_by_page = {
        (app, page): durations for app, page, durations in exact.fetchall()
    }
    for app, page, n_views, *percentiles in approx_stay_percentiles(
        spark, data_dir
    ).collect():
        durations = durations_by_page.pop((app, page))
        assert n_views == len(durations) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - quantile * n_views) <= 0.01 * n_views + 1 for rank in ranks
            )
    assert not durations_by_page


def test_detects_heavy_senders_when_key_cardinality_exceeds_sketch_capacity(spark):
    keys = (
        [f"u{n}" for n in range(100_000)]
        + ["shared"] * 60_000
        + [""] * 400
        + [None] * 9_000
    )
    keys += [f"busy{count}" for count in range(100, 600, 10) for _ in range(count)]
    random.Random(8).shuffle(keys)
    messages_df = spark.createDataFrame([(key,) for key in keys], "msg_key string")
    exact_counts = Counter(key for key in keys if key is not None)
    total = exact_counts.total()

    reported = heavy_senders(messages_df).collect()
    heavy_hitters = {key for key, n in exact_counts.items() if n >= 0.002 * total}
    assert {row.msg_key for row in reported} >= heavy_hitters
    for key, estimate, n_total in reported:
        assert n_total == total
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])
