"""Scalability tests for query plan efficiency and skewed key handling."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.timeline import MAX_SPLIT_POINTS, SLICE, Timeline
from apptrail.plans.counters.recount import city_day_recount, local_day_city_counts
from apptrail.plans.pages.sessions import visit_sessions
from apptrail.plans.records.drift import json_key_drift
from apptrail.plans.users.activity import rolling_active_users
from apptrail.plans.users.audiences import audience_overlap
from apptrail.sources.history import read_startups
from tests.comparing import assert_matches_spec, to_multiset


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [city_day_recount, local_day_city_counts, json_key_drift]
)
def test_plan_has_one_json_parse_one_shuffle_and_no_python_udfs(
    spark, awkward_dir, job
):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(rolling_active_users(spark, awkward_dir))
    assert (
        "ReadSchema: struct<user_id:string,app_id:string,start_time_ms:bigint>" in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(app_id\)", plan)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(100, True), (99, False)])
def test_broadcasts_only_within_row_limit(spark, max_rows, is_broadcast):
    df = broadcast_if_small(spark.range(100), max_rows)
    assert (
        "broadcast" in df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def make_skewed_timeline(spark, n_rows: int) -> Timeline:
    df = spark.range(n_rows).selectExpr(
        "'shared' AS user_id", "0L AS time_ms", "id AS log_id"
    )
    return Timeline.sampled(df, ["user_id"], ["time_ms", "log_id"])


def test_skewed_key_is_sliced_even_with_identical_timestamps(spark):
    slice_sizes = (
        make_skewed_timeline(spark, 2_000_000).rows.groupBy(SLICE).count().collect()
    )
    assert max(row["count"] for row in slice_sizes) < 200_000


def test_small_key_uses_window_without_join(spark):
    plan = get_executed_plan(
        make_skewed_timeline(spark, 2_000).with_previous("before", "log_id").rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_slice_count_is_bounded(spark, many_slices):
    timeline = make_skewed_timeline(spark, 200_000).with_running(rank=("sum", "1"))
    assert timeline.rows.select(SLICE).distinct().count() <= MAX_SPLIT_POINTS + 1
    assert timeline.rows.filter("rank = log_id + 1").count() == 200_000


@pytest.mark.parametrize("is_sampled", [True, False])
def test_window_functions_are_correct_across_slice_boundaries(
    spark, many_slices, is_sampled
):
    rng = random.Random(1)
    values_by_key = {
        key: rng.choices([None] * 20 + [1, 2, 3], k=n)
        for key, n in zip("abc", (1, 300, 9))
    }
    df = spark.createDataFrame(
        [
            (key, n, value)
            for key in values_by_key
            for n, value in enumerate(values_by_key[key])
        ],
        "key string, n bigint, value bigint",
    )
    if is_sampled:
        timeline = Timeline.sampled(df, ["key"], ["n"])
    else:
        timeline = Timeline.in_blocks(df, ["key"], ["n"], F.expr("n div 7"))
    timeline = timeline.with_previous("previous", "n").with_latest("latest", "value")
    df = timeline.with_running(total=("sum", "value")).rows

    expected = []
    for key, values in values_by_key.items():
        latest = accumulate(values, lambda previous, value: value or previous)
        totals = accumulate(
            values, lambda total, value: (total or 0) + value if value else total
        )
        expected += [
            (key, n, n - 1 if n else None, *aggregates)
            for n, aggregates in enumerate(zip(latest, totals))
        ]
    assert to_multiset(
        df.select("key", "n", "previous", "latest", "total")
    ) == to_multiset(expected)


def test_audience_overlap_matches_spec_with_multiple_app_blocks(spark, awkward_dir):
    overlap_df = audience_overlap(read_startups(spark, awkward_dir), apps_per_block=2)
    assert_matches_spec(overlap_df, "app_audience_overlap", awkward_dir)


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    wide_df = broadcast_if_small(
        spark.range(40).selectExpr("id", "repeat('x', 1000000) AS city")
    )
    assert "broadcast" not in wide_df._jdf.queryExecution().analyzed().toString()


def test_sliced_timeline_does_not_rescan_source_table(spark, many_slices, awkward_dir):
    assert not any(
        "page_visit_logs" in file
        for file in visit_sessions(spark, awkward_dir).inputFiles()
    )
