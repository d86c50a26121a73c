"""Test that every job with a SQL spec returns the same result as that spec."""

from __future__ import annotations

import pytest

from apptrail.catalog import discover_jobs
from tests.comparing import SPECS, assert_matches_spec

JOBS = discover_jobs()


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_spec_on_sample_data(spark, sample_root, name):
    data_dir = str(sample_root / "sf0.001")
    assert_matches_spec(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_spec_on_edge_case_data(spark, many_slices, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    assert assert_matches_spec(result_df, name, awkward_dir) > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
