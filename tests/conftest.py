"""Shared fixtures: a Spark session, the sample tables and small edge-case tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from apptrail.operators import timeline
from apptrail.session import build_session
from apptrail.sinks.store import Store
from apptrail.sources.topic import StoredTopic
from apptrail.streaming.job import JobSettings
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Enlarge code caches: compilation dominates on small inputs, and most jobs run repeatedly.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate a large dataset by using tiny slices and disabling AQE partition coalescing."""
    monkeypatch.setattr(timeline, "SLICE_ROWS", 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def settings(tmp_path, monkeypatch) -> JobSettings:
    """Return job settings with an empty topic and a store that compacts on every second write."""
    monkeypatch.setattr(Store, "__init__", partialmethod(Store.__init__, max_parts=2))
    (tmp_path / "topic").mkdir()
    topic = StoredTopic(str(tmp_path / "topic"), max_files_per_batch=1)
    return JobSettings(
        topic, str(tmp_path / "store"), str(tmp_path / "checkpoint"), drain=True
    )


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
