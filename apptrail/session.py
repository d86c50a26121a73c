"""Spark session setup and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile methods above this bytecode size. Decoding several record kinds at
# once can exceed it, in which case the plan runs faster without whole-stage codegen.
COMPILED_METHODS_ONLY = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **COMPILED_METHODS_ONLY,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression multiplies the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Checkpoints from finished iterations and micro-batches would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. On a cluster, let ``spark-submit`` set ``master``."""
    builder = SparkSession.builder.appName("apptrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding any that are explicitly set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def split_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary so downstream operators get their own method.

    Coalescing to more partitions than exist moves no data and does not block predicate pushdown.
    """
    return df.coalesce(1 << 30)
