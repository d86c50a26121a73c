"""Daily city counts that deduplicate startups resent by clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import format_epoch_day
from apptrail.operators.dispositions import counted_startups, with_day_and_city
from apptrail.schemas import STARTUP
from apptrail.sinks.job_tables import PARTITION_BY_DAY
from apptrail.sinks.store import Store, Table
from apptrail.streaming.job import Batch, JobSettings, run_job_once, start_job

DEDUPLICATED_COUNTS = Table(
    "deduplicated_counts",
    "day string, city string, click_count bigint, n_resent bigint",
    key=("day", "city"),
    partition=PARTITION_BY_DAY,
)
# One row per duplicated startup, with its decoded fields as JSON and its number of resends.
RESENT_STARTUPS = Table(
    "resent_startups",
    "day string, city string, startup string, n_resent bigint",
    key=("day", "city", "startup"),
    partition=PARTITION_BY_DAY,
)


def start_deduplicated_counts(
    spark: SparkSession, settings: JobSettings
) -> StreamingQuery:
    """Count distinct validated startups and their duplicates, however far apart they arrive.

    Deduplication uses a stateful aggregation to avoid skew: ``dropDuplicates`` would shuffle every
    copy of a heavily resent startup to one task. The same aggregation keeps a line count subtotal
    per day and city. The distinct count is that subtotal minus the duplicates, so only the few
    resent startups are written to the store, where each batch reads them to compute its delta.
    """
    startups = counted_startups(settings.lines(spark))
    line_counts = (
        with_day_and_city(startups.withColumn("startup", F.struct(*STARTUP.columns)))
        .groupingSets(
            [["day", "city", "startup"], ["day", "city"]], "day", "city", "startup"
        )
        .agg(F.expr("count(*) AS n_lines"))
    )
    store = Store(spark, settings.store)
    return start_job(line_counts, settings, store, _update_counts, large_state=True)


def _update_counts(batch: Batch) -> None:
    updates = batch.rows.filter("startup IS NULL OR n_lines > 1")
    updates = batch.keep(
        updates.withColumns(
            {"day": format_epoch_day("day"), "startup": F.to_json("startup")}
        )
    )
    subtotals = updates.filter("startup IS NULL")
    duplicates = updates.filter("startup IS NOT NULL").selectExpr(
        *RESENT_STARTUPS.key, "n_lines - 1 AS n_resent"
    )
    stored_counts = batch.store.read_matching(
        DEDUPLICATED_COUNTS, subtotals, DEDUPLICATED_COUNTS.key
    )
    stored_duplicates = batch.store.read_matching(
        RESENT_STARTUPS, duplicates, RESENT_STARTUPS.key
    )
    key_columns = DEDUPLICATED_COUNTS.key
    partial_counts = (
        subtotals.selectExpr(*key_columns, "n_lines", "0L AS n_resent")
        .union(stored_counts.selectExpr(*key_columns, "0L", "n_resent"))
        .union(stored_duplicates.selectExpr(*key_columns, "0L", "-n_resent"))
        .union(duplicates.selectExpr(*key_columns, "0L", "n_resent"))
    )
    totals = partial_counts.groupBy(*key_columns).agg(
        F.expr("sum(n_lines - n_resent) AS click_count"),
        F.expr("sum(n_resent) AS n_resent"),
    )
    batch.commit({DEDUPLICATED_COUNTS: totals, RESENT_STARTUPS: duplicates})


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of distinct validated startups and duplicate lines per day and city."""
    return run_job_once(spark, data_dir, start_deduplicated_counts, DEDUPLICATED_COUNTS)
