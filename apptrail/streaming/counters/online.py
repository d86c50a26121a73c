"""Online counter that adds app startups per city and day to the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import format_epoch_day
from apptrail.operators import records
from apptrail.operators.dispositions import (
    COUNTED,
    UNFILTERED,
    VALIDATED,
    CounterProfile,
    disposition,
    is_quarantined,
    count_fast_path_messages,
    with_day_and_city,
)
from apptrail.operators.offsets import DEFAULT_GROUP, get_group_positions
from apptrail.operators.totals import add_to_totals, cells_to_totals
from apptrail.schemas import PARTITION, POSITION, POSITION_SCHEMA, STARTUP
from apptrail.sinks.job_tables import CELLS_TOKEN, COUNTER_TOTALS
from apptrail.sinks.store import STEP, Store, Table
from apptrail.sources.tables import read_table
from apptrail.streaming.consumer import ConsumerBatch, start_consumer
from apptrail.streaming.job import JobSettings, run_job_once

QUARANTINE = Table("quarantine", f"{POSITION_SCHEMA}, reason string, msg_value binary")


def start_counter(
    spark: SparkSession,
    settings: JobSettings,
    profile: CounterProfile = VALIDATED,
    positions: DataFrame | None = None,
    cells: DataFrame | None = None,
    zone: str = "UTC",
) -> StreamingQuery:
    """Count startups into the store's ``totals``, using the row key of the profile's cell layout.

    ``positions`` are the consumer group's starting offsets. ``cells`` hold totals from earlier
    runs and are imported once. Each batch commits its totals, quarantined messages and offsets
    atomically, so every message is processed exactly once, even after a failure.
    """
    store = Store(spark, settings.store)
    if cells is not None:
        imported_totals = cells_to_totals(cells, profile.layout)
        totals = add_to_totals(
            store.read(COUNTER_TOTALS), imported_totals, COUNTER_TOTALS.key
        )
        store.commit(CELLS_TOKEN, {COUNTER_TOTALS: totals})

    def process_batch(batch: ConsumerBatch) -> None:
        summary = batch.keep(_summary(batch.rows, profile, zone))
        decoded = batch.keep(
            _decode_summary_rows(summary.filter("reason IS NULL"), profile, zone)
        )
        classified = summary.filter("reason IS NOT NULL").unionByName(decoded)
        metrics = classified.groupBy(STEP, *PARTITION).agg(
            F.expr(f"sum(if(reason = '{COUNTED}', n_messages, 0)) AS n_used"),
            F.expr("sum(n_startups) AS n_startups"),
        )
        counts = (
            classified.filter(f"reason = '{COUNTED}'")
            .groupBy(STEP, "day", "city")
            .agg(F.expr("sum(n_messages) AS click_count"))
            .withColumn("day", format_epoch_day("day"))
            .select(STEP, profile.layout.row_key().alias("row_key"), "click_count")
        )
        changes = {
            COUNTER_TOTALS: batch.added_by_step(COUNTER_TOTALS, counts),
            QUARANTINE: decoded.filter(is_quarantined("reason")),
        }
        batch.commit(changes, metrics)

    return start_consumer(
        spark,
        settings,
        store,
        process_batch,
        profile.trigger_seconds,
        positions,
        reads_ahead=True,
    )


def _summary(messages: DataFrame, profile: CounterProfile, zone: str) -> DataFrame:
    """Count fast-path startups. Every other message keeps its own row, with a null ``reason``."""
    return count_fast_path_messages(
        messages, profile, zone, [STEP, *PARTITION], ["msg_offset"]
    ).selectExpr(
        "* EXCEPT (is_counted)",
        f"if(is_counted, '{COUNTED}', NULL) AS reason",
        "if(is_counted, n_messages, 0) AS n_startups",
    )


def _decode_summary_rows(
    summary: DataFrame, profile: CounterProfile, zone: str
) -> DataFrame:
    """Fully decode and classify summary rows. Only quarantined rows retain their payload."""
    messages = summary.select(STEP, *POSITION, "msg_value", "n_messages")
    startups = records.with_fields(records.with_line(messages), [STARTUP])
    classified = with_day_and_city(
        startups.withColumn("reason", disposition(profile)), zone
    )
    payload = F.when(is_quarantined("reason"), F.col("msg_value"))
    n_startups = F.when(records.decodes_as(STARTUP), F.col("n_messages")).otherwise(0)
    decoded = classified.withColumns({"msg_value": payload, "n_startups": n_startups})
    return decoded.select(summary.columns)


def run_counter(
    spark: SparkSession,
    data_dir: str,
    profile: CounterProfile,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Catch up from the group's offsets and the stored cells, and return the totals."""
    positions = get_group_positions(
        read_table(spark, data_dir, "offset_commits"), group
    )
    cells = read_table(spark, data_dir, "counter_cells")

    def start_query(spark: SparkSession, settings: JobSettings) -> StreamingQuery:
        return start_counter(spark, settings, profile, positions, cells)

    return run_job_once(spark, data_dir, start_query, COUNTER_TOTALS)


def city_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals keyed by ``<city>_<day>`` for all startups with a usable timestamp."""
    return run_counter(spark, data_dir, UNFILTERED)


def validated_city_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals keyed by ``<day>_<city>`` for startups that also pass validation."""
    return run_counter(spark, data_dir, VALIDATED)
