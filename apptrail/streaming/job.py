"""Shared settings and micro-batch commit logic for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from apptrail.folders import Folder
from apptrail.operators.offsets import DEFAULT_GROUP
from apptrail.operators.records import with_line
from apptrail.operators.totals import add_to_totals
from apptrail.session import COMPILED_METHODS_ONLY, defaulting
from apptrail.sinks.store import Rows, Store, Table
from apptrail.sources.topic import KafkaTopic, StoredTopic, has_segments
from apptrail.workspace import new_temp_path, temporary_staging

DEFAULT_TRIGGER_SECONDS = 5
READ_AHEAD_MESSAGES = 4_000_000

_BATCH_TOKEN_PREFIX = "batch-"
# Let AQE coalesce small cached results, which would otherwise keep every shuffle partition
# and be written as many small files.
_CACHE_COALESCING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class JobSettings:
    """Source, store and checkpoint settings for a job. Jobs must not share directories.

    A job triggers every ``trigger_seconds`` (None uses the job's default) until stopped. With
    ``drain``, it processes the available data and terminates. ``max_messages_per_batch`` defers
    excess messages without dropping them; :func:`apptrail.sources.topic.compute_max_batch_size`
    derives it from a rate.

    Consumer jobs (``consumer.py``) can also limit each partition to ``rate_per_partition`` messages
    per second and publish their offsets as ``group``. When draining a backlog, counters decode up
    to ``read_ahead`` messages from upcoming batches in one scan; 0 scans each batch separately.
    Read-ahead does not affect batch boundaries or commits.
    """

    topic: KafkaTopic | StoredTopic | None
    store: str
    checkpoint: str
    trigger_seconds: float | None = None
    drain: bool = False
    max_messages_per_batch: int | None = None
    rate_per_partition: float | None = None
    group: str = DEFAULT_GROUP
    read_ahead: int = READ_AHEAD_MESSAGES

    @classmethod
    def one_off(cls, spark: SparkSession, data_dir: str, job_name: str) -> JobSettings:
        """Create settings to drain the topic under ``data_dir`` into new temporary directories."""
        topic = StoredTopic.under(data_dir)
        job_dir = new_temp_path(spark, job_name)
        return cls(topic, f"{job_dir}/store", f"{job_dir}/checkpoint", drain=True)

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read the entire topic as a stream, for jobs that do not run as consumers."""
        if self.rate_per_partition:
            raise ValueError(
                "only a consumer can limit each partition; limit the batch instead"
            )
        limit = self.max_messages_per_batch
        if isinstance(self.topic, KafkaTopic):
            return self.topic.stream(spark, None, limit)
        if limit is None:
            if has_segments(spark, self.checkpoint):
                raise ValueError(
                    f"{self.checkpoint} was started with a batch limit and needs one"
                )
            return self.topic.stream(spark)
        return self.topic.paced(spark, limit, self.checkpoint).stream(spark)

    def start(
        self, writer: DataStreamWriter, spark: SparkSession, path: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        For a stored topic with a batch limit and a processing-time trigger, also start a
        background query that splits the messages into segments.
        """
        query = writer.start(path)
        if (
            isinstance(self.topic, StoredTopic)
            and self.max_messages_per_batch
            and not self.drain
        ):
            seconds = self.trigger_seconds or DEFAULT_TRIGGER_SECONDS
            segment_writer = self.topic.cutter(
                spark, self.max_messages_per_batch, self.checkpoint
            )
            return _ChainedQuery(
                query,
                segment_writer.trigger(
                    processingTime=_format_interval(seconds)
                ).start(),
            )
        return query

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the entire topic as a stream of messages with a ``line`` column."""
        return with_line(self.messages(spark))

    def writer(self, df: DataFrame, default_seconds: float) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        seconds = (
            default_seconds if self.trigger_seconds is None else self.trigger_seconds
        )
        return writer.trigger(processingTime=_format_interval(seconds))


def _format_interval(seconds: float) -> str:
    return f"{round(seconds * 1000)} milliseconds"


def get_query_id(spark: SparkSession) -> str:
    """Return the current micro-batch's query ID, which is stable for the checkpoint's lifetime."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().selectExpr("value AS tick")


class _ChainedQuery(StreamingQuery):
    """Wrap a query and its upstream query so they stop together and either failure is reported."""

    def __init__(self, query: StreamingQuery, upstream: StreamingQuery) -> None:
        super().__init__(query._jsq)
        self._feeder = upstream
        for monitored, other in ((query, upstream), (upstream, query)):
            Thread(
                target=self._stop_after, args=(monitored, other), daemon=True
            ).start()

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        if error := self._feeder.exception():
            raise error
        return terminated

    def exception(self) -> StreamingQueryException | None:
        return super().exception() or self._feeder.exception()

    @staticmethod
    def _stop_after(monitored: StreamingQuery, other: StreamingQuery) -> None:
        with suppress(StreamingQueryException):
            monitored.awaitTermination()
        other.stop()


@dataclass(frozen=True)
class Batch:
    """A micro-batch and the context needed to commit it to the job's store."""

    rows: DataFrame
    token: str
    series: str
    store: Store
    cleanup: ExitStack

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse and unpersist it when the batch ends."""
        self.cleanup.callback(df.unpersist)
        with defaulting(df.sparkSession, _CACHE_COALESCING_CONF):
            return df.persist()

    def added_to(self, table: Table, increments: DataFrame) -> DataFrame:
        """Return the updated totals for the keys in ``increments``.

        Small tables are shuffled with the increments. Larger tables use a key lookup instead.
        """
        if self.store.is_small(table):
            return _add_to_latest_totals(table, self.store.history(table), increments)
        increments = self.keep(increments)
        current_totals = self.store.read_matching(table, increments, table.key)
        return add_to_totals(current_totals, increments, table.key)

    def commit(self, changes: Mapping[Table, Rows]) -> None:
        self.store.commit(self.token, changes, self.series)


def _add_to_latest_totals(
    table: Table, history: DataFrame, increments: DataFrame
) -> DataFrame:
    """Add ``increments`` to each key's latest totals in a single aggregation."""
    total_cols = [name for name in table.columns if name not in table.key]
    agg_exprs = (
        F.expr(
            f"coalesce(max_by(if({table.deleted_if}, 0, {name}), commit_no), 0)"
            f" + sum({name}) FILTER (WHERE commit_no IS NULL) AS {name}"
        )
        for name in total_cols
    )
    combined = history.unionByName(increments, allowMissingColumns=True)
    return combined.groupBy(*table.key).agg(*agg_exprs).dropna("all", subset=total_cols)


def start_job(
    df: DataFrame,
    settings: JobSettings,
    store: Store,
    process_batch: Callable[[Batch], None],
    default_seconds: float = DEFAULT_TRIGGER_SECONDS,
    large_state: bool = False,
    resumes_from_store: bool = False,
) -> StreamingQuery:
    """Run ``process_batch`` exactly once for each micro-batch of ``df``.

    For aggregations, each batch contains only the updated groups. No watermark is set because
    devices can report days late and those records must still be counted. Set ``large_state`` when
    state grows with users or records, to keep it in RocksDB instead of on the executor heap.

    The store and checkpoint must be used together; one without the other raises ``ValueError``.
    With ``resumes_from_store``, a new checkpoint is allowed because the store determines where
    to resume.
    """
    spark = df.sparkSession
    checkpoint = Folder(spark, settings.checkpoint)
    if store.has_any(_BATCH_TOKEN_PREFIX):
        if not (resumes_from_store or (checkpoint / "offsets").names()):
            raise ValueError(
                f"a new checkpoint would read the topic into {settings.store} again"
            )
    elif (checkpoint / "commits").names():
        raise ValueError(
            f"{settings.store} lacks the batches that its checkpoint has passed"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = get_query_id(spark)
        token = f"{_BATCH_TOKEN_PREFIX}{batch_id}-{query_id}"
        if store.has(token):
            # Replay after a crash: the store is up to date, but Spark's state must catch up.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_staging(spark), ExitStack() as cleanup:
            process_batch(Batch(batch_df, token, query_id, store, cleanup))

    writer = (
        settings.writer(df, default_seconds).outputMode("update").foreachBatch(on_batch)
    )
    with defaulting(
        spark, COMPILED_METHODS_ONLY | (_ROCKSDB_STATE_CONF if large_state else {})
    ):
        return settings.start(writer, spark)


def run_job_once(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[SparkSession, JobSettings], StreamingQuery],
    table: Table,
) -> DataFrame:
    """Run a job once over the topic stored under ``data_dir`` and return one of its tables."""
    settings = JobSettings.one_off(spark, data_dir, table.name)
    start_query(spark, settings).awaitTermination()
    return Store(spark, settings.store).read(table)
