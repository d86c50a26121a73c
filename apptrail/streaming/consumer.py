"""Consume the topic as a consumer group, with rate limiting and offset commits.

The stream itself carries only the *offsets* of newly delivered messages. Subtracting the intervals
already consumed gives the backlog. Each batch then plans an offset range per partition, within the
job's limits, and pushes those ranges down into a scan of the topic. With a processing-time trigger,
no payload is read, copied or decoded before its batch runs, and the trigger alone sets the pace.

A rate-limited batch is too small to justify the overhead of its own Spark jobs, so a job draining a
backlog may read ahead: one scan serves a bounded number of batches, with each message labelled by
batch. Every batch retains its own limits, results and offset commits, and is committed in order as
a store step (``sinks/store.py``).

A batch's results, consumed intervals and offset commits are written atomically, so out-of-order
delivery, replays and lost checkpoints cannot drop or duplicate a message. A committed offset never
advances past a delivered but unread message, and it rewinds when a message arrives late.

The driver holds one row per partition, as for any Kafka stream, plus the intervals of the next few
rate-limited batches (``upcoming.py``). When reading ahead, it also holds their offset commits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.times import floor_div
from apptrail.operators import intervals
from apptrail.operators.intervals import (
    BLOCK_SIZE,
    INTERVALS_SCHEMA,
    offset_block,
    summarize_intervals,
    in_coarse_ranges,
)
from apptrail.operators.totals import running_totals
from apptrail.schemas import PARTITION, TABLE_SCHEMAS
from apptrail.session import split_codegen_stage
from apptrail.sinks.job_tables import OFFSETS
from apptrail.sinks.store import STEP, Rows, Store, Table
from apptrail.sources.tables import create_local_df
from apptrail.sources.topic import KafkaTopic, compute_max_batch_size
from apptrail.streaming.job import Batch, JobSettings, start_job, create_tick_stream
from apptrail.streaming.upcoming import (
    MESSAGES_AHEAD,
    Partition,
    PendingIntervals,
    merge_batch_ranges,
    plan_read_ahead_counts,
)

# Maximum number of offset commits (one per batch and partition) prepared when reading ahead.
MAX_READ_AHEAD_COMMITS = 100_000

COMMIT_METRICS = ("batch_no", "n_messages", "n_used", "n_startups", "n_unread")
# Rows of ``offset_commits``. Those appended by a job also include their batch's metrics.
COMMITS = Table(
    "commits",
    ", ".join(
        [
            TABLE_SCHEMAS["offset_commits"],
            *(f"{name} bigint" for name in COMMIT_METRICS),
        ]
    ),
)
CONSUMED_INTERVALS = Table("consumed", INTERVALS_SCHEMA)
# The offsets table, extended with the remaining :class:`PartitionProgress` fields.
PARTITION_PROGRESS = replace(
    OFFSETS,
    schema=f"{OFFSETS.schema}, start_offset bigint, reached_offset bigint, n_unread bigint",
)

# Written only after new messages arrive. The unread remainder is derived from ``n_unread``.
_BACKLOG = Table(
    "backlog",
    f"{INTERVALS_SCHEMA}, files array<string>, n_left bigint",
    always_whole=True,
)
_COUNTS_SCHEMA = "topic string, partition_id bigint, n_before bigint, n_after bigint"
_STEP_INTERVALS_SCHEMA = f"{INTERVALS_SCHEMA}, {STEP} int"
_COMMITS_TOKEN = "stored-commits"


@dataclass
class PartitionProgress:
    """A consumer's progress in one partition.

    Consumption began at ``start_offset``. All delivered messages below ``until_offset`` have been
    read, and none at or above ``reached_offset``. ``n_unread`` is None until a message arrives.
    """

    topic: str
    partition_id: int
    until_offset: int
    start_offset: int | None = None
    reached_offset: int | None = None
    n_unread: int | None = None

    def __post_init__(self) -> None:
        if self.start_offset is None:
            self.start_offset = self.reached_offset = self.until_offset


@dataclass(frozen=True)
class ConsumerBatch(Batch):
    """The messages assigned to consumer batch ``number`` (1-based).

    With read-ahead, this covers ``steps`` consecutive batches starting at ``number``. The ``STEP``
    column identifies each batch, and the job must preserve it in all its changes and metrics.
    """

    number: int
    steps: int
    progress: Callable[[DataFrame | None], dict[Table, Rows]]

    def added_by_step(self, table: Table, increments: DataFrame) -> DataFrame:
        """Return, for each batch, the updated totals of the keys in its ``increments``."""
        if self.steps == 1:
            return self.added_to(table, increments.drop(STEP)).withColumn(
                STEP, F.lit(0)
            )
        if self.store.is_small(table):
            return running_totals(self.store.read(table), increments, table.key, STEP)
        increments = self.keep(increments)
        keys = self.keep(increments.select(*table.key).distinct())
        stored = self.store.read_matching(table, keys, table.key)
        return running_totals(stored, increments, table.key, STEP)

    def commit(
        self, changes: Mapping[Table, Rows], metrics: DataFrame | None = None
    ) -> None:
        """Commit changes and progress together. ``metrics`` holds the job's per-partition counts."""
        changes = {**changes, **self.progress(metrics)}
        self.store.commit(self.token, changes, self.series, self.steps)


def import_commits(store: Store, commits: DataFrame) -> None:
    """Seed a new store with existing offset commits, so the job appends its own after them."""
    if not store.latest_commit():
        null_metrics = dict.fromkeys(COMMIT_METRICS, F.lit(None).cast("long"))
        store.commit(_COMMITS_TOKEN, {COMMITS: commits.withColumns(null_metrics)})


def start_consumer(
    spark: SparkSession,
    settings: JobSettings,
    store: Store,
    process: Callable[[ConsumerBatch], None],
    default_seconds: float,
    positions: DataFrame | None = None,
    reads_ahead: bool = False,
) -> StreamingQuery:
    """Run ``process`` on each batch of unread messages; it must commit the batch.

    A partition with no stored progress starts at its offset in ``positions``, or at 0. All stored
    topic files are inspected as soon as they appear, since any may contain an early offset.
    With ``reads_ahead``, a single :class:`ConsumerBatch` may contain several batches.
    """
    consumer = _Consumer(
        settings, store, process, default_seconds, positions, reads_ahead
    )
    topic = settings.topic
    limit = settings.max_messages_per_batch
    if isinstance(topic, KafkaTopic):
        messages = topic.stream(spark, consumer.standings(), limit)
        deliveries = messages.withColumn("file", F.lit(None).cast("string"))
    else:
        deliveries = topic.stream_positions(spark)
    if consumer.is_limited:
        # A backlog needs triggers even when no messages arrive. Adding the tick stream changes
        # the query, so it needs a separate checkpoint.
        deliveries = deliveries.unionByName(
            create_tick_stream(spark), allowMissingColumns=True
        )
        settings = replace(settings, checkpoint=f"{settings.checkpoint}/limited")
    settings = replace(settings, max_messages_per_batch=None)
    return start_job(
        deliveries,
        settings,
        store,
        consumer.on_trigger,
        default_seconds,
        resumes_from_store=True,
    )


def allocate_partition_quotas(
    unread_counts: Mapping[Partition, int],
    max_per_partition: int | None,
    total: int | None,
) -> dict[Partition, int]:
    """Return each partition's message quota for a batch, redistributing unused capacity."""
    quotas = {}
    remaining = total or sum(unread_counts.values())
    for index, partition in enumerate(
        sorted(unread_counts, key=lambda key: (unread_counts[key], key))
    ):
        quota = min(unread_counts[partition], remaining // (len(unread_counts) - index))
        quotas[partition] = min(quota, max_per_partition or quota)
        remaining -= quotas[partition]
    return quotas


def _with_steps(messages: DataFrame, planned_intervals: list[dict]) -> DataFrame:
    """Label each message with the ``STEP`` of the planned interval that contains it."""
    ranges: dict[tuple, dict] = {}
    for interval in planned_intervals:
        key = (
            interval["topic"],
            interval["partition_id"],
            interval["from_offset"] // BLOCK_SIZE,
            interval[STEP],
        )
        ranges.setdefault(key, dict(interval))["until_offset"] = interval[
            "until_offset"
        ]
    bounds = create_local_df(
        messages.sparkSession, ranges.values(), _STEP_INTERVALS_SCHEMA
    )
    # Bin the range join by average range length, so each message is compared with only a few
    # ranges, however short they are.
    lengths = [span["until_offset"] - span["from_offset"] for span in ranges.values()]
    bin_size = sum(lengths) // len(lengths)
    bins = F.sequence(
        floor_div("from_offset", bin_size), floor_div("until_offset - 1", bin_size)
    )
    return (
        messages.withColumn("cell", floor_div("msg_offset", bin_size))
        .join(
            F.broadcast(bounds.withColumn("cell", F.explode(bins))),
            [*PARTITION, "cell"],
        )
        .filter(intervals.CONTAINS_OFFSET_SQL)
        .select(*messages.columns, STEP)
    )


class _Consumer:
    def __init__(
        self,
        settings: JobSettings,
        store: Store,
        process: Callable[[ConsumerBatch], None],
        default_seconds: float,
        positions: DataFrame | None,
        reads_ahead: bool,
    ) -> None:
        self._settings = settings
        self._store = store
        self._process = process
        self._reads_ahead = reads_ahead
        rate = settings.rate_per_partition
        seconds = settings.trigger_seconds or default_seconds
        self._per_partition = compute_max_batch_size(rate, seconds, 1) if rate else None
        self._is_live = isinstance(settings.topic, KafkaTopic)
        # The Kafka source enforces the total per-batch limit itself.
        self.is_limited = bool(
            rate or settings.max_messages_per_batch and not self._is_live
        )
        initial_offsets = (
            [] if positions is None else positions.select(OFFSETS.columns).collect()
        )
        rows = chain(initial_offsets, store.read(PARTITION_PROGRESS).collect())
        self._standings = {row[:2]: PartitionProgress(*row) for row in rows}
        last_ids = (
            store.read(COMMITS).selectExpr("max(batch_no)", "max(commit_id)").first()
        )
        self._batch_no, self._commit_id = (number or 0 for number in last_ids)
        self._upcoming = PendingIntervals()

    def standings(self) -> DataFrame:
        return create_local_df(
            self._store.spark, self._standing_rows(), PARTITION_PROGRESS.schema
        )

    def on_trigger(self, trigger: Batch) -> None:
        """Register new messages and run one batch, or the entire backlog when draining."""
        delivered = trigger.rows.filter("topic IS NOT NULL")
        # Kafka always delivers payloads. If they all fit in one batch, avoid fetching them again.
        can_reuse_payloads = self._is_live and not (self.is_limited or self._waiting())
        fetched = trigger.keep(delivered) if can_reuse_payloads else None
        unread = self._take_note(trigger, delivered)
        backlog_changes = {}
        if unread is not None and self.is_limited:
            backlog_changes[_BACKLOG] = unread = trigger.keep(
                intervals.with_remaining_count(unread)
            )
            self._upcoming = PendingIntervals()
        needs_commit = unread is not None or not self._store.has_series(trigger.series)
        if needs_commit and not self._waiting():
            trigger.commit({PARTITION_PROGRESS: self._standing_rows()})
        # Run the first batch without read-ahead: it persists the backlog and emits results early.
        batch, read_ahead_budget = trigger, 0
        while self._waiting():
            with ExitStack() as cleanup:
                self._run(
                    replace(batch, cleanup=cleanup),
                    unread,
                    backlog_changes,
                    fetched,
                    read_ahead_budget,
                )
            if not self._settings.drain:
                return
            unread, backlog_changes = None, {}
            read_ahead_budget = self._settings.read_ahead if self._reads_ahead else 0
            batch = replace(trigger, token=f"step-{self._batch_no + 1}", series="steps")

    def _standing_rows(self, step: int = 0) -> list[dict]:
        return [
            vars(progress) | {STEP: step}
            for _, progress in sorted(self._standings.items())
        ]

    def _waiting(self) -> dict[Partition, int]:
        return {
            key: progress.n_unread
            for key, progress in self._standings.items()
            if progress.n_unread
        }

    def _take_note(self, trigger: Batch, delivered: DataFrame) -> DataFrame | None:
        """Update partition progress and return all unread intervals, or None if nothing arrived."""
        candidates = trigger.keep(intervals.to_offset_intervals(delivered, "file"))
        delivered_ranges = summarize_intervals(candidates).collect()
        if not delivered_ranges:
            return None
        if unread_counts := self._waiting():
            backlog = self._next(self._store.read(_BACKLOG), unread_counts)
            candidates = candidates.union(
                backlog.selectExpr("* EXCEPT (files)", "explode_outer(files)")
            )
        # Look up consumed intervals only where the delivered offsets could overlap them.
        overlaps = []
        for topic, partition, first_offset, *_ in delivered_ranges:
            progress = self._standings.setdefault(
                (topic, partition), PartitionProgress(topic, partition, 0)
            )
            progress.n_unread = progress.n_unread or 0
            if max(first_offset, progress.start_offset) < progress.reached_offset:
                overlaps.append(
                    (
                        topic,
                        partition,
                        first_offset - BLOCK_SIZE,
                        progress.reached_offset,
                    )
                )
        unread = trigger.keep(self._unread(candidates, overlaps))
        for span in summarize_intervals(unread).collect():
            progress = self._standings[span[:2]]
            progress.n_unread = span.n_messages
            progress.until_offset = min(progress.until_offset, span.from_offset)
        return unread

    def _unread(self, candidates: DataFrame, overlaps: list[tuple]) -> DataFrame:
        """Return this consumer's unread intervals, with the ``files`` that contain them."""
        start_offsets = F.broadcast(self.standings().select(*PARTITION, "start_offset"))
        candidates = start_offsets.join(candidates, list(PARTITION)).filter(
            "until_offset > start_offset"
        )
        candidates = candidates.withColumn(
            "from_offset", F.greatest("from_offset", "start_offset")
        )
        files = candidates.groupBy(*PARTITION, offset_block("from_offset")).agg(
            F.collect_set("file").alias("files")
        )
        consumed = None
        if overlaps:
            consumed = self._store.read(CONSUMED_INTERVALS).filter(
                in_coarse_ranges("from_offset", overlaps)
            )
        unread = intervals.merged(candidates, consumed).select(
            "*", offset_block("from_offset")
        )
        return unread.join(files, [*PARTITION, "block"]).drop("block")

    def _next(self, backlog: DataFrame, counts: Mapping[Partition, int]) -> DataFrame:
        """Return the intervals covering the next ``counts`` unread messages per partition."""
        spans = [
            (*key, self._standings[key].n_unread, self._standings[key].n_unread - count)
            for key, count in counts.items()
        ]
        filter_bounds = [
            (*key, n_after, n_before + BLOCK_SIZE) for *key, n_before, n_after in spans
        ]
        rows = (dict(zip((*PARTITION, "n_before", "n_after"), span)) for span in spans)
        counts = F.broadcast(create_local_df(self._store.spark, rows, _COUNTS_SCHEMA))
        return intervals.slice_intervals(
            backlog.filter(in_coarse_ranges("n_left", filter_bounds)), counts
        )

    def _run(
        self,
        batch: Batch,
        unread: DataFrame | None,
        backlog_changes: dict,
        fetched: DataFrame | None,
        read_ahead_budget: int,
    ) -> None:
        """Run a batch from ``unread``, or from the stored backlog if nothing was delivered.

        Subsequent batches share the scan as long as they all fit in ``read_ahead_budget`` messages.
        """
        spark = self._store.spark
        number = self._batch_no + 1
        if self.is_limited:
            batches, planned_intervals = self._plan_limited(unread, read_ahead_budget)
            ranges = merge_batch_ranges(batches)
        else:
            ranges, planned_intervals = self._plan_all(unread)
            batches = [ranges]
        if fetched is None:
            fetched = self._settings.topic.fetch(spark, ranges)
        # Each batch's range filter needs fresh codegen. Split it off to reuse the job's compiled code.
        messages = split_codegen_stage(intervals.filter_by_ranges(fetched, ranges))
        if any(
            span.from_offset < self._standings[span[:2]].reached_offset
            for span in ranges
        ):
            intervals_df = (
                create_local_df(spark, planned_intervals, INTERVALS_SCHEMA)
                if self.is_limited
                else planned_intervals
            )
            messages = intervals.match_intervals(messages, intervals_df)
        if len(batches) > 1:
            messages = _with_steps(messages, planned_intervals)
        elif self._reads_ahead:
            messages = messages.withColumn(STEP, F.lit(0))
        progress_rows = []
        for step, batch_ranges in enumerate(batches):
            self._advance(batch_ranges)
            progress_rows += self._standing_rows(step)

        def build_progress_changes(metrics: DataFrame | None) -> dict[Table, Rows]:
            commits = self._commits(number, batches, progress_rows, metrics)
            return {
                **backlog_changes,
                CONSUMED_INTERVALS: planned_intervals,
                COMMITS: commits,
                PARTITION_PROGRESS: progress_rows,
            }

        fields = vars(batch) | {"rows": messages}
        self._process(
            ConsumerBatch(
                **fields,
                number=number,
                steps=len(batches),
                progress=build_progress_changes,
            )
        )

    def _plan_all(self, unread: DataFrame | None) -> tuple[list[Row], DataFrame]:
        """Return each partition's full unread offset range, and the underlying intervals."""
        if unread is None:
            unread = self._next(self._store.read(_BACKLOG), self._waiting())
        files = F.array_distinct(F.flatten(F.collect_set("files"))).alias("files")
        return summarize_intervals(unread, files).collect(), unread

    def _plan_limited(
        self, unread: DataFrame | None, read_ahead_budget: int
    ) -> tuple[list[list[Row]], list[dict]]:
        """Return per-partition ranges for the next rate-limited batches, and all their intervals."""
        batch_quotas = self._shares(read_ahead_budget)
        while not self._upcoming.covers(
            counts := sum(map(Counter, batch_quotas), Counter())
        ):
            backlog = self._store.read(_BACKLOG) if unread is None else unread
            if len(batch_quotas) == 1:
                next_intervals = self._next(
                    backlog, plan_read_ahead_counts(batch_quotas[0], self._waiting())
                )
                self._upcoming = PendingIntervals(next_intervals.collect())
                break
            interval_rows = self._next(backlog, counts).take(MESSAGES_AHEAD + 1)
            if len(interval_rows) <= MESSAGES_AHEAD:
                self._upcoming = PendingIntervals(interval_rows)
                break
            # Offset gaps can produce too many intervals to collect. Retry with half the batches.
            del batch_quotas[len(batch_quotas) // 2 :]
        plans = [self._upcoming.take(quotas) for quotas in batch_quotas]
        planned_intervals = [
            row | {STEP: step} for step, (_, rows) in enumerate(plans) for row in rows
        ]
        return [ranges for ranges, _ in plans], planned_intervals

    def _shares(self, read_ahead_budget: int) -> list[dict[Partition, int]]:
        """Return quotas for the next batch, and later ones while all fit ``read_ahead_budget``."""
        unread_counts, batch_quotas = self._waiting(), []
        while unread_counts:
            quotas = allocate_partition_quotas(
                unread_counts,
                self._per_partition,
                self._settings.max_messages_per_batch,
            )
            read_ahead_budget -= sum(quotas.values())
            if batch_quotas and (
                read_ahead_budget < 0
                or (len(batch_quotas) + 1) * len(self._standings)
                > MAX_READ_AHEAD_COMMITS
            ):
                break
            batch_quotas.append(quotas)
            unread_counts = {
                key: n - quotas[key]
                for key, n in unread_counts.items()
                if n > quotas[key]
            }
        return batch_quotas

    def _advance(self, ranges: list[Row]) -> None:
        self._batch_no += 1
        for span in ranges:
            progress = self._standings[span[:2]]
            progress.n_unread -= span.n_messages
            progress.reached_offset = max(progress.reached_offset, span.until_offset)
            progress.until_offset = (
                span.until_offset if progress.n_unread else progress.reached_offset
            )

    def _commits(
        self,
        number: int,
        batches: list[list[Row]],
        progress_rows: list[dict],
        metrics: DataFrame | None,
    ) -> list[dict]:
        """Build an offset commit per batch for each partition that has had a message, even if idle."""
        metric_rows = (
            [] if metrics is None else [row.asDict() for row in metrics.collect()]
        )
        defaults = dict.fromkeys(
            ["n_messages", *([] if metrics is None else metrics.columns)], 0
        )
        defaults |= {
            "group_id": self._settings.group,
            "committed_at": datetime.now(timezone.utc),
        }
        commits = {}
        for progress in progress_rows:
            if progress["n_unread"] is not None:
                self._commit_id += 1
                ids = {
                    "commit_id": self._commit_id,
                    "batch_no": number + progress[STEP],
                }
                commits[progress[STEP], progress["topic"], progress["partition_id"]] = (
                    defaults | progress | ids
                )
        for step, ranges in enumerate(batches):
            for span in ranges:
                commits[step, span.topic, span.partition_id][
                    "n_messages"
                ] = span.n_messages
        for row in metric_rows:
            commits[row.get(STEP, 0), row["topic"], row["partition_id"]] |= row
        return list(commits.values())
