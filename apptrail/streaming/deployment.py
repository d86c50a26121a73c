"""Run both counters and the archiver on one topic, each in its own consumer group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apptrail.functions.buckets import LINE_END
from apptrail.functions.times import DAY_MS, floor_to_multiple
from apptrail.operators.dispositions import (
    COUNTING_COLUMNS,
    UNFILTERED,
    VALIDATED,
    CounterProfile,
    count_by_day_and_city,
    counted_startups,
    passes_validation,
    prefilter_messages,
)
from apptrail.operators.intervals import overlay_intervals, match_intervals
from apptrail.operators.offsets import DEFAULT_GROUP, get_group_positions
from apptrail.operators.records import with_line
from apptrail.plans.topic.positions import lag_by_group
from apptrail.schemas import PARTITION, POSITION
from apptrail.session import COMPILED_METHODS_ONLY, defaulting
from apptrail.sinks.archive import to_bucketed_lines
from apptrail.sinks.job_tables import COUNTER_TOTALS
from apptrail.sinks.store import Store
from apptrail.sources.archive import read_archive
from apptrail.sources.tables import read_table
from apptrail.sources.topic import KafkaTopic, StoredTopic
from apptrail.streaming.consumer import COMMITS, CONSUMED_INTERVALS, PARTITION_PROGRESS
from apptrail.streaming.counters.online import start_counter
from apptrail.streaming.counters.paced import RATE_PER_PARTITION
from apptrail.streaming.ingest.archiver import ROLL_SECONDS, start_archiver
from apptrail.streaming.job import JobSettings
from apptrail.workspace import new_temp_path, staged, temporary_staging

_POLL_SECONDS = 0.2
# Spark's default file open cost of 4 MB would create a task for every few minute buckets.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}
# Summed over a bucket's lines to form its digest: the line count and both 32-bit hash halves.
_DIGEST_EXPRS = {
    "n_lines": "n_lines",
    "high": "n_lines * shiftright(line_hash, 32)",
    "low": "n_lines * shiftright(shiftleft(line_hash, 32), 32)",
}


class DeploymentError(RuntimeError):
    """Raised when the jobs' stored output is inconsistent with the topic."""


@dataclass(frozen=True)
class ConsumerJob:
    """A job and its consumer group: a counter if ``profile`` is set, otherwise the archiver."""

    group: str
    profile: CounterProfile | None
    trigger_seconds: float


CONSUMER_JOBS = (
    ConsumerJob("counter_all", UNFILTERED, UNFILTERED.trigger_seconds),
    ConsumerJob("counter_validated", VALIDATED, VALIDATED.trigger_seconds),
    ConsumerJob("archiver", None, ROLL_SECONDS),
)


@dataclass(frozen=True)
class Deployment:
    """A set of jobs that share only a topic and can be stopped and restarted independently.

    Each job keeps its store and checkpoint in ``folder/<group>``. The counters are limited to
    ``rate_per_partition`` messages per second per partition. The archiver is not rate limited.
    """

    spark: SparkSession
    topic: KafkaTopic | StoredTopic
    folder: str
    archive_root: str
    members: Sequence[ConsumerJob] = CONSUMER_JOBS
    rate_per_partition: float | None = RATE_PER_PARTITION
    drain: bool = False

    def start(
        self, job: ConsumerJob, positions: DataFrame | None = None
    ) -> StreamingQuery:
        """Start or resume a job. Partitions it has not seen before start at ``positions``."""
        job_dir = f"{self.folder}/{job.group}"
        settings = JobSettings(
            self.topic,
            f"{job_dir}/store",
            f"{job_dir}/checkpoint",
            job.trigger_seconds,
            self.drain,
            rate_per_partition=self.rate_per_partition if job.profile else None,
            group=job.group,
        )
        if job.profile:
            return start_counter(self.spark, settings, job.profile, positions)
        return start_archiver(self.spark, settings, self.archive_root, positions)

    def run(self, positions: DataFrame | None = None) -> None:
        """Run all jobs concurrently until they finish. If one fails, stop the others and raise."""
        queries = []
        try:
            for job in self.members:
                queries.append(self.start(job, positions))
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def store(self, job: ConsumerJob) -> Store:
        return Store(self.spark, f"{self.folder}/{job.group}/store")

    def commits(self) -> DataFrame:
        """Return all groups' offset commits for lag monitoring. Commit IDs are per group."""
        return reduce(
            DataFrame.union, (self.store(job).read(COMMITS) for job in self.members)
        )

    def positions(self) -> DataFrame:
        """Return the offset range and processing metrics per group and non-empty partition."""
        progress_dfs = (
            self.store(job)
            .read(PARTITION_PROGRESS)
            .filter("n_unread IS NOT NULL")
            .withColumns(
                {"group_id": F.lit(job.group), "is_paced": F.lit(bool(job.profile))}
            )
            for job in self.members
        )
        metrics = (
            self.commits()
            .groupBy("group_id", *PARTITION)
            .agg(
                F.expr("sum(n_messages) AS n_messages"),
                F.expr("sum(n_used) AS n_used"),
                F.expr("count_if(n_messages > 0) AS n_batches"),
                F.expr("max_by(until_offset, commit_id) AS committed_offset"),
            )
        )
        df = reduce(DataFrame.union, progress_dfs).join(
            metrics, ["group_id", *PARTITION], "left"
        )
        return df.selectExpr(
            "group_id",
            *PARTITION,
            "start_offset AS from_offset",
            "coalesce(committed_offset, start_offset) AS until_offset",
            "coalesce(n_messages, 0) AS n_messages",
            "coalesce(n_used, 0) AS n_used",
            "if(is_paced, coalesce(n_batches, 0), NULL) AS n_batches",
        )

    def verify(self, messages: DataFrame) -> None:
        """Reconcile the stopped jobs with the topic, raising :class:`DeploymentError` on mismatch.

        Every group must have zero lag, and each job's output must match a batch recomputation of
        its consumed messages: every counter total and every archive line, including duplicates.
        The topic is read once for all checks, which then run concurrently.
        """
        spark_conf = _SMALL_FILES_CONF | COMPILED_METHODS_ONLY
        with defaulting(self.spark, spark_conf), temporary_staging(self.spark):
            summary = staged(self._summary(messages), "summary")
            self._side_by_side(
                [
                    partial(self._verify_lag, summary, messages),
                    partial(self._verify_totals, summary),
                    partial(self._verify_archive, summary, messages),
                ]
            )

    def _summary(self, messages: DataFrame) -> DataFrame:
        """Compute the aggregates needed by all checks in a single pass over the topic.

        ``is_partition`` rows hold a partition's last offset, and ``is_bucket`` rows hold a bucket's
        digest. The remaining rows count fast-path startups by day and city, and slow-path messages
        by payload. Digests and counts are also grouped by which jobs consumed the messages.
        """
        intervals = {
            self._consumed_flag(job): self.store(job).read(CONSUMED_INTERVALS)
            for job in self.members
        }
        flag_cols = list(intervals)
        prefiltered = prefilter_messages(
            _with_line_hashes(messages), VALIDATED, keeps_others=True
        )
        content_cols = [*flag_cols, "is_counted", *COUNTING_COLUMNS, "msg_value"]
        grouping_sets = [PARTITION, [*flag_cols, "bucket_path"], content_cols]
        return (
            match_intervals(prefiltered, overlay_intervals(intervals), flag_cols)
            .withColumn(
                "start_time_ms",
                floor_to_multiple("if(is_counted, start_time_ms, 0)", DAY_MS),
            )
            .groupingSets(grouping_sets, *PARTITION, "bucket_path", *content_cols)
            .agg(
                F.expr("grouping(partition_id) = 0 AS is_partition"),
                F.expr("grouping(bucket_path) = 0 AS is_bucket"),
                F.expr("max(msg_offset) AS msg_offset"),
                F.expr("max(arrived_at) AS arrived_at"),
                F.expr("count_if(line_no = 0) AS n_messages"),
                *(
                    F.expr(f"sum({expr}) AS {name}")
                    for name, expr in _DIGEST_EXPRS.items()
                ),
            )
        )

    def _consumed_flag(self, job: ConsumerJob) -> str:
        return f"is_consumed_{self.members.index(job)}"

    def _side_by_side(self, checks: Sequence[Callable[[], None]]) -> None:
        def run_check(check: Callable[[], None]) -> None:
            with temporary_staging(self.spark):
                check()

        with ThreadPoolExecutor(len(checks)) as pool:
            inherit_context = inheritable_thread_target(self.spark)
            for future in [
                pool.submit(inherit_context(run_check), check) for check in checks
            ]:
                future.result()

    def _verify_lag(self, summary: DataFrame, messages: DataFrame) -> None:
        """Check for consumer lag, counting unread messages only if the last offsets show any."""
        commits = self.commits()

        def find_first_lag(df: DataFrame) -> Row | None:
            return lag_by_group(df, commits).filter("n_unread > 0").first()

        if find_first_lag(summary.filter("is_partition")) and (
            lag := find_first_lag(messages)
        ):
            raise DeploymentError(
                f"{lag.group_id} has not read {lag.n_unread} messages"
                f" of {lag.topic}, partition {lag.partition_id}"
            )

    def _verify_totals(self, summary: DataFrame) -> None:
        """Verify counter totals, decoding slow-path payloads once for all counters."""
        if not (counters := [job for job in self.members if job.profile]):
            return
        passthrough_cols = *map(self._consumed_flag, counters), "n_messages"
        slow_path_df = summary.filter("msg_value IS NOT NULL").select(
            *passthrough_cols, "msg_value"
        )
        decoded_df = counted_startups(with_line(slow_path_df), UNFILTERED).select(
            *passthrough_cols, *COUNTING_COLUMNS, passes_validation().alias("is_valid")
        )
        fast_path_df = summary.filter("is_counted").withColumn("is_valid", F.lit(True))
        startups = staged(
            fast_path_df.select(decoded_df.columns).union(decoded_df), "startups"
        )
        self._side_by_side(
            [partial(self._verify_counter, job, startups) for job in counters]
        )

    def _verify_counter(self, job: ConsumerJob, startups: DataFrame) -> None:
        expected = _count_by_row_key(
            startups.filter(self._consumed_flag(job)), job.profile
        )
        _compare(job, self.store(job).read(COUNTER_TOTALS), expected)

    def _verify_archive(self, summary: DataFrame, messages: DataFrame) -> None:
        """Verify bucket digests, rereading and comparing individual lines only on a mismatch."""
        for job in self.members:
            if not job.profile:
                digests = summary.filter("is_bucket").filter(self._consumed_flag(job))
                actual = _hash_lines(read_archive(self.spark, self.archive_root))
                if bucket := _find_first_mismatched_bucket(actual, digests):
                    consumed = match_intervals(
                        messages, self.store(job).read(CONSUMED_INTERVALS)
                    )
                    expected = _hash_lines(to_bucketed_lines(consumed))
                    is_in_bucket = F.col("bucket_path").eqNullSafe(bucket.bucket_path)
                    _compare(
                        job, actual.filter(is_in_bucket), expected.filter(is_in_bucket)
                    )


def _with_line_hashes(messages: DataFrame) -> DataFrame:
    """Explode messages into lines with :func:`_hash_lines`. Only ``line_no`` 0 has the payload."""
    # A message with a null payload produces no line, but still counts toward consumer lag.
    filled = messages.selectExpr(
        *POSITION,
        "arrived_at",
        "msg_value IS NOT NULL AS has_line",
        "coalesce(msg_value, X'') AS msg_value",
    )
    lines = _hash_lines(
        to_bucketed_lines(filled, kept=filled.columns), *filled.columns, "line_no"
    )
    return lines.withColumns(
        {
            "n_lines": F.expr("if(has_line, n_lines, 0)"),
            "msg_value": F.expr("if(line_no = 0, msg_value, NULL)"),
        }
    )


def _find_first_mismatched_bucket(actual: DataFrame, expected: DataFrame) -> Row | None:
    """Return the first bucket whose ``actual`` lines do not match its ``expected`` digest."""
    digest_exprs = (f"{expr} AS {name}" for name, expr in _DIGEST_EXPRS.items())
    combined = actual.selectExpr("bucket_path", *digest_exprs).union(
        expected.select("bucket_path", *(-F.col(name) for name in _DIGEST_EXPRS))
    )
    diff = combined.groupBy("bucket_path").agg(
        *(F.sum(name).alias(name) for name in _DIGEST_EXPRS)
    )
    return (
        diff.filter("n_lines != 0 OR high != 0 OR low != 0")
        .orderBy("bucket_path")
        .first()
    )


def _compare(job: ConsumerJob, actual: DataFrame, expected: DataFrame) -> None:
    """Raise if counts differ. Both inputs must have the same key columns followed by a count."""
    keys = actual.columns[:-1]
    count_col = actual.columns[-1]
    combined = actual.union(expected.withColumn(count_col, -F.col(count_col)))
    # Without the sort, first() would scan partitions in several sequential Spark jobs.
    mismatch = (
        combined.groupBy(keys)
        .agg(F.sum(count_col).alias("n"))
        .filter("n != 0")
        .orderBy(keys)
        .first()
    )
    if mismatch:
        raise DeploymentError(f"{job.group} is off by {mismatch.n} in {mismatch[0]}")


def _count_by_row_key(startups: DataFrame, profile: CounterProfile) -> DataFrame:
    eligible_startups = startups.filter("is_valid") if profile.validates else startups
    counts = count_by_day_and_city(eligible_startups, click_count=F.sum("n_messages"))
    return counts.select(profile.layout.row_key().alias("row_key"), "click_count")


def _hash_lines(lines: DataFrame, *kept: str) -> DataFrame:
    # split() compiles its regex for every row, so only apply it to the few lines that need it.
    parts = F.when(F.col("line").contains(LINE_END), F.split("line", LINE_END))
    explode_expr = F.posexplode(parts.otherwise(F.array("line"))).alias(
        "line_no", "piece"
    )
    exploded = lines.select("*", explode_expr)
    return exploded.selectExpr(
        *kept, "bucket_path", "xxhash64(piece) AS line_hash", "1L AS n_lines"
    )


def consumer_groups_job(
    spark: SparkSession,
    data_dir: str,
    group: str = DEFAULT_GROUP,
    rate_per_partition: int = RATE_PER_PARTITION,
) -> DataFrame:
    """Drain the topic with all three jobs from a group's offsets and return their positions."""
    topic = StoredTopic.under(data_dir)
    folder = new_temp_path(spark, "deployment")
    deployment = Deployment(
        spark,
        topic,
        folder,
        f"{folder}/archive",
        CONSUMER_JOBS,
        rate_per_partition,
        True,
    )
    deployment.run(
        get_group_positions(read_table(spark, data_dir, "offset_commits"), group)
    )
    deployment.verify(topic.read(spark))
    return deployment.positions()
