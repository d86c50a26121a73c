"""Streaming sources for the log topic, backed by Kafka or by messages stored as Parquet.

Both sources use the ``log_messages`` table schema, so jobs can read from either one
interchangeably.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from apptrail.folders import Folder
from apptrail.schemas import POSITION, TABLE_SCHEMAS
from apptrail.sources.tables import table_path

MAX_FILES_PER_SEGMENTATION = 8
SEGMENTS_PER_BATCH = 8

_EARLIEST_OFFSET = -2
_INTAKE = "intake"


def compute_max_batch_size(
    rate_per_partition: float, trigger_seconds: float, partitions: int
) -> int:
    """Return the batch size that enforces a rate limit in messages per second per partition."""
    return max(1, math.floor(rate_per_partition * trigger_seconds * partitions))


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. Requires Spark's Kafka connector on the classpath.

    Starting offsets must be specified for all partitions at once. If ``partitions`` is not set, the
    first run therefore reads from the earliest offsets and skips messages before the stored ones.
    """

    brokers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, positions: DataFrame | None = None, max_messages: int | None = None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self._starting_offsets(positions),
        }
        if max_messages:
            options["maxOffsetsPerTrigger"] = str(max_messages)
        return {**options, **self.options}

    def stream(
        self, spark: SparkSession, positions: DataFrame | None, max_messages: int | None
    ) -> DataFrame:
        """Stream the topic, splitting high-volume partitions across tasks to use all cores."""
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        options = self.reader_options(positions, max_messages)
        return from_kafka_columns(reader.format("kafka").options(**options).load())

    def range_options(self, ranges: Sequence[Row]) -> dict[str, str]:
        def serialize_offsets(offset_col: str) -> str:
            return json.dumps(
                {self.name: {str(row.partition_id): row[offset_col] for row in ranges}}
            )

        return {
            "kafka.bootstrap.servers": self.brokers,
            **self.options,
            "assign": json.dumps({self.name: [row.partition_id for row in ranges]}),
            "startingOffsets": serialize_offsets("from_offset"),
            "endingOffsets": serialize_offsets("until_offset"),
        }

    def fetch(self, spark: SparkSession, ranges: Sequence[Row]) -> DataFrame:
        """Read the messages in ``[from_offset, until_offset)`` for each given partition."""
        reader = spark.read.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_columns(
            reader.load(format="kafka", **self.range_options(ranges))
        )

    def _starting_offsets(self, positions: DataFrame | None) -> str:
        if positions is None or self.partitions is None:
            return "earliest"
        topic_positions = positions.filter(
            (F.col("topic") == self.name)
            & F.col("partition_id").between(0, self.partitions - 1)
        )
        stored_offsets = {
            row.partition_id: row.until_offset for row in topic_positions.collect()
        }
        offsets = {
            str(p): stored_offsets.get(p, _EARLIEST_OFFSET)
            for p in range(self.partitions)
        }
        return json.dumps({self.name: offsets})


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the ``log_messages`` schema."""
    return records.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "make_valid_utf8(string(key)) AS msg_key",
        "value AS msg_value",
        "timestamp AS arrived_at",
    )


@dataclass(frozen=True)
class StoredTopic:
    """A topic stored in a Parquet file, or in a directory that may receive new files."""

    path: str
    max_files_per_batch: int | None = None

    @classmethod
    def under(cls, data_dir: str) -> StoredTopic:
        return cls(table_path(data_dir, "log_messages"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS["log_messages"]).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(TABLE_SCHEMAS["log_messages"])
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # File streams require a directory or glob, so pass a single file as a glob pattern.
        return reader.parquet(re.sub(r"([^/]+\.parquet)/?$", r"{\1}", self.path))

    def stream_positions(self, spark: SparkSession) -> DataFrame:
        """Stream each message's position and source ``file``, with no per-batch file limit."""
        return (
            StoredTopic(self.path)
            .stream(spark)
            .selectExpr(*POSITION, "_metadata.file_path AS file")
        )

    def fetch(self, spark: SparkSession, ranges: Sequence[Row]) -> DataFrame:
        """Read all messages from the ``files`` listed in the given offset ranges."""
        files = sorted({unquote(file) for row in ranges for file in row.files})
        return spark.read.schema(TABLE_SCHEMAS["log_messages"]).parquet(*files)

    def paced(
        self, spark: SparkSession, max_messages: int, checkpoint: str
    ) -> StoredTopic:
        """Return a copy of this topic limited to ``max_messages`` per micro-batch.

        File streams read whole files regardless of size, so messages are rewritten into small
        segments under the query's checkpoint directory. Later calls only segment new files.
        """
        if (
            not has_segments(spark, checkpoint)
            and Folder(spark, f"{checkpoint}/offsets").exists()
        ):
            raise ValueError(
                f"{checkpoint} was started without a batch limit and reads whole files"
            )
        segment_writer = self.cutter(spark, max_messages, checkpoint)
        segment_writer.trigger(availableNow=True).start().awaitTermination()
        return StoredTopic(
            f"{checkpoint}/{_INTAKE}/segments", _segments_per_batch(max_messages)
        )

    def cutter(
        self, spark: SparkSession, max_messages: int, checkpoint: str
    ) -> DataStreamWriter:
        """Build the stream writer that segments a few files per batch for :meth:`paced`."""
        source = StoredTopic(
            self.path, self.max_files_per_batch or MAX_FILES_PER_SEGMENTATION
        )
        return (
            source.stream(spark)
            .writeStream.format("parquet")
            .options(
                path=f"{checkpoint}/{_INTAKE}/segments",
                checkpointLocation=f"{checkpoint}/{_INTAKE}/checkpoint",
                maxRecordsPerFile=max_messages // _segments_per_batch(max_messages),
            )
        )


def _segments_per_batch(max_messages: int) -> int:
    return min(SEGMENTS_PER_BATCH, max_messages)


def has_segments(spark: SparkSession, checkpoint: str) -> bool:
    """Check if a query reads its stored topic from segments made by :meth:`StoredTopic.paced`."""
    return Folder(spark, f"{checkpoint}/{_INTAKE}").exists()
