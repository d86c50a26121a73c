"""Exporting each topic partition to a text log file and reading it back with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.schemas import PARTITION, POSITION
from apptrail.sinks.staging import publish_staged_files, stage_files
from apptrail.sources.tables import read_messages
from apptrail.sources.text import load_text_lines
from apptrail.workspace import new_temp_path


def export_partitions(messages: DataFrame, output_dir: str) -> None:
    """Write each partition's raw payloads in offset order, each terminated by LF.

    Each partition is written to ``topic-<URL-encoded topic>/<partition>.log`` by a single task,
    which sorts on disk and holds one batch of payloads in memory at a time.
    """
    payloads = messages.filter("msg_value IS NOT NULL").select(*POSITION, "msg_value")
    records = (
        payloads.repartition(*PARTITION)
        .sortWithinPartitions(*POSITION)
        .selectExpr(
            "'topic-' || url_encode(topic) || '/' || partition_id || '.log' AS name",
            "concat(msg_value, X'0A') AS content",
        )
    )
    target = Folder(messages.sparkSession, output_dir)
    with target.drafting() as staging_dir:
        stage_files(records, staging_dir)
        publish_staged_files(staging_dir, target)


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the topic as text files and read them back with line numbers."""
    temp_dir = new_temp_path(spark, "text-files")
    export_partitions(read_messages(spark, data_dir), f"{temp_dir}/logs")
    return load_text_lines(spark, f"{temp_dir}/logs", f"{temp_dir}/lines").select(
        F.expr(
            "url_decode(substr(split_part(file, '/', -2), length('topic-') + 1)) AS topic"
        ),
        F.expr(
            "bigint(substring_index(substring_index(file, '/', -1), '.', 1)) AS partition_id"
        ),
        "line_no",
        "line",
    )
