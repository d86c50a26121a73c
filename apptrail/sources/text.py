"""Readers for plain text log files of any size.

Unless ``line_sep`` is given, lines end at LF, CR, CRLF or EOF. A byte-order mark at the start of a
file is stripped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apptrail.functions.lines import decode_payload
from apptrail.operators.joins import broadcast_if_small
from apptrail.session import defaulting
from apptrail.sinks.tables import write_table_atomically
from apptrail.sources.archive import decode_uri_path

_SPLIT_KEY = ["uri", "split_start"]


def read_text_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files into a DataFrame with a single ``line`` column."""
    return spark.read.text(path, lineSep=line_sep).toDF("line")


def stream_text_lines(
    spark: SparkSession, input_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Stream existing and new text files from a directory, with a single ``line`` column."""
    return spark.readStream.text(input_dir, lineSep=line_sep).toDF("line")


def load_text_lines(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Load a text file or directory tree into a table of ``file``, ``line_no`` and ``line``.

    Lines are numbered from 1 in each file, and invalid UTF-8 becomes U+FFFD. Returns the table read
    back from ``output_path``, which must not already exist. Files must not change during the load.

    Lines are never shuffled or sorted, since Spark's row IDs are consecutive within a file split.
    The first scan counts the lines per split; the second offsets line numbers by preceding splits.
    """
    rows = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "value",
    )
    splits = rows.groupBy(_SPLIT_KEY).agg(
        F.expr("count(*) AS n_lines"), F.expr("max(row_id) AS last_id")
    )
    file_window = Window.partitionBy("uri").orderBy("split_start")
    splits = splits.withColumns(
        {
            "last_no": F.sum("n_lines").over(file_window),
            "file": decode_uri_path(F.col("uri")),
        }
    )
    line_no = """if(last_id - row_id BETWEEN 0 AND n_lines - 1, last_no - (last_id - row_id),
        raise_error('text files changed while they were loaded')) AS line_no"""
    # Both scans must use identical splits, even if executors are added or removed between them.
    n_cores = str(spark.sparkContext.defaultParallelism)
    with defaulting(spark, {"spark.sql.files.minPartitionNum": n_cores}):
        rows = rows.join(broadcast_if_small(splits), _SPLIT_KEY, "left")
        lines = rows.select(
            "file", F.expr(line_no), decode_payload("value").alias("line")
        )
        return write_table_atomically(lines, output_path)
