"""Shared helpers for normalizing documents and staging intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.session import defaulting
from apptrail.sources.tables import table_path
from apptrail.workspace import staged

# Once a result is written, its upstream shuffle files can be cleaned up.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str, is_outcome: bool = False) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back.

    See ``workspace.staged`` for how long the files are retained.
    """
    with defaulting(df.sparkSession, _WRITE_CONF):
        return staged(df, purpose, is_outcome)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate so Spark can split hot keys when it is joined back to its source rows.

    AQE splits a skewed join only if both sides were shuffled for that join. This coalesce moves no
    rows, but hides from the planner that the aggregate is already partitioned by the join key.
    """
    return aggregated.coalesce(1 << 30)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row whose text sorts last for each id.

    Ids are usually unique, so check that column first to avoid shuffling the text unnecessarily.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if (
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return docs
    row = F.struct("*")
    sort_key = F.struct("text", F.xxhash64(F.to_json(row)))
    candidates = docs.select(row.alias("row"), sort_key.alias("preference"))
    return (
        candidates.groupBy("row.doc_id")
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def documents(docs: DataFrame) -> DataFrame:
    """Normalize documents to ``doc_id`` and ``text``, with the text as UTF-8 bytes.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the text
    that sorts last. Other columns are ignored, regardless of their names.
    """
    unique_docs = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    )
    return unique_docs.select("doc_id", to_utf8_bytes("text").alias("text"))


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
