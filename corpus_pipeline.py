"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Rows with a null ``doc_id`` are dropped, and duplicate ids resolve to the lexicographically greatest
text. Texts may be of any length, and empty input produces empty output.

Each stage deletes its operator's intermediate data once the results are materialized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.llm.bpe import ByteBpe, read_ranks
from apptrail.llm.corpus import deduplicate_by_doc_id, read_corpus_table, stored
from apptrail.llm.decontamination import find_leaks
from apptrail.llm.jaccard_join import group_near_duplicates
from apptrail.llm.quality import score_quality
from apptrail.llm.reports import benchmark_items, labelled_faults
from apptrail.llm.seed_extend import remove_repeated_passages
from apptrail.workspace import temporary_staging


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects: junk, toxic, null or containing no words."""
    labels_df = labelled_faults(spark, sf_dir)
    return _exclude_docs(
        docs, lambda: score_quality(docs, labels_df).filter("NOT keep")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts are not clustered."""
    return _exclude_docs(
        docs, lambda: group_near_duplicates(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, and drop documents that become empty as a result.

    ``n_chars`` is recomputed from the remaining text. Documents without repeated passages,
    including those with null text, are unchanged.
    """
    with temporary_staging(spark):
        trimmed_df = remove_repeated_passages(docs).filter("size(spans) > 0")
        trimmed_df = stored(
            trimmed_df.selectExpr("doc_id", "text AS cut"), "cut-texts", is_outcome=True
        )
    joined_df = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(trimmed_df, "doc_id", "left")
    )
    updated_row = F.col("row").withField("text", F.col("cut"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("cut").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = joined_df.filter("cut IS NULL OR cut != ''")
    return retained_df.select(
        F.when(F.isnull("cut"), F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are never flagged."""
    return _exclude_docs(docs, lambda: find_leaks(docs, benchmark_items(spark, sf_dir)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    token_ids = ByteBpe(spark, read_ranks()).encode(F.col("text"))
    encoded_df = deduplicate_by_doc_id(docs).select(
        "doc_id", token_ids.alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each stage's output to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_docs(docs: DataFrame, find_excluded: Callable[[], DataFrame]) -> DataFrame:
    """Anti-join ``docs`` against the ids returned by ``find_excluded``.

    The ids are materialized first, so Spark knows their size and shuffles texts only if needed.
    """
    with temporary_staging(docs.sparkSession):
        excluded_ids_df = stored(
            find_excluded().select("doc_id").distinct(), "dropped-ids", is_outcome=True
        )
    return (
        deduplicate_by_doc_id(docs)
        .join(excluded_ids_df, "doc_id", "left_anti")
        .select(*(f"`{c}`" for c in docs.columns))
    )
