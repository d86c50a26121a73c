"""Reports that run each operator on a full stored table, replacing long outputs with hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.llm.bpe import ByteBpe, read_ranks
from apptrail.llm.chats import format_chats
from apptrail.llm.corpus import documents, read_corpus_table, to_utf8_bytes
from apptrail.llm.decontamination import detect_contamination, build_benchmark_items
from apptrail.llm.jaccard_join import group_near_duplicates
from apptrail.llm.lexical_search import search
from apptrail.llm.quality import score_quality
from apptrail.llm.seed_extend import remove_repeated_passages
from apptrail.llm.sharding import assign_stratified_shards
from apptrail.llm.suffix_dedup import remove_repeats, repeated_runs
from apptrail.llm.token_files import read_token_files, write_token_files
from apptrail.llm.url_filter import label_pages_by_text, filter_urls, build_page_lexicon
from apptrail.workspace import new_temp_path

# (host, path, verdict) rules that override the URL model.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# About 50 tokens of prose, the usual minimum length for reporting duplicated text.
REPORTED_BYTES = 200
SHARDS = 24
# Per-row storage overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 8

# DuckDB reference query for ``benchmark_search``. Used only to verify the job in tests.
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, max(text) FROM benchmark WHERE item_id IS NOT NULL GROUP BY item_id
),
bags AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
),
norms AS (
    SELECT id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m, count(*) OVER () AS n_docs
    FROM (SELECT id, sum(tf) AS n FROM bags WHERE NOT is_item GROUP BY id)
),
postings AS (
    SELECT id AS doc_id, term, 1000000000 * tf // (1000 * tf + 12 * m) * CAST(
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS BIGINT
    ) AS gain
    FROM bags JOIN norms USING (id) WHERE NOT is_item
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT)
    AS rank, doc_id, score
FROM (SELECT id AS item_id, doc_id, CAST(sum(tf * gain) AS BIGINT) AS score
      FROM bags JOIN postings USING (term) WHERE is_item GROUP BY ALL)
WHERE score > 0 QUALIFY rank <= 20
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 400-byte substrings duplicated in the corpus.

    A repeat of a sentence or two can fall below that threshold, so ``n_repeated`` counts the
    bytes in repeats of at least ``REPORTED_BYTES``, whether or not they were removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    repeat_stats = repeated_runs(docs, REPORTED_BYTES).groupBy("doc_id")
    repeat_stats = repeat_stats.agg(F.expr("sum(end - start) AS n_repeated"))
    deduplicated = remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return deduplicated.join(repeat_stats, "doc_id", "left").fillna(0, ["n_repeated"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the words in its host and path.

    The words that predict blocking are learned from the text of the sites' pages.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    urls = pages.select("page_id", "url")
    return filter_urls(
        urls, build_page_lexicon(pages), rules, label_pages_by_text(pages)
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        F.array_join("host_words", " ").alias("host_words"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word windows seen earlier in the corpus."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and source mix across shards."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(to_utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_stratified_shards(doc_metadata, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, and by which benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return detect_contamination(docs, benchmark_items(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities and whether to keep it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, labelled_faults(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded bytes."""
    bpe = ByteBpe(spark, read_ranks(rank_file))
    docs = documents(read_corpus_table(spark, data_dir, "documents"))
    round_trip = bpe.round_trip(F.col("text").cast("string"))
    return docs.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        F.expr("length(trip.packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("trip.packed_ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are snapshots of longer ones and format the rest turn by turn."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write and read back token files, returning each document's offset and token ID checksum."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return search(docs, read_corpus_table(spark, data_dir, "benchmark"))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_benchmark_items(read_corpus_table(spark, data_dir, "benchmark"))


def labelled_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic = 1 AS toxic"
    )


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
