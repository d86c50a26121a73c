"""Ranked lexical search: exact integer BM25, scored once per equivalence class of documents.

A score depends only on a document's query term frequencies and its length norm, so:

1. each document is reduced map-side to its bag of query terms;
2. documents with the same bag and norm form a class: they are keyed by a hash of both, and
   collisions are resolved by comparing the values;
3. every class is scored once against all queries, and each task keeps its top classes;
4. those are expanded into their members, by ascending ``doc_id``.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. With
``N`` documents that have terms, ``L`` terms in total, ``n`` in a document and document frequency
``df``, a term's weight is ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and the document's norm
is ``m = 75 + 25 n N div L``. Each of a query's terms, repeats included, adds
``w (10^9 tf div (1000 tf + 12 m))``. That is BM25 with k1 = 1.2 and b = 0.25.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.llm.corpus import documents, stored
from apptrail.llm.term_bags import (
    BAGS_SCHEMA,
    HITS_SCHEMA,
    Postings,
    build_term_bags,
    select_top_classes,
    extract_terms,
)
from apptrail.operators.ranking import top_per_group
from apptrail.operators.timeline import Timeline
from apptrail.sources.tables import create_empty_df

TOP_K = 20
# Queries are broadcast in blocks of about this many bytes, including a task's top-k buffers for
# them. The corpus is scanned once per block; a block holds about 30,000 questions.
BLOCK_BYTES = 32 << 20

_BYTES_PER_RESULT = 40
_RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"
_CLASS_COLUMNS = ("class_hash", "norm", "terms", "counts")


def search(docs: DataFrame, items: DataFrame, places: int = TOP_K) -> DataFrame:
    """Return each item's top documents: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Only positive scores are ranked, with ties broken by ascending ``doc_id``. Null and empty texts
    have no terms, so such documents and items never match. An empty input gives an empty result.
    Texts may be of any length. Ids and other columns are handled as in ``corpus.documents``, and
    so are the items' ``item_id`` and ``text``.
    """
    if places < 1:
        raise ValueError("places must be positive")
    docs = documents(docs)
    rankings = (
        _rank_documents(docs, block, places)
        for block in _iter_query_blocks(items, places)
    )
    return reduce(
        DataFrame.union, rankings, create_empty_df(docs.sparkSession, _RANKING_SCHEMA)
    )


def group_equivalent_documents(
    bags: DataFrame, n_docs: int, n_terms: int, places: int
) -> DataFrame:
    """Group by bag and ``norm``, keeping each group's ``places`` smallest ids as ``members``.

    No other member can reach the top k. Spark also applies this limit before the shuffle, so even
    a class with a third of all documents shuffles only a few rows per task.
    """
    norm = F.expr(f"75 + CAST(n_terms AS decimal(19, 0)) * {25 * n_docs} DIV {n_terms}")
    hashed = bags.filter("size(terms) > 0").withColumn("norm", norm)
    hashed = hashed.select(
        F.xxhash64(*_CLASS_COLUMNS[1:]).alias(_CLASS_COLUMNS[0]),
        *_CLASS_COLUMNS[1:],
        "doc_id",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_CLASS_COLUMNS).orderBy("doc_id")
    )
    top_members = hashed.withColumn("place", row_number).filter(
        F.col("place") <= places
    )
    members = F.sort_array(F.collect_list("doc_id")).alias("members")
    return top_members.groupBy(*_CLASS_COLUMNS).agg(members).drop(_CLASS_COLUMNS[0])


def _iter_query_blocks(items: DataFrame, places: int) -> Iterator[pa.Table]:
    queries = documents(items.select(F.col("item_id").alias("doc_id"), "text"))
    queries = queries.withColumn("size", F.length("text") + places * _BYTES_PER_RESULT)
    with_running_size = (
        Timeline.sampled(queries, [], ["doc_id"])
        .with_running(reached=("sum", "size"))
        .rows
    )
    block = F.expr(f"(reached - size) DIV {BLOCK_BYTES}").alias("block")
    queries = stored(with_running_size.select("doc_id", "text", block), "queries")
    for (block_id,) in queries.select("block").distinct().collect():
        yield queries.filter(F.col("block") == block_id).toArrow()


def _rank_documents(docs: DataFrame, queries: pa.Table, places: int) -> DataFrame:
    spark = docs.sparkSession
    terms, query_indices = extract_terms(queries["text"].combine_chunks())
    terms = pc.dictionary_encode(terms)
    vocabulary = spark.sparkContext.broadcast(terms.dictionary)
    bags = stored(
        docs.mapInArrow(
            lambda batches: build_term_bags(batches, vocabulary.value), BAGS_SCHEMA
        ),
        "bags",
    )
    n_docs, n_terms = bags.selectExpr("count_if(n_terms > 0)", "sum(n_terms)").first()
    if not n_docs:
        return create_empty_df(spark, _RANKING_SCHEMA)
    weights = _compute_term_weights(bags, n_docs, len(terms.dictionary))
    postings = _build_postings(
        terms.indices.to_numpy(), query_indices, weights, queries.num_rows
    )
    query_broadcast = spark.sparkContext.broadcast(
        (tuple(postings), queries["doc_id"].combine_chunks())
    )

    def score_partition(classes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, item_ids = query_broadcast.value
        for hits in select_top_classes(classes, Postings(*arrays), places):
            yield hits.set_column(0, "query", item_ids.take(hits["query"]))

    hits = group_equivalent_documents(bags, n_docs, n_terms, places).mapInArrow(
        score_partition, HITS_SCHEMA
    )
    candidates = hits.selectExpr(
        "query AS item_id", "score", "explode(members) AS doc_id"
    )
    top_docs = top_per_group(candidates, ["item_id"], "score", ["doc_id"], places)
    return top_docs.selectExpr("item_id", "place AS rank", "doc_id", "score")


def _compute_term_weights(
    bags: DataFrame, n_docs: int, vocabulary_size: int
) -> np.ndarray:
    doc_freqs = (
        bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    weights = np.zeros(vocabulary_size, np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        floor(1000 * log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    return weights


def _build_postings(
    terms: np.ndarray, query_indices: np.ndarray, weights: np.ndarray, size: int
) -> Postings:
    pairs, term_freqs = np.unique(
        terms.astype(np.int64) << 32 | query_indices, return_counts=True
    )
    starts = pairs.searchsorted(np.arange(len(weights) + 1) << 32)
    return Postings(starts, pairs & 0xFFFFFFFF, term_freqs * weights[pairs >> 32], size)
