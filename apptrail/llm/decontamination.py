"""Benchmark decontamination: BM25 retrieval of test items for every passage, then verification.

Test items are indexed by word bigrams, with BM25 weights normalized so that an item scores 1
against itself. Each document is split into passages with 50% overlap, long enough for an item to
fit entirely in one. Items are bucketed by length, so the passage size for an item is independent of
other items. Each passage is a block-max WAND query that retrieves all items above a threshold.
A retrieved item counts as leaked if the passage contains enough of its question and answer.

Words are case-insensitive runs of letters and digits, so matching ignores layout and punctuation.
The corpus is scanned once without a shuffle, regardless of the item count (see ``item_index``).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptrail.llm.batches import flat_map, map_partitions
from apptrail.llm.block_max_wand import InvertedIndex, find_candidate_queries, search
from apptrail.llm.corpus import ceil_div, documents, prepare_for_skew_join, stored
from apptrail.llm.hashing import distinct, hash_spans, hash_words
from apptrail.llm.item_index import ShardScanner, build_distributed_index
from apptrail.sources.tables import create_empty_df

TERM_WORDS = 2
OVERLAP_WORDS = 3
BM25_K1, BM25_B = 1.2, 0.75
SHARD_WORDS = 1_000_000
# Passages are prefiltered in batches of this size to bound memory use on long texts.
SCREENED_PASSAGES = 64

_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\w\x00-\x7f]")
_ASCII_SEPARATORS = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
)
_ITEMS_SCHEMA = (
    "item_id long, question array<long>, answer array<long>, length long, stride long, width long,"
    " tf map<long, long>"
)
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, start long, end long, score double,"
    " question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds. Overlaps are fractions of the item's word trigrams.

    A question alone must reach ``question_overlap``; with its answer, both need ``joint_overlap``.
    Items shorter than ``exact_below_words`` must match in full, as partial matches occur by chance.
    """

    min_score: float = 0.4
    question_overlap: float = 0.8
    joint_overlap: float = 0.5
    passage_words: int = 128
    exact_below_words: int = 8


def build_benchmark_items(
    benchmark: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Split each benchmark item's ``text`` into a question and an answer (its trailing words)."""
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    split_at = F.size(words) - F.floor(F.size(words) * answer_fraction).cast("int")
    question = F.slice(words, 1, split_at)
    answer = F.slice(words, split_at + 1, F.size(words))
    return benchmark.select(
        "item_id",
        F.array_join(question, " ").alias("question"),
        F.array_join(answer, " ").alias("answer"),
    )


def detect_contamination(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document with ``doc_id``, a ``contaminated`` flag and leaked ``item_ids``.

    ``score`` is the document's highest leak score, or 0. Null and empty texts are never flagged,
    and nothing is flagged if there are no items. Texts may be of any length. Ids and other columns
    are handled as in ``corpus.documents``, and items as in ``find_leaks``.
    """
    docs = documents(docs)
    leaks_by_doc = _scan_for_leaks(docs, items, rules).groupBy("doc_id")
    leaks_by_doc = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        F.max("score").alias("best"),
    )
    return docs.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("ids").isNotNull().alias("contaminated"),
        F.coalesce("ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("best", F.lit(0.0)).alias("score"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each passage (words ``start`` to ``end``) and leaked item, with score and overlaps.

    Items have ``item_id``, ``question`` and ``answer``. Null questions and answers are treated as
    empty, and duplicate rows count once. Rows that share an id are all searched for and reported
    under that id. A null id is reported as -1.
    """
    return _scan_for_leaks(documents(docs), items, rules)


def tokenize_words(text: str) -> list[bytes]:
    lowered = text.lower()
    normalized = (
        lowered if lowered.isascii() else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", lowered)
    )
    return normalized.encode().translate(_ASCII_SEPARATORS).split()


def _scan_for_leaks(docs: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    if rules.min_score <= 0:
        raise ValueError("min_score must be positive")
    text_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit("")))
        for name in ("question", "answer")
    )
    items = items.select(
        F.coalesce(F.col("item_id").cast("long"), F.lit(-1)), *text_cols
    ).distinct()
    items = flat_map(items, partial(_analyse_item, rules=rules), _ITEMS_SCHEMA)
    items = stored(
        items.withColumn("key", F.xxhash64("item_id", "question", "answer")), "items"
    )
    items = items.dropDuplicates(["key"])
    n_items, n_words = items.agg(F.count("*"), F.sum("length")).first()
    if not n_items:
        return create_empty_df(docs.sparkSession, _LEAKS_SCHEMA)
    weighted_items = _with_bm25_weights(items, n_items, n_words / n_items)
    shard_scanner = build_distributed_index(
        weighted_items, ceil_div(n_words, SHARD_WORDS)
    )
    return map_partitions(
        docs, partial(_scan, meetings=shard_scanner, rules=rules), _LEAKS_SCHEMA
    )


def _analyse_item(
    item_id: int, question: str, answer: str, rules: LeakRules
) -> Iterator[tuple]:
    """Tokenize an item and count its terms. Skip empty items; index one-word items by unigram."""
    question_hashes, answer_hashes = (
        hash_words(tokenize_words(text)).view(np.int64) for text in (question, answer)
    )
    words = np.concatenate([question_hashes, answer_hashes])
    if length := len(words):
        stride = max(rules.passage_words // 2, 1 << (length - 1).bit_length())
        width = min(TERM_WORDS, length)
        term_counts = Counter(hash_spans(words, width).view(np.int64).tolist())
        yield item_id, question_hashes, answer_hashes, length, stride, width, list(
            term_counts.items()
        )


def _with_bm25_weights(items: DataFrame, n_items: int, mean_length: float) -> DataFrame:
    """Add each item's ``terms`` and their BM25 ``weights``, normalized to sum to 1."""
    postings = items.select("key", "length", F.explode("tf").alias("term", "tf"))
    idf = F.log1p((n_items - F.col("count") + 0.5) / (F.col("count") + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / mean_length)
    bm25 = idf * F.col("tf") * (BM25_K1 + 1) / (F.col("tf") + length_norm)
    doc_frequencies = prepare_for_skew_join(postings.groupBy("term").count())
    scored = postings.join(doc_frequencies, "term").withColumn("bm25", bm25)
    weight = F.col("bm25") / F.sum("bm25").over(Window.partitionBy("key"))
    item_postings = scored.select(
        "key", F.struct("term", weight.alias("weight")).alias("posting")
    )
    item_postings = item_postings.groupBy("key").agg(
        F.collect_list("posting").alias("postings")
    )
    posting_cols = {
        "terms": F.col("postings.term"),
        "weights": F.col("postings.weight"),
    }
    return (
        items.join(item_postings, "key")
        .withColumns(posting_cols)
        .drop("tf", "postings")
    )


def _scan(
    rows: Iterator[tuple], meetings: ShardScanner, rules: LeakRules
) -> Iterator[tuple]:
    """Query every shard with each passage in a partition, and verify the retrieved candidates."""
    docs = (
        (doc_id, hash_words(tokenize_words(text.decode(errors="replace"))))
        for doc_id, text in rows
    )
    for (doc_id, words), shard in meetings(docs):
        candidates = _retrieve_candidates(
            shard.inverted, words, shard.stride, shard.width, rules.min_score
        )
        for start, item_idx, score in candidates:
            item_id, question, answer = shard.item(item_idx)
            passage = words[start : start + 2 * shard.stride]
            item_words = question + answer
            question_overlap = _compute_overlap(question, passage)
            answer_overlap = _compute_overlap(answer, passage)
            if len(item_words) < rules.exact_below_words:
                is_leak = _compute_overlap(item_words, passage, len(item_words)) == 1
            else:
                is_leak = _is_leak(question_overlap, answer_overlap, rules)
            if is_leak:
                yield doc_id, item_id, start, start + len(
                    passage
                ), score, question_overlap, answer_overlap


def _retrieve_candidates(
    index: InvertedIndex, words: np.ndarray, stride: int, width: int, min_score: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage word offset, item index, score) for every item that a passage retrieves."""
    n_passages = max(1, (len(words) - 1) // stride)
    for batch_start in range(0, n_passages, SCREENED_PASSAGES):
        count = min(SCREENED_PASSAGES, n_passages - batch_start)
        batch_words = words[batch_start * stride : (batch_start + count + 1) * stride]
        queries, terms = _extract_passage_terms(
            index, batch_words, stride, width, count
        )
        for query in find_candidate_queries(index, queries, terms, min_score):
            for item_idx, score in search(
                index, terms[queries == query].tolist(), min_score
            ):
                yield (batch_start + query) * stride, item_idx, score


def _extract_passage_terms(
    index: InvertedIndex, words: np.ndarray, stride: int, width: int, count: int
) -> tuple:
    """Return the distinct (passage index, term index) pairs for indexed terms, as two arrays."""
    hashes = hash_spans(words, width).view(np.int64)
    terms = index.terms.searchsorted(hashes).clip(max=len(index.terms) - 1)
    positions = (index.terms[terms] == hashes).nonzero()[0]
    passages = np.concatenate(
        [positions // stride, (positions + width - 1) // stride - 1]
    )
    pairs = passages << 32 | np.tile(terms[positions], 2)
    pairs = distinct(pairs[(passages >= 0) & (passages < count)])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_overlap(
    item_words: list[int], passage: np.ndarray, width: int = OVERLAP_WORDS
) -> float | None:
    """Return the fraction of ``item_words`` n-grams in the passage, or None if it has no words."""
    if not item_words:
        return None
    width = min(width, len(item_words))
    item_ngrams = hash_spans(np.array(item_words).view(np.uint64), width).tolist()
    passage_ngrams = set(hash_spans(passage, width).tolist())
    return sum(ngram in passage_ngrams for ngram in item_ngrams) / len(item_ngrams)


def _is_leak(
    question_overlap: float | None, answer_overlap: float | None, rules: LeakRules
) -> bool:
    if question_overlap is None:
        return answer_overlap >= rules.question_overlap
    return (
        question_overlap >= rules.question_overlap
        or min(question_overlap, answer_overlap or 0) >= rules.joint_overlap
    )
