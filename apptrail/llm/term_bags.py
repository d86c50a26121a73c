"""Bag-of-words extraction and query scoring with Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from apptrail.llm.batches import split_batches_by_text_bytes, slices
from apptrail.llm.hashing import find_run_starts

BAGS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"
HITS_SCHEMA = "query long, score long, members array<long>"

_TEXT_BYTES_PER_BATCH = 8 << 20
# Limits how many weight-frequency products and scores are held in memory at once.
_CELLS_AT_ONCE = 1 << 20
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()


class Postings(NamedTuple):
    """Inverted index: the ``queries`` and ``weights`` for term ``t`` begin at ``starts[t]``."""

    starts: np.ndarray
    queries: np.ndarray
    weights: np.ndarray
    n_queries: int


def extract_terms(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all terms in order, along with the index of each term's source text."""
    normalised = pa.array(
        [text.translate(_NORMALISATION_TABLE) for text in texts.to_pylist()],
        pa.binary(),
    )
    term_lists = pc.ascii_split_whitespace(normalised.view(pa.string()))
    terms = term_lists.flatten().view(pa.binary())
    is_non_empty = pc.greater(pc.binary_length(terms), 0)
    return (
        terms.filter(is_non_empty),
        pc.list_parent_indices(term_lists).filter(is_non_empty).to_numpy(),
    )


def build_term_bags(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield each document's total term count and the frequencies of its in-vocabulary terms."""
    for batch in split_batches_by_text_bytes(batches, _TEXT_BYTES_PER_BATCH):
        terms, doc_indices = extract_terms(batch["text"])
        term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
        doc_term_keys = np.sort((doc_indices << 32 | term_ids)[term_ids >= 0])
        run_starts = find_run_starts(doc_term_keys)
        doc_term_keys, counts = doc_term_keys[run_starts], np.diff(
            run_starts, append=len(doc_term_keys)
        )
        offsets = doc_term_keys.searchsorted(np.arange(len(batch) + 1) << 32).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_terms": np.bincount(doc_indices, minlength=len(batch)),
                "terms": pa.ListArray.from_arrays(
                    offsets, doc_term_keys.astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )


def select_top_classes(
    batches: Iterable[pa.RecordBatch], postings: Postings, places: int
) -> Iterator[pa.RecordBatch]:
    """Score each document class once and yield the top ``places`` per query as ``HITS_SCHEMA``.

    Classes are ranked by score, with ties broken by smallest member. A higher-ranked class has a
    document that outranks all those of a lower one, so the top classes contain the top documents.
    """
    top_hits = None
    min_scores = np.ones(postings.n_queries, np.int64)
    for classes in (
        chunk for batch in batches for chunk in _split_class_batch(batch, postings)
    ):
        scores = _score_classes(classes, postings)
        class_indices, query_ids = np.nonzero(scores >= min_scores)
        hits = {"query": query_ids, "score": scores[class_indices, query_ids]}
        hits = pa.record_batch(
            hits | {"members": classes["members"].take(class_indices)}
        )
        hits = hits if top_hits is None else pa.concat_batches([top_hits, hits])
        query_ids = hits["query"].to_numpy()
        scores = hits["score"].to_numpy()
        order = np.lexsort(
            (pc.list_element(hits["members"], 0).to_numpy(), -scores, query_ids)
        )
        ranks = np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order])
        cutoff_indices = order[ranks == places - 1]
        min_scores[query_ids[cutoff_indices]] = scores[cutoff_indices]
        top_hits = hits.take(order[ranks < places])
    if top_hits is not None:
        yield top_hits


def _split_class_batch(
    classes: pa.RecordBatch, postings: Postings
) -> Iterator[pa.RecordBatch]:
    term_ids = classes["terms"].flatten()
    class_indices = pc.list_parent_indices(classes["terms"])
    n_products = np.bincount(
        class_indices, np.diff(postings.starts)[term_ids.to_numpy()], len(classes)
    )
    for start, stop in slices(
        n_products.astype(np.int64) + postings.n_queries, _CELLS_AT_ONCE
    ):
        yield classes.slice(start, stop - start)


def _score_classes(classes: pa.RecordBatch, postings: Postings) -> np.ndarray:
    """Return the exact score matrix, with one row per class and one column per query."""
    class_indices = pc.list_parent_indices(classes["terms"]).to_numpy()
    term_ids = classes["terms"].flatten().to_numpy()
    counts = classes["counts"].flatten().to_numpy().astype(np.int64)
    saturated_tf = (
        10**9
        * counts
        // (1000 * counts + 12 * classes["norm"].to_numpy()[class_indices])
    )
    starts = postings.starts[term_ids]
    lengths = postings.starts[term_ids + 1] - postings.starts[term_ids]
    posting_indices = np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    ) + np.arange(lengths.sum())
    scores = np.zeros(len(classes) * postings.n_queries, np.int64)
    score_indices = (
        np.repeat(class_indices * postings.n_queries, lengths)
        + postings.queries[posting_indices]
    )
    np.add.at(
        scores,
        score_indices,
        np.repeat(saturated_tf, lengths) * postings.weights[posting_indices],
    )
    return scores.reshape(len(classes), postings.n_queries)
