"""A block-max inverted index with WAND retrieval of all items that meet a score threshold."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from apptrail.llm.hashing import find_run_starts

# Block boundaries are aligned by item ID across posting lists, so upper bounds can be summed.
BLOCK_ITEMS = 8
# Subtracted from the threshold so floating-point rounding never drops a match.
_SCORE_TOLERANCE = 1e-9


class InvertedIndex(NamedTuple):
    """Posting lists and block maxima for the sorted ``terms``.

    The postings for term index ``t`` are at ``starts[t]:starts[t + 1]``.
    """

    terms: np.ndarray
    term_max: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_max: np.ndarray


def build_index(
    terms: Sequence[Sequence[int]], weights: Sequence[Sequence[float]]
) -> InvertedIndex:
    """Build the index from each item's distinct terms and weights. Item IDs follow input order."""
    items = np.repeat(
        np.arange(len(terms), dtype=np.int32), [len(item_terms) for item_terms in terms]
    )
    flat_terms = np.concatenate(terms).astype(np.int64)
    order = np.lexsort((items, flat_terms))
    flat_terms = flat_terms[order]
    items = items[order]
    flat_weights = np.concatenate(weights)[order]
    term_offsets = find_run_starts(flat_terms)
    block_offsets = np.union1d(term_offsets, find_run_starts(items // BLOCK_ITEMS))
    return InvertedIndex(
        terms=flat_terms[term_offsets],
        term_max=np.maximum.reduceat(flat_weights, term_offsets),
        starts=np.append(term_offsets, len(items)).astype(np.int32),
        items=items,
        weights=flat_weights,
        block_starts=np.append(
            block_offsets.searchsorted(term_offsets), len(block_offsets)
        ).astype(np.int32),
        blocks=items[block_offsets] // BLOCK_ITEMS,
        block_max=np.maximum.reduceat(flat_weights, block_offsets),
    )


def find_candidate_queries(
    index: InvertedIndex,
    query_ids: np.ndarray,
    term_indices: np.ndarray,
    threshold: float,
) -> list:
    """Return the IDs of queries that may have a match, given (query ID, term index) pairs.

    Vectorizes the two pruning checks in ``search`` across all queries: the sum of the term maxima
    must meet the threshold, as must the sum of the block maxima in at least one block. These
    checks filter out most text.
    """
    candidate_mask = (
        np.bincount(query_ids, index.term_max[term_indices])
        >= threshold - _SCORE_TOLERANCE
    )[query_ids]
    if not candidate_mask.any():
        return []
    query_ids = query_ids[candidate_mask]
    block_starts = index.block_starts[term_indices[candidate_mask]]
    block_counts = index.block_starts[term_indices[candidate_mask] + 1] - block_starts
    block_indices = np.repeat(
        block_starts - block_counts.cumsum() + block_counts, block_counts
    ) + np.arange(block_counts.sum())
    query_block_keys = (
        np.repeat(query_ids, block_counts) << 32 | index.blocks[block_indices]
    )
    order = query_block_keys.argsort()
    group_starts = find_run_starts(query_block_keys[order])
    upper_bounds = np.add.reduceat(index.block_max[block_indices[order]], group_starts)
    return sorted(
        set(
            (
                query_block_keys[order[group_starts]][
                    upper_bounds >= threshold - _SCORE_TOLERANCE
                ]
                >> 32
            ).tolist()
        )
    )


class _PostingCursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: InvertedIndex, term_index: int) -> None:
        postings = slice(*index.starts[term_index : term_index + 2])
        blocks = slice(*index.block_starts[term_index : term_index + 2])
        self.items = index.items[postings].tolist()
        self.weights = index.weights[postings]
        self.block_max = dict(
            zip(index.blocks[blocks].tolist(), index.block_max[blocks].tolist())
        )
        self.bound = float(index.term_max[term_index])
        self.place, self.item = 0, self.items[0]

    def skip_to(self, item: int) -> None:
        self.place = bisect_left(self.items, item, self.place)
        self.item = self.items[self.place] if self.place < len(self.items) else None


def search(
    index: InvertedIndex, term_indices: Sequence[int], threshold: float
) -> Iterator[tuple]:
    """Use block-max WAND to yield every ``(item, score)`` that meets the threshold.

    An item's score is the sum of its weights for the query terms.
    """
    cursors = [_PostingCursor(index, term_index) for term_index in term_indices]
    while cursors := sorted(
        (c for c in cursors if c.item is not None), key=lambda c: c.item
    ):
        pivot = _find_pivot(cursors, threshold)
        if pivot is None:
            return
        pivot_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
        block = pivot // BLOCK_ITEMS
        if (
            sum(cursor.block_max.get(block, 0.0) for cursor in pivot_cursors)
            < threshold - _SCORE_TOLERANCE
        ):
            # No remaining item in this block can qualify before the next cursor's current item.
            next_items = [
                cursor.item
                for cursor in cursors[len(pivot_cursors) : len(pivot_cursors) + 1]
            ]
            target = min([(block + 1) * BLOCK_ITEMS, *next_items])
        elif pivot_cursors[0].item < pivot:
            target = pivot
        else:
            score = float(sum(cursor.weights[cursor.place] for cursor in pivot_cursors))
            if score >= threshold - _SCORE_TOLERANCE:
                yield pivot, score
            target = pivot + 1
        for cursor in pivot_cursors:
            cursor.skip_to(target)


def _find_pivot(cursors: list[_PostingCursor], threshold: float) -> int | None:
    """Return the first item at which the cursors' cumulative upper bound meets the threshold."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.bound
        if upper_bound >= threshold - _SCORE_TOLERANCE:
            return cursor.item
    return None
