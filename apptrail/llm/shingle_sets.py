"""Build per-document shingle sets in ascending frequency order and compare pairs of sets.

A set is represented by its size and the sorted tokens of shingles shared with other documents.
Shingles unique to the document sort first and can never match, so only their count is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
from xxhash import xxh3_128_digest

from apptrail.llm.frequencies import CountLookup
from apptrail.llm.hashing import distinct, hash_spans, hash_words

ORDERED_SET_SCHEMA = (
    "doc_id long, size long, set_key binary, tokens binary, prefix array<long>"
)

# A token's high byte is its document frequency: exact up to this limit, then 4 bins per doubling.
_EXACT_COUNTS = 128
_SUFFIX_PIVOTS = 7


def shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of the distinct shingles.

    Text with fewer than ``width`` words produces one shingle; empty text produces none.
    """
    words = text.lower().split()
    return distinct(hash_spans(hash_words(words), max(1, min(width, len(words)))))


def ordered_set(
    doc_id: int, text: bytes, counts_of: CountLookup, width: int, threshold: Fraction
) -> Iterator[tuple]:
    """Yield the document's shingle set as an ``ORDERED_SET_SCHEMA`` row.

    A set with no shared shingle in its prefix cannot match any other, so its tokens are null.
    """
    hashes = shingles(text, width)
    counts = counts_of(hashes)
    shared_hashes = hashes[counts > 1]
    counts = counts[counts > 1]
    prefix_length = len(shared_hashes) - ceil(threshold * len(hashes)) + 1
    if not len(shared_hashes) or prefix_length < 1:
        yield doc_id, len(hashes), None, None, None
        return
    log_bins = _EXACT_COUNTS + 4 * np.log2(counts / _EXACT_COUNTS)
    frequency_bins = np.where(counts < _EXACT_COUNTS, counts, log_bins).astype(
        np.uint64
    )
    tokens = np.sort(frequency_bins << np.uint64(56) | shared_hashes >> np.uint64(8))
    prefix = tokens[:prefix_length].view(np.int64)
    yield doc_id, len(hashes), xxh3_128_digest(
        hashes.tobytes()
    ), tokens.tobytes(), prefix


def verified(
    id_a: int,
    size_a: int,
    a: bytes,
    id_b: int,
    size_b: int,
    b: bytes,
    threshold: Fraction,
) -> Iterator[tuple]:
    """Yield a pair and its Jaccard similarity if it passes the suffix filter and overlap check."""
    left = np.frombuffer(a, np.uint64)
    right = np.frombuffer(b, np.uint64)
    min_overlap = ceil(threshold / (1 + threshold) * (size_a + size_b))
    if overlap_upper_bound(left, right) >= min_overlap:
        overlap = int(
            (right[right.searchsorted(left).clip(max=len(right) - 1)] == left).sum()
        )
        if overlap >= min_overlap:
            yield id_a, id_b, overlap / (size_a + size_b - overlap)


def overlap_upper_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return the suffix filter bound: split both sets at pivots and sum the smaller part sizes."""
    pivots = left[np.arange(1, _SUFFIX_PIVOTS + 1) * len(left) // (_SUFFIX_PIVOTS + 1)]
    part_sizes = (
        np.diff(s.searchsorted(pivots), prepend=0, append=len(s)) for s in (left, right)
    )
    return int(np.minimum(*part_sizes).sum())
