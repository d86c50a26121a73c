"""Sliding-window hashes and minima over a sequence, computed in a few NumPy passes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix so that every input bit affects both the high and low output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_GOLDEN_RATIO)
    return values ^ (values >> np.uint64(29))


def hash_spans(values: np.ndarray, width: int) -> np.ndarray:
    """Return the 64-bit hash of each sliding window of ``width`` values."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64)
    factor = _GOLDEN_RATIO
    for step in _doubling_steps(width):
        factor = (factor * _GOLDEN_RATIO + 2) % 2**64
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
    return mix_bits(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_starts(values)]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the offsets at which to combine windows to grow them from size 1 to ``width``."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        yield step
        window_size += step
