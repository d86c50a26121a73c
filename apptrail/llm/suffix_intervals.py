"""Enhanced suffix array construction and LCP interval traversal for small sets of text fragments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from apptrail.llm.hashing import find_run_starts, hash_spans

# Sentinel preceding byte for suffixes that are not all preceded by the same byte.
LEFT_DIVERSE = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes. ``common[i]`` is the common prefix length of suffixes ``i`` and ``i + 1``."""

    places: list
    common: list[int]
    preceding: list[int]


def build_suffix_array(
    texts: Sequence[bytes], copy_counts: Sequence[int], min_length: int
) -> SuffixArray:
    """Sort the suffixes that may start a maximal repeat. Positions are ``(text index, offset)``.

    For a duplicated text, only the suffix at offset 0 is added twice. The duplicate's other
    suffixes have the same preceding byte as the original's, so they add no maximal repeats.
    """
    positions = _find_candidate_starts(texts, min_length)
    positions += [
        (text_index, 0) for text_index, count in enumerate(copy_counts) if count > 1
    ]
    entries = (
        (
            texts[text_index][offset:],
            (text_index, offset),
            texts[text_index][offset - 1] if offset else LEFT_DIVERSE,
        )
        for text_index, offset in positions
    )
    return build_enhanced_suffix_array(sorted(entries), min_length)


def build_enhanced_suffix_array(
    entries: Iterable[tuple], min_length: int
) -> SuffixArray:
    """Build an enhanced suffix array from sorted ``(suffix, position, preceding byte)`` entries.

    Only two suffixes are held at a time. Common prefixes shorter than ``min_length`` count as 0.
    """
    suffix_array = SuffixArray([], [], [])
    previous = None
    for suffix, position, preceding in entries:
        if previous is not None:
            suffix_array.common.append(
                _common_prefix_length(previous, suffix, min_length)
            )
        suffix_array.places.append(position)
        suffix_array.preceding.append(preceding)
        previous = suffix
    suffix_array.common.append(0)
    return suffix_array


def iter_maximal_intervals(suffix_array: SuffixArray) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, stop)`` for each maximal repeat, found at ``places[start:stop]``.

    The stack holds the open longest common prefix (LCP) intervals from the root down. Every
    interval is right-maximal by construction and is yielded only if it is also left-maximal. Each
    child propagates its left diversity to its parent when it is popped.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for index, (lcp, preceding) in enumerate(
        zip(suffix_array.common, suffix_array.preceding)
    ):
        start = index
        while lcp < stack[-1][0]:
            length, start, interval_preceding = stack.pop()
            preceding = preceding if preceding == interval_preceding else LEFT_DIVERSE
            if preceding == LEFT_DIVERSE:
                yield length, start, index + 1
        if lcp > stack[-1][0]:
            stack.append([lcp, start, preceding])
        elif stack[-1][2] != preceding:
            stack[-1][2] = LEFT_DIVERSE


def _find_candidate_starts(
    texts: Sequence[bytes], min_length: int
) -> list[tuple[int, int]]:
    """Return the positions of left-diverse windows: those not always preceded by the same byte."""
    if len(texts) == 1 and not _may_repeat_itself(texts[0], min_length):
        return [(0, 0)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    n_windows = np.array([len(text) - min_length + 1 for text in texts])
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    offsets = (
        np.arange(len(text_indices)) - (np.cumsum(n_windows) - n_windows)[text_indices]
    )
    data_offsets = np.arange(len(text_indices)) + text_indices * (min_length - 1)
    hashes = hash_spans(data, min_length)[data_offsets]
    order = hashes.argsort()
    run_starts = find_run_starts(hashes[order])
    preceding = np.where(
        offsets > 0, data[data_offsets - 1].astype(np.int16), LEFT_DIVERSE
    )[order]
    min_byte, max_byte = (
        ufunc.reduceat(preceding, run_starts) for ufunc in (np.minimum, np.maximum)
    )
    is_diverse = (min_byte != max_byte) | (min_byte == LEFT_DIVERSE)
    candidates = order[np.repeat(is_diverse, np.diff(run_starts, append=len(order)))]
    return list(zip(text_indices[candidates].tolist(), offsets[candidates].tolist()))


def _common_prefix_length(
    prev_suffix: bytes, next_suffix: bytes, min_length: int
) -> int:
    if next_suffix.startswith(prev_suffix):
        return len(prev_suffix)
    if not next_suffix.startswith(prev_suffix[:min_length]):
        return 0
    size = min(len(prev_suffix), len(next_suffix))
    diff_bits = int.from_bytes(prev_suffix[:size], "big") ^ int.from_bytes(
        next_suffix[:size], "big"
    )
    return size - (diff_bits.bit_length() + 7) // 8


def _may_repeat_itself(text: bytes, min_length: int) -> bool:
    """Check whether the overlap of all windows occurs twice, as it must if any window repeats."""
    overlap = text[len(text) - min_length : min_length]
    return text.find(overlap) != text.rfind(overlap)
