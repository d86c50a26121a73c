"""Find words at edit distance 1 by comparing dense blocks of padded code points.

Two distinct words differ by one code point insertion, deletion or substitution if and only if the
lengths of their common prefix and common suffix sum to at least the longer word's length minus one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

BLOCK_WORDS = 128


class WordBlock(NamedTuple):
    """Words encoded as zero-padded rows of (code point + 1), in forward and reverse order."""

    forwards: np.ndarray
    backwards: np.ndarray
    lengths: np.ndarray


def build_word_block(words: Sequence[str], width: int) -> WordBlock:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    char_mask = np.arange(width) < lengths[:, None]
    forwards, backwards = (
        np.array(texts, f"<U{width}").view("<u4").reshape(len(words), width) + char_mask
        for texts in (words, [word[::-1] for word in words])
    )
    return WordBlock(forwards, backwards, lengths)


def find_edit_positions(rows: WordBlock, columns: WordBlock, longer: int) -> np.ndarray:
    """Return the edit position of each pair at distance 1 whose longer word has length ``longer``.

    The edit position is the first code point index at which the words differ. Other pairs get -1.
    """
    mismatches = rows.forwards[:, None] != columns.forwards
    prefix_len = mismatches.argmax(axis=2)
    suffix_len = (rows.backwards[:, None] != columns.backwards).argmax(axis=2)
    is_neighbour = (prefix_len + suffix_len >= longer - 1) & (
        (prefix_len > 0) | mismatches[:, :, 0]
    )
    is_neighbour &= np.maximum.outer(rows.lengths, columns.lengths) == longer
    return np.where(is_neighbour, prefix_len, -1)


def find_neighbours(
    words: Sequence[str], longer: int, places: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's neighbour count and first neighbour index, for edits within ``places``.

    Only one tile (a pair of blocks) is in memory at a time, and it updates the results for both.
    """
    counts = np.zeros(len(words), np.int64)
    first_indices = np.full(len(words), len(words))
    slices = [
        slice(start, start + BLOCK_WORDS) for start in range(0, len(words), BLOCK_WORDS)
    ]
    blocks = [
        (block_slice, build_word_block(words[block_slice], longer))
        for block_slice in slices
    ]

    def accumulate_tile(
        is_neighbour: np.ndarray, row_slice: slice, col_slice: slice
    ) -> None:
        tile_counts = is_neighbour.sum(axis=1)
        counts[row_slice] += tile_counts
        first_in_tile = np.where(
            tile_counts, col_slice.start + is_neighbour.argmax(axis=1), len(words)
        )
        first_indices[row_slice] = np.minimum(first_indices[row_slice], first_in_tile)

    for (row_slice, rows), (col_slice, columns) in combinations_with_replacement(
        blocks, 2
    ):
        edit_positions = find_edit_positions(rows, columns, longer)
        is_neighbour = (edit_positions >= places.start) & (edit_positions < places.stop)
        accumulate_tile(is_neighbour, row_slice, col_slice)
        if row_slice != col_slice:
            accumulate_tile(is_neighbour.T, col_slice, row_slice)
    return counts, first_indices
