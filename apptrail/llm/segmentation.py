"""Unigram Viterbi word segmentation for concatenated names such as ``freecasinobets``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.batches import flat_map

# Per-character log-probability penalty for out-of-vocabulary words.
UNKNOWN_CHAR_COST = log(10)


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct, non-null ``name`` into its most likely ``words``.

    ``lexicon`` has ``word`` and ``count`` columns. Its size and word lengths are unbounded: each
    name is exploded into substrings of the lexicon's word lengths and joined only to the words
    it contains.
    """
    total, word_lengths = lexicon.agg(
        F.sum("count"), F.collect_set(F.length("word"))
    ).first()
    total = total or 1
    word_lengths = ", ".join(map(str, sorted({1, *word_lengths})))
    substrings = F.expr(
        f"""array_distinct(flatten(transform(sequence(1, greatest(1, length(name))), start ->
            transform(filter(array({word_lengths}), size -> size <= greatest(1, length(name) - start + 1)),
                size -> substr(name, start, size)))))"""
    )
    names = names.select("name").filter("name IS NOT NULL").distinct()
    joined = names.select("name", F.explode(substrings).alias("word")).join(
        lexicon, "word", "left"
    )
    entry = F.when(F.col("count") > 0, F.struct("word", F.col("count").cast("long")))
    counts = joined.groupBy("name").agg(F.map_from_entries(F.collect_list(entry)))
    return flat_map(
        counts, partial(_segment_name, total=total), "name string, words array<string>"
    )


def viterbi(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the minimum-cost segmentation, breaking ties by the longest final word."""
    costs = [0.0]
    backpointers = [0]
    word_cost = log(total)
    max_word_length = max(map(len, counts), default=0)
    unknown_start = 0
    for end in range(1, len(name) + 1):
        # Only the lowest-cost unknown word ending at this position needs to be evaluated.
        if costs[-1] < costs[unknown_start] + UNKNOWN_CHAR_COST * (
            end - 1 - unknown_start
        ):
            unknown_start = end - 1
        candidates = []
        for start in (unknown_start, *range(max(0, end - max_word_length), end)):
            count = counts.get(name[start:end])
            segment_cost = -log(count) if count else UNKNOWN_CHAR_COST * (end - start)
            candidates.append((costs[start] + word_cost + segment_cost, start))
        cost, start = min(candidates)
        costs.append(cost)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _segment_name(
    name: str, known: list[tuple[str, int]], total: int
) -> Iterator[tuple]:
    yield name, viterbi(name, dict(known), total)
