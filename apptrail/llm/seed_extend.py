"""Seed-and-extend substring deduplication of long passages seen earlier in the corpus.

Winnowing selects an anchor (a seed of a few words) in every window of ``min_words`` words, and
identical windows select the same anchor. Each occurrence of an anchor is joined only to its first
occurrence, avoiding an all-pairs join, and the match is extended word by word in both directions.
A window outside that match may still duplicate a window of a third occurrence. These few windows
are joined again using the full window as the join key, which makes the result exact.

Words are byte sequences delimited by ASCII whitespace and are compared without normalization.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.batches import flat_map
from apptrail.llm.corpus import documents, stored
from apptrail.llm.frequencies import CountLookup, map_with_counts
from apptrail.llm.hashing import find_run_starts, sliding_min, hash_spans, hash_words
from apptrail.llm.spans import (
    SPANS_TYPE,
    attach_spans,
    merge_overlapping_spans,
    find_gaps,
    merged,
)

MIN_WORDS = 20
SEED_FRACTION = 0.4

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_ANCHORS_SCHEMA = "anchor long, doc_id long, start long, lead int, context binary"
_EXTENDED_SCHEMA = (
    "doc_id long, start long, end long, source_id long, shift long, unmatched binary"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position, and the first is kept. Returns one row
    per document: ``doc_id``, ``n_words``, the removed word ranges as ``spans``, and the remaining
    ``text`` with its original whitespace. Nothing is removed from null, empty or short texts, and
    nulls become empty strings. Text length is unbounded; IDs and other columns are handled as in
    ``corpus.documents``.
    """
    docs = documents(docs)
    repeats = stored(_find_repeats(docs, min_words), "repeated-passages")
    schema = f"doc_id long, n_words long, spans {SPANS_TYPE}, text binary"
    result = flat_map(attach_spans(docs, repeats), _remove_word_spans, schema)
    return result.withColumn("text", F.col("text").cast("string"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return maximal repeats: word ranges ``start`` to ``end`` of ``doc_id`` that occur earlier.

    The earlier occurrence is at ``source_start`` in ``source_id``. A repeat ends where the texts
    diverge or where it matches an even earlier source.
    """
    return _find_repeats(documents(docs), min_words)


def _find_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    seed_length = max(1, round(min_words * SEED_FRACTION))
    candidates = map_with_counts(
        docs,
        lambda text: _winnow(text.split(), min_words, seed_length)[0],
        partial(_find_shared_anchors, min_words=min_words, seed=seed_length),
        _ANCHORS_SCHEMA,
    )
    cols = "doc_id", "start", "lead", "context"
    pairs = _join_first_occurrence(
        stored(candidates, "anchors"), "anchor", "lead", "context"
    )
    pairs = pairs.selectExpr(
        *cols, "occurrences", *(f"earliest.{c} AS source_{c}" for c in cols)
    )
    extend = partial(_extend_match, min_words=min_words)
    extended = stored(flat_map(pairs, extend, _EXTENDED_SCHEMA), "extended-matches")
    matches = extended.filter("unmatched IS NULL").drop("unmatched")
    unmatched = extended.filter("unmatched IS NOT NULL").select(
        "doc_id", "start", "end", "unmatched"
    )
    window_matches = _join_first_occurrence(unmatched, "unmatched").selectExpr(
        "doc_id",
        "start",
        "end",
        "earliest.doc_id AS source_id",
        "start - earliest.start AS shift",
    )
    repeats = merge_overlapping_spans(
        matches.unionByName(window_matches), "doc_id", "source_id", "shift"
    )
    return repeats.selectExpr(
        "doc_id", "start", "end", "source_id", "start - shift AS source_start"
    )


def _join_first_occurrence(df: DataFrame, seed: str, *extra_cols: str) -> DataFrame:
    """Join each later occurrence of a ``seed`` key to its first occurrence and total count."""
    first_seen = df.groupBy(seed).agg(
        F.min(F.struct("doc_id", "start", *extra_cols)).alias("earliest"),
        F.count("*").alias("occurrences"),
    )
    # Materialize the first occurrences so the join shuffles them and Spark can split skewed keys.
    joined = df.join(stored(first_seen.filter("occurrences > 1"), "earliest"), seed)
    return joined.filter("doc_id != earliest.doc_id OR start != earliest.start")


def _winnow(words: list[bytes], min_words: int, seed: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash, its position, and the start of the first window to select it."""
    seed_hashes = hash_spans(hash_words(words if len(words) >= min_words else []), seed)
    sort_keys = seed_hashes & ~_POSITION_MASK | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    positions = (sliding_min(sort_keys, min_words - seed + 1) & _POSITION_MASK).astype(
        np.int64
    )
    window_starts = find_run_starts(positions)
    return (
        seed_hashes[positions[window_starts]],
        positions[window_starts],
        window_starts,
    )


def _find_shared_anchors(
    doc_id: int, text: bytes, counts_of: CountLookup, min_words: int, seed: int
) -> Iterator[tuple]:
    """Yield each anchor that occurs more than once, with the words of the windows selecting it."""
    words = text.split()
    anchors, positions, starts = _winnow(words, min_words, seed)
    ends = np.append(starts[1:] + min_words - 1, len(words))
    shared = (counts_of(anchors) > 1).nonzero()[0]
    columns = (
        col[shared].tolist()
        for col in (anchors.view(np.int64), positions, starts, ends)
    )
    for anchor, position, start, end in zip(*columns):
        yield anchor, doc_id, start, position - start, b" ".join(words[start:end])


def _extend_match(
    doc_id: int,
    start: int,
    lead: int,
    context: bytes,
    occurrences: int,
    source_id: int,
    source_start: int,
    source_lead: int,
    source_context: bytes,
    min_words: int,
) -> Iterator[tuple]:
    """Yield an anchor's extended match if it is long enough, plus unmatched windows to recheck."""
    shift = start + lead - source_start - source_lead
    if (lead, context) == (source_lead, source_context):
        yield doc_id, start, start + context.count(b" ") + 1, source_id, shift, None
        return
    words = context.split()
    source_words = source_context.split()
    left = lead - _common_prefix_length(
        words[:lead][::-1], source_words[:source_lead][::-1]
    )
    right = lead + _common_prefix_length(words[lead:], source_words[source_lead:])
    if right - left >= min_words:
        yield doc_id, start + left, start + right, source_id, shift, None
    if occurrences > 2:
        for offset in range(len(words) - min_words + 1):
            if offset < left or offset + min_words > right:
                window = b" ".join(words[offset : offset + min_words])
                yield doc_id, start + offset, start + offset + min_words, None, None, window


def _common_prefix_length(words_a: list[bytes], words_b: list[bytes]) -> int:
    for index, (word_a, word_b) in enumerate(zip(words_a, words_b)):
        if word_a != word_b:
            return index
    return min(len(words_a), len(words_b))


def _remove_word_spans(
    doc_id: int, text: bytes, starts: list[int], ends: list[int]
) -> Iterator[tuple]:
    """Remove the given word spans and their trailing whitespace."""
    in_word = ~_IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = (in_word[1:] > in_word[:-1]).nonzero()[0]
    n_words = len(word_starts)
    spans = merged(zip(starts, ends))
    if spans:
        bounds = np.append(word_starts, len(text))
        text = b"".join(
            text[bounds[a] : bounds[b]] for a, b in find_gaps(spans, n_words)
        ).rstrip()
    yield doc_id, n_words, spans, text
