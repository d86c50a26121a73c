"""Suffix-array deduplication: find all occurrences of long maximal repeats.

A corpus has too many suffixes to sort on one machine, but only suffixes that share their first
``min_bytes`` bytes need to be co-located. Each such window is bucketed by its minimizer, the
minimum hash of the shorter seeds it contains, so identical windows share a bucket. Consecutive
windows with the same minimizer form a fragment. The steps are:

1. Filter out fragments with a unique minimizer before copying any bytes.
2. Deduplicate and count identical fragments. Recursively rebucket the distinct fragments of skewed
   buckets using longer seeds, and finally full windows, so that every bucket is small.
3. Build an enhanced suffix array per bucket and scan its interval tree for maximal repeats.

Hashes are used only for partitioning. Repeats are confirmed by comparing the bytes.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from apptrail.llm.batches import flat_map, map_partitions
from apptrail.llm.corpus import documents, prepare_for_skew_join, stored
from apptrail.llm.frequencies import CountLookup, map_with_counts
from apptrail.llm.hashing import find_run_starts, sliding_min, hash_spans
from apptrail.llm.spans import (
    SPANS_TYPE,
    attach_spans,
    merge_overlapping_spans,
    find_gaps,
    merged,
)
from apptrail.llm.suffix_intervals import (
    LEFT_DIVERSE,
    SuffixArray,
    build_enhanced_suffix_array,
    iter_maximal_intervals,
    build_suffix_array,
)

MIN_BYTES = 400
# Seed lengths as fractions of a window: the initial pass, then each pass over skewed buckets.
SEED_FRACTIONS = (0.32, 0.92, 1.0)
BUCKET_WINDOWS = 40_000
BUCKET_FRAGMENTS = 256
FRAGMENT_WINDOWS = 1024
SLICE_WINDOWS = 1 << 18

_FRAGMENTS_SCHEMA = (
    "bucket long, doc_id long, text binary, place long, stride long, times long"
)
_MATCH_COLUMNS = ("bucket", "fragment", "start", "end", "piece")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove all occurrences of maximal repeats that are at least ``min_bytes`` bytes long.

    Returns one row per document: ``doc_id``, ``n_bytes``, the removed ranges as ``spans``, and the
    remaining bytes as ``kept``, which is binary because a span may split a multibyte character.
    Repeats may overlap or occur within one document, but never cross document boundaries. Nothing
    is removed from null, empty or short texts. Text length is unbounded; IDs and other columns are
    handled as in ``corpus.documents``.
    """
    docs = documents(docs)
    spans = _scan(docs, min_bytes, _iter_covered_runs)
    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return flat_map(
        attach_spans(docs, stored(spans, "repeated-bytes")), _remove_byte_spans, schema
    )


def repeated_runs(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each span ``remove_repeats`` would remove."""
    spans = _scan(documents(docs), min_bytes, _iter_covered_runs)
    return stored(merge_overlapping_spans(spans, "doc_id"), "repeated-runs")


def find_maximal_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``repeat_id``, ``doc_id``, ``start`` and ``end`` for each maximal repeat occurrence.

    The bucket scan sees long repeats only in pieces, but finds every window that can start a
    repeat. Spark then sorts the full suffixes at those windows for a second scan, which also finds
    nested repeats. Input is handled as in ``remove_repeats``.

    The output can be much larger than the corpus: text with a short period has a repeat for every
    multiple of the period, and near duplicates have one for every pair of positions where any of
    them differ.
    """
    docs = documents(docs)
    suffixes = stored(_find_left_diverse_suffixes(docs, min_bytes), "repeat-suffixes")
    suffixes = suffixes.withColumn("entry", F.xxhash64("suffix", "preceding"))
    entries = suffixes.groupBy("head", "suffix", "entry", "preceding").count()

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for head, members in groupby(rows, itemgetter(0)):
            capped_entries = (
                row[1:4] for row in members for _ in range(min(row[4], 2))
            )
            array = build_enhanced_suffix_array(capped_entries, min_bytes)
            for length, first, stop in iter_maximal_intervals(array):
                yield from (
                    (head, entry, first, length)
                    for entry in set(array.places[first:stop])
                )

    sorted_df = entries.repartition("head").sortWithinPartitions(
        "head", "suffix", "entry"
    )
    repeats = map_partitions(
        sorted_df, scan_partition, "head binary, entry long, first long, length long"
    )
    return suffixes.join(repeats, ["head", "entry"]).selectExpr(
        "xxhash64(head, first, length) AS repeat_id",
        "doc_id",
        "start",
        "start + length AS end",
    )


def _find_left_diverse_suffixes(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return suffixes whose first window (``head``) is not always preceded by the same byte.

    Each suffix is truncated at the end of its repeated span, since no repeat extends past it.
    """

    def extract_heads(
        doc_id: int, text: bytes, starts: list[int], ends: list[int]
    ) -> Iterator[tuple]:
        span_ends = [end for _, end in merged(zip(starts, ends))]
        for start in set(starts):
            end = span_ends[bisect(span_ends, start)]
            yield doc_id, start, end, *_get_window_context(text, start, min_bytes)

    def extract_suffixes(
        doc_id: int, text: bytes, starts: list[int], ends: list[int]
    ) -> Iterator[tuple]:
        for start, end in zip(starts, ends):
            yield doc_id, start, text[start:end], *_get_window_context(
                text, start, min_bytes
            )

    context_ddl = "head binary, preceding int"
    docs_with_spans = attach_spans(docs, _scan(docs, min_bytes, _iter_occurrences))
    heads = flat_map(
        docs_with_spans,
        extract_heads,
        f"doc_id long, start long, end long, {context_ddl}",
    )
    heads = stored(heads, "repeat-heads")
    is_diverse = F.expr(
        f"min(preceding) != max(preceding) OR min(preceding) = {LEFT_DIVERSE}"
    )
    diverse_heads = (
        heads.groupBy("head").agg(is_diverse.alias("is_diverse")).filter("is_diverse")
    )
    candidates = attach_spans(
        docs, heads.join(prepare_for_skew_join(diverse_heads), "head")
    )
    return flat_map(
        candidates,
        extract_suffixes,
        f"doc_id long, start long, suffix binary, {context_ddl}",
    )


def _get_window_context(text: bytes, start: int, min_bytes: int) -> tuple[bytes, int]:
    return xxh3_64_digest(text[start : start + min_bytes]), (
        text[start - 1] if start else LEFT_DIVERSE
    )


def _scan(
    docs: DataFrame,
    min_bytes: int,
    span_fn: Callable,
    seed_fractions: Sequence[float] = SEED_FRACTIONS,
) -> DataFrame:
    """Run ``span_fn`` on each bucket's suffix array and map its spans to all ``docs`` positions."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    fragments = _find_candidate_fragments(
        docs, min_bytes, max(1, round(min_bytes * seed_fractions[0]))
    )
    fragment_counts = fragments.groupBy("bucket", "fragment", "text").agg(
        F.sum("times").alias("count")
    )
    skewed_buckets = _find_skewed_buckets(fragments) if seed_fractions[1:] else None
    if skewed_buckets is None:
        matches = _scan_buckets(fragment_counts, min_bytes, span_fn)
    else:
        # Recurse on skewed fragments as a separate corpus; two copies suffice to detect a repeat.
        copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(2)))).alias(
            "copy"
        )
        skewed = fragment_counts.join(skewed_buckets, "bucket", "left_semi").select(
            "*", copies
        )
        skewed = stored(
            skewed.withColumn("doc_id", F.monotonically_increasing_id()), "crowded"
        )
        skewed_matches = _scan(
            skewed.select("doc_id", "text"), min_bytes, span_fn, seed_fractions[1:]
        )
        if span_fn is _iter_covered_runs:
            skewed_matches = merge_overlapping_spans(skewed_matches, "doc_id", "piece")
        skewed_matches = skewed_matches.join(
            skewed.filter("copy = 1"), "doc_id"
        ).select(*_MATCH_COLUMNS)
        non_skewed = fragment_counts.join(skewed_buckets, "bucket", "left_anti")
        matches = _scan_buckets(non_skewed, min_bytes, span_fn).unionByName(
            skewed_matches
        )
    occurrences = fragments.join(matches, ["bucket", "fragment"])
    if span_fn is _iter_covered_runs:
        bounds = "place + start AS start", "place + stride * (times - 1) + end AS end"
    else:
        occurrences = occurrences.withColumn(
            "step", F.expr("explode(sequence(0, times - 1))")
        )
        bounds = (
            "place + stride * step + start AS start",
            "place + stride * step + end AS end",
        )
    return occurrences.selectExpr("doc_id", *bounds, "piece")


def _find_skewed_buckets(fragments: DataFrame) -> DataFrame | None:
    by_bucket = (
        fragments.select("bucket", "fragment", "windows").distinct().groupBy("bucket")
    )
    is_skewed = (F.sum("windows") > BUCKET_WINDOWS) | (F.count("*") > BUCKET_FRAGMENTS)
    skewed_buckets = by_bucket.agg(is_skewed.alias("is_crowded")).filter("is_crowded")
    skewed_buckets = stored(skewed_buckets.select("bucket"), "crowded-buckets")
    return None if skewed_buckets.isEmpty() else skewed_buckets


def _scan_buckets(
    fragment_counts: DataFrame, min_bytes: int, span_fn: Callable
) -> DataFrame:
    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, members in groupby(rows, itemgetter(0)):
            _, fragment_ids, texts, counts = zip(*members)
            for index, *match in span_fn(
                build_suffix_array(texts, counts, min_bytes), bucket
            ):
                yield bucket, fragment_ids[index], *match

    buckets = fragment_counts.repartition("bucket").sortWithinPartitions(
        "bucket", "fragment"
    )
    return map_partitions(
        buckets, scan_partition, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    )


def _iter_covered_runs(suffixes: SuffixArray, bucket: int) -> Iterator[tuple]:
    """Yield the merged spans covered by repeats in each fragment, with a null ``piece``."""
    max_lengths = np.zeros(len(suffixes.places), np.int64)
    for length, first, stop in iter_maximal_intervals(suffixes):
        np.maximum(max_lengths[first:stop], length, out=max_lengths[first:stop])
    by_fragment = defaultdict(list)
    for index in max_lengths.nonzero()[0].tolist():
        fragment, offset = suffixes.places[index]
        by_fragment[fragment].append((offset, offset + int(max_lengths[index])))
    return (
        (fragment, *span, None)
        for fragment, spans in by_fragment.items()
        for span in merged(spans)
    )


def _iter_occurrences(suffixes: SuffixArray, bucket: int) -> Iterator[tuple]:
    for length, first, stop in iter_maximal_intervals(suffixes):
        for fragment, offset in set(suffixes.places[first:stop]):
            yield fragment, offset, offset + length, hash((bucket, length, first))


def _find_candidate_fragments(docs: DataFrame, min_bytes: int, seed: int) -> DataFrame:
    """Return fragments with a non-unique minimizer, with their ``bucket`` and ``place`` offset."""

    def extract_minimizers(text: bytes) -> np.ndarray:
        runs = _iter_minimizer_runs(text, min_bytes, seed)
        keys = [
            array
            for minimizers, _, _, recurring in runs
            for array in (minimizers, recurring)
        ]
        return np.concatenate([np.empty(0, np.uint64), *keys])

    def iter_shared_fragments(text: bytes, counts_of: CountLookup) -> Iterator[tuple]:
        for minimizers, starts, stops, _ in _iter_minimizer_runs(text, min_bytes, seed):
            is_shared = counts_of(minimizers) > 1
            runs = (
                col[is_shared].tolist()
                for col in (minimizers.view(np.int64), starts, stops)
            )
            for bucket, first, stop in zip(*runs):
                for start in range(first, stop, FRAGMENT_WINDOWS):
                    end = min(stop, start + FRAGMENT_WINDOWS) + min_bytes - 1
                    yield bucket, text[start:end], start

    def iter_candidates(
        doc_id: int, text: bytes, counts_of: CountLookup
    ) -> Iterator[tuple]:
        for bucket, *run in _collapse_periodic_fragments(
            iter_shared_fragments(text, counts_of), min_bytes
        ):
            yield bucket, doc_id, *run

    fragments = map_with_counts(
        docs, extract_minimizers, iter_candidates, _FRAGMENTS_SCHEMA
    )
    derived_cols = {
        "fragment": F.xxhash64("text"),
        "windows": F.length("text") - min_bytes + 1,
    }
    return stored(fragments.withColumns(derived_cols), "fragments")


def _collapse_periodic_fragments(
    fragments: Iterable[tuple], max_stride: int
) -> Iterator[tuple]:
    """Collapse closely and evenly spaced fragment copies into one row with ``stride``, ``times``.

    Periodic text would otherwise produce one row per period. The stride is at most one window,
    so any repeat in such a fragment covers the whole sequence without gaps.
    """
    open_runs: dict[tuple, tuple[int, int, int]] = {}
    for bucket, text, offset in fragments:
        if (bucket, text) in open_runs:
            first_offset, stride, count = open_runs[bucket, text]
            step = offset - first_offset - stride * (count - 1)
            if step == stride or count == 1 and step <= max_stride:
                open_runs[bucket, text] = first_offset, step, count + 1
                continue
            yield bucket, text, first_offset, stride, count
        open_runs[bucket, text] = offset, 0, 1
    yield from ((*fragment, *run) for fragment, run in open_runs.items())


def _iter_minimizer_runs(
    text: bytes, min_bytes: int, seed: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the minimizers, starts and stops of runs of same-minimizer windows, per text slice.

    The fourth array holds minimizers that recur within their own run, which may indicate a repeat.
    """
    width = min_bytes - seed + 1
    for offset in range(0, len(text) - min_bytes + 1, SLICE_WINDOWS):
        chunk = np.frombuffer(
            text[offset : offset + SLICE_WINDOWS + min_bytes - 1], np.uint8
        )
        seed_hashes = hash_spans(chunk, seed)
        minima = sliding_min(seed_hashes, width)
        starts = find_run_starts(minima)
        recurring = minima[1:][
            (minima[1:] == minima[:-1]) & (minima[1:] == seed_hashes[width:])
        ]
        yield minima[starts], offset + starts, offset + np.append(
            starts[1:], len(minima)
        ), recurring


def _remove_byte_spans(
    doc_id: int, text: bytes, starts: list[int], ends: list[int]
) -> Iterable[tuple]:
    spans = merged(zip(starts, ends))
    yield doc_id, len(text), spans, b"".join(
        text[a:b] for a, b in find_gaps(spans, len(text))
    )
