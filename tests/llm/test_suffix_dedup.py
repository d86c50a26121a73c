"""Test suffix-array deduplication against brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apptrail.llm import suffix_dedup
from apptrail.llm.reports import suffix_array_dedup
from apptrail.llm.suffix_dedup import find_maximal_repeats, remove_repeats
from apptrail.llm.suffix_intervals import iter_maximal_intervals, build_suffix_array
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    index_texts_by_id,
    frame,
    generate_text,
    read_table_rows,
    generate_overlapping_docs,
)


def _expected_deduplicated_docs(
    docs: dict[int, str], min_length: int
) -> dict[int, tuple]:
    result = {}
    for doc_id, repeat_mask in brute_force.repeated_bytes(docs, min_length).items():
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(docs[doc_id].encode(), repeat_mask)
            if not is_repeated
        )
        result[doc_id] = (
            len(repeat_mask),
            sum(is_repeated for is_repeated, _ in groupby(repeat_mask)),
            retained_bytes,
        )
    return result


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=3, max_size=14), min_size=1, max_size=4, unique=True
    )
)
def test_interval_scan_finds_exactly_the_maximal_repeats(words):
    texts = [word.encode() for word in words]
    suffix_array = build_suffix_array(texts, [1] * len(texts), 3)
    repeats = [
        frozenset(
            (text_index, offset, offset + length)
            for text_index, offset in suffix_array.places[start:stop]
        )
        for length, start, stop in iter_maximal_intervals(suffix_array)
    ]
    assert len(repeats) == len(set(repeats))
    assert set(repeats) == brute_force.maximal_repeats(texts, 3)


@pytest.mark.parametrize(
    ("length", "bucket_windows"), [(400, 40_000), (400, 300), (25, 30)]
)
def test_removal_matches_brute_force_for_any_bucket_size(
    spark, monkeypatch, length, bucket_windows
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_WINDOWS", bucket_windows)
    rows = generate_overlapping_docs(seed=length + bucket_windows)
    result = remove_repeats(frame(spark, rows), length).collect()
    actual = {
        row.doc_id: (row.n_bytes, len(row.spans), bytes(row.kept)) for row in result
    }
    assert len(result) == len(actual)
    assert actual == _expected_deduplicated_docs(index_texts_by_id(rows), length)


def test_removes_periodic_runs_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_WINDOWS", 500)
    rows = [
        (n, f"{n}:{'to be ' * (60 + 9 * n)}{n}.{'ab' * (190 + n)}") for n in range(30)
    ]
    result = remove_repeats(frame(spark, rows)).collect()
    actual = {
        row.doc_id: (row.n_bytes, len(row.spans), bytes(row.kept)) for row in result
    }
    assert actual == _expected_deduplicated_docs(index_texts_by_id(rows), 400)


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = generate_text(random.Random(0), 400)
    rows = [
        (1, text[:400]),
        (2, f"#{text[:400]}#"),
        (3, text[900:1299]),
        (4, text[900:1299] + "#"),
    ]
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in remove_repeats(frame(spark, rows)).collect()
    }
    assert spans == {1: [(0, 400)], 2: [(1, 401)], 3: [], 4: []}


def test_groups_list_all_occurrences_of_maximal_repeats(spark):
    rng = random.Random(1)
    long_passage = generate_text(rng, 500)
    short_passage = generate_text(rng, 90)
    texts = [
        f"<{long_passage}>",
        f"(({long_passage}))",
        f"[{short_passage}]{long_passage}",
        f"{short_passage}!",
        generate_text(rng, 200),
    ]
    groups = defaultdict(set)
    for row in find_maximal_repeats(frame(spark, list(enumerate(texts)))).collect():
        groups[row.repeat_id].add((row.doc_id, row.start, row.end))
    expected = [
        {
            (doc_id, text.index(passage), text.index(passage) + len(passage))
            for doc_id, text in enumerate(texts)
            if passage in text
        }
        for passage in (long_passage, short_passage)
    ]
    assert sorted(groups.values(), key=len, reverse=True) == expected


def test_groups_match_brute_force_with_nested_repeats(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_FRAGMENTS", 3)
    rng = random.Random(2)
    a, b, c = (generate_text(rng, 9) for _ in range(3))
    texts = [f"1{a}|{b}|{c}1", f"2{a}|{b}|{c}2", f"3{b}3", a, a, "xy" * 20]
    texts += ["".join(rng.choices("ab", k=150)) for _ in range(3)]
    groups = defaultdict(list)
    for row in find_maximal_repeats(frame(spark, list(enumerate(texts))), 10).collect():
        groups[row.repeat_id].append((row.doc_id, row.start, row.end))
    expected = brute_force.maximal_repeats([text.encode() for text in texts], 10)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(frame(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    docs = index_texts_by_id(read_table_rows(data_dir, "documents", "doc_id", "text"))
    repeat_masks = brute_force.repeated_bytes(docs, 200)
    assert {
        row[0]: row[1:] for row in suffix_array_dedup(spark, str(data_dir)).collect()
    } == {
        doc_id: (
            n_bytes,
            n_bytes - len(retained_bytes),
            n_spans,
            sha256(retained_bytes).hexdigest(),
            sum(repeat_masks[doc_id]),
        )
        for doc_id, (n_bytes, n_spans, retained_bytes) in _expected_deduplicated_docs(
            docs, 400
        ).items()
    }
