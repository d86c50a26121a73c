"""Test spelling variant detection against all-pairs comparison. All words are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from apptrail.llm import edit_tiles, spelling
from apptrail.llm.edit_tiles import find_neighbours
from apptrail.llm.spelling import (
    VariantRules,
    extract_word_occurrences,
    find_spelling_variants,
)
from tests.llm import brute_force
from tests.llm.made_up_texts import frame


def _make_word_occurrences_df(spark, counts: dict):
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    return frame(spark, rows, "word string").selectExpr(
        "*", "0 AS n", "'extra' AS form"
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 4), st.data())
def test_tiled_search_finds_exactly_the_words_at_edit_distance_one(max_length, data):
    word_strategy = st.text(
        "a\x00😀", min_size=max(1, max_length - 1), max_size=max_length
    )
    words = data.draw(st.lists(word_strategy, min_size=1, max_size=30, unique=True))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_tiles, "BLOCK_WORDS", 4)
        counts, first_indices = find_neighbours(words, max_length, range(max_length))
    for word, count, first_index in zip(words, counts, first_indices):
        neighbour_indices = [
            index
            for index, other in enumerate(words)
            if brute_force.is_one_edit_apart(word, other)
            and max(len(word), len(other)) == max_length
        ]
        assert (count, first_index) == (
            len(neighbour_indices),
            min(neighbour_indices, default=len(words)),
        )


@pytest.mark.parametrize("group_words", [256, 3])
def test_counts_each_pair_once_for_any_group_size(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    rng = random.Random(group_words)
    words = {"".join(rng.choices("aabé", k=rng.randrange(1, 9))) for _ in range(900)}
    words |= {f"one{chr(0x4E00 + n)}place" for n in range(300)} | {"x～", "x😀", "xx"}
    words |= {"long" * 500, "long" * 250 + "lng" + "long" * 249}
    counts = {word: rng.choice([1, 1, 1, 2, 2, 4, 8, 16, 32]) for word in sorted(words)}
    neighbours = {
        word: {w for w in words if brute_force.is_one_edit_apart(word, w)}
        for word in words
    }
    result = find_spelling_variants(
        _make_word_occurrences_df(spark, counts | {None: 9, "": 9}),
        VariantRules(1, 1, 2),
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        brute_force.variants(counts, neighbours, 2)
    )


def test_variants_respect_length_count_and_ratio_thresholds(spark):
    counts = {"kitten": 125, "mitten": 125, "mittens": 25, "mittensx": 5, "bitten": 26}
    counts |= {"sitten": 25, "kittens": 4, "itten": 900}
    assert sorted(
        map(
            tuple,
            find_spelling_variants(_make_word_occurrences_df(spark, counts)).collect(),
        )
    ) == [
        ("bitten", None, "bitten", 26, 3, None),
        ("kitten", None, "kitten", 125, 3, None),
        ("mitten", None, "mitten", 125, 4, None),
        ("mittens", "mitten", "mitten", 25, 2, 125),
        ("mittensx", "mittens", "mitten", 5, 1, 25),
        ("sitten", "kitten", "kitten", 25, 3, 125),
    ]


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉTÉ Ab1cd-e×f\nxŒyz"),
        (2, None),
        (3, ""),
        (None, "lost"),
        (4, "b" * 10**6),
    ]
    occurrences_df = extract_word_occurrences(
        frame(spark, [*rows, rows[0]]), min_length=2
    )
    assert sorted(map(tuple, occurrences_df.collect())) == [
        (1, "ab"),
        (1, "cd"),
        (1, "e×f"),
        (1, "yz"),
        (1, "ÉtÉ"),
        (4, "b" * 10**6),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(frame(spark, []))).collect()
        == []
    )


def test_rejects_form_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="form_ratio"):
        VariantRules(form_ratio=1)
