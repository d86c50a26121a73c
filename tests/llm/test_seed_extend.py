"""Test substring deduplication against brute force."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from apptrail.llm.reports import substring_dedup
from apptrail.llm.seed_extend import remove_repeated_passages, repeated_passages
from tests.llm.brute_force import get_retained_words
from tests.llm.made_up_texts import (
    index_texts_by_id,
    frame,
    generate_text,
    read_table_rows,
    generate_overlapping_docs,
)


@pytest.mark.parametrize("length", [20, 6])
def test_removes_only_later_occurrences_of_repeated_windows(spark, length):
    rows = generate_overlapping_docs(seed=length)
    docs = index_texts_by_id(rows)
    result = remove_repeated_passages(frame(spark, rows), length).collect()
    assert len(result) == len(docs)
    assert {
        row.doc_id: row.text.encode().split() for row in result
    } == get_retained_words(docs, length)
    for row in result:
        assert row.n_words == len(docs[row.doc_id].encode().split())
        assert row.spans or row.text == docs[row.doc_id]


def test_extends_matches_to_full_passages_and_preserves_whitespace(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 150)
    docs_df = frame(
        spark, [(1, f"a b {passage} c"), (2, f"Title\n{passage}\nThe\tend")]
    )
    assert list(map(tuple, repeated_passages(docs_df).collect())) == [(2, 1, 151, 1, 2)]
    assert (
        remove_repeated_passages(docs_df).filter("doc_id = 2").first().text
        == "Title\nThe\tend"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(frame(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    docs = index_texts_by_id(read_table_rows(data_dir, "documents", "doc_id", "text"))
    word_counts = {doc_id: len(text.encode().split()) for doc_id, text in docs.items()}
    assert {
        row[0]: row[1:] for row in substring_dedup(spark, str(data_dir)).collect()
    } == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, retained_words in get_retained_words(docs, 20).items()
    }
