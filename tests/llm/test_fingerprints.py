"""Test the algebraic properties of multiset fingerprints."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from apptrail.llm.fingerprints import (
    LANES,
    as_hex,
    aggregate_fingerprints,
    subtract_paragraphs,
    fingerprint,
    inserted,
    estimate_similarity,
)
from tests.llm.made_up_texts import frame


def _fingerprint_literal(text: str | None):
    return fingerprint(F.lit(text).cast("string"))


def test_fingerprints_are_equal_iff_multisets_are_equal(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["a", "b", "é", "a b", ""], k=rng.randrange(6)))
        for _ in range(200)
    ]
    texts += [None, "", "\n\n", "a\n" * 70_000, "a\n" * 70_001, "x" * 10**6]
    fingerprints_df = frame(spark, [(None, text) for text in texts]).withColumn(
        "hex", as_hex(fingerprint(F.col("text")))
    )
    pairs = {
        (
            frozenset(Counter(filter(None, (row.text or "").split("\n"))).items()),
            row.hex,
        )
        for row in fingerprints_df.collect()
    }
    assert (
        len(pairs)
        == len({multiset for multiset, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert (frozenset(), "0" * 8 * LANES) in pairs
    assert frame(spark, []).select(as_hex(fingerprint(F.col("text")))).collect() == []


def test_incremental_updates_match_recomputed_fingerprint(spark):
    updated = inserted(
        subtract_paragraphs(
            _fingerprint_literal("one\ntwo\nthree\ntwo"), F.lit("two\nthree")
        ),
        F.lit("four"),
    )
    assert (
        spark.range(1)
        .select(updated == _fingerprint_literal("four\ntwo\none"))
        .first()[0]
    )


def test_group_fingerprint_is_sum_of_row_fingerprints(spark):
    fingerprints_df = frame(
        spark, [(1, "a\nb"), (1, "b"), (1, None), (2, "c")]
    ).withColumn("lanes", fingerprint(F.col("text")))
    matched_df = aggregate_fingerprints(fingerprints_df, "lanes", "doc_id").filter(
        F.col("lanes") == _fingerprint_literal("b\nb\na")
    )
    assert [row.doc_id for row in matched_df.collect()] == [1]


def test_similarity_approximates_paragraph_overlap(spark):
    def make_lines(start: int) -> str:
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [
        (make_lines(0), make_lines(0)),
        (make_lines(0), make_lines(20)),
        (make_lines(0), make_lines(500)),
        (None, ""),
        ("a", None),
    ]
    result = (
        spark.range(1)
        .select(
            *(
                estimate_similarity(_fingerprint_literal(a), _fingerprint_literal(b))
                for a, b in pairs
            )
        )
        .first()
    )
    assert list(result) == [
        1,
        pytest.approx(0.8, abs=0.15),
        pytest.approx(0, abs=0.3),
        1,
        0,
    ]
