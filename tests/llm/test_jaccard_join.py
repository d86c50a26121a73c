"""Test the Jaccard similarity join and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from apptrail.llm import jaccard_join
from apptrail.llm.components import find_connected_components
from apptrail.llm.jaccard_join import group_near_duplicates, find_similar_pairs
from apptrail.llm.reports import jaccard_components
from apptrail.llm.shingle_sets import overlap_upper_bound
from tests.llm.brute_force import components, links, shingle_sets
from tests.llm.made_up_texts import (
    index_texts_by_id,
    apply_random_edits,
    frame,
    generate_text,
    read_table_rows,
    generate_overlapping_docs,
)


def _generate_near_threshold_rows(seed: int) -> list[tuple]:
    """Generate overlapping documents, near-duplicates on both sides of the threshold, and an edit chain."""
    rng = random.Random(seed)
    template = generate_text(rng, 200)
    texts = [apply_random_edits(rng, template, rng.randrange(2, 8)) for _ in range(60)]
    texts.append(generate_text(rng, 200))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    rng.shuffle(texts)
    return generate_overlapping_docs(seed) + list(enumerate(texts, 10_000))


def _expected_clusters(
    docs: dict[int, str], threshold_percent: int = 75
) -> dict[int, tuple]:
    shingles = shingle_sets(docs)
    return {
        i: (len(shingles[i]), label)
        for i, label in components(shingles, links(shingles, threshold_percent)).items()
    }


@pytest.mark.parametrize("percent", [75, 50])
def test_clusters_match_brute_force_connected_components(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
    monkeypatch.setattr(jaccard_join, "CROWD_SETS", 2)
    rows = _generate_near_threshold_rows(percent)
    result = group_near_duplicates(frame(spark, rows), percent / 100).collect()
    assert len(result) == len(index_texts_by_id(rows))
    assert {row[0]: row[1:] for row in result} == _expected_clusters(
        index_texts_by_id(rows), percent
    )


def test_excerpt_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    """The excerpt is the pivot for the near-duplicates' prefix shingles but is too short to match them."""
    rng = random.Random(5)
    join_counts = []
    original_method = jaccard_join._SimilarityJoin.meetings

    def record_join_counts(join, probes, entries):
        pairs_df = original_method(join, probes, entries)
        join_counts.append((probes.count(), pairs_df.count()))
        return pairs_df

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "meetings", record_join_counts)
    words = [f"w{n}" for n in range(200)]
    excerpts = [" ".join(words[:104]), " ".join(words[100:])]
    rows = list(
        enumerate(
            [
                *(apply_random_edits(rng, " ".join(words), 1) for _ in range(300)),
                *excerpts,
            ]
        )
    )
    result = group_near_duplicates(frame(spark, rows)).collect()
    assert {row[0]: row[1:] for row in result} == _expected_clusters(
        index_texts_by_id(rows)
    )
    ((n_probes, n_pairs),) = join_counts
    assert n_probes >= 300 and n_pairs <= jaccard_join.CROWD_SETS * n_probes


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = _generate_near_threshold_rows(3)
    shingles = shingle_sets(index_texts_by_id(rows))
    pairs = find_similar_pairs(frame(spark, rows))
    representatives = {
        row.doc_id: row.representative for row in pairs.members.collect()
    }
    assert representatives == {
        i: min(j for j in shingles if shingles[j] == s) if s else i
        for i, s in shingles.items()
    }
    edges = pairs.links.collect()
    assert sorted(row[:2] for row in edges) == sorted(
        links({i: shingles[i] for i in representatives.values()})
    )
    for a, b, similarity in edges:
        assert similarity == pytest.approx(
            len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G"),
        (3, "q r s t u v w"),
        (4, "q r s t u v"),
    ]
    groups = group_near_duplicates(frame(spark, rows)).collect()
    assert sorted(map(tuple, groups)) == [(1, 4, 1), (2, 3, 1), (3, 3, 3), (4, 2, 4)]


@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), min_size=1))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = overlap_upper_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(500, 600)),
        (7, 7),
        (1000, 500),
    ]
    labels = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert labels == {node: label for node, label in expected.items() if node != label}


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(frame(spark, [])).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    expected = _expected_clusters(
        index_texts_by_id(read_table_rows(data_dir, "documents", "doc_id", "text"))
    )
    assert {
        row[0]: row[1:] for row in jaccard_components(spark, str(data_dir)).collect()
    } == expected
