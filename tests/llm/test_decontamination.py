"""Test retrieval against exhaustive scoring, and leak detection on synthetic documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from math import log1p

import numpy as np
import pytest

from apptrail.llm import decontamination, item_index
from apptrail.llm.block_max_wand import build_index, find_candidate_queries, search
from apptrail.llm.decontamination import (
    BM25_B,
    BM25_K1,
    LeakRules,
    detect_contamination,
    find_leaks,
    tokenize_words,
)
from apptrail.llm.reports import benchmark_contamination
from tests.llm.made_up_texts import (
    apply_random_edits,
    frame,
    generate_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_retrieval_returns_all_items_above_the_threshold(threshold):
    rng = random.Random(0)
    items = [
        {term: rng.random() / 4 for term in rng.sample(range(60), 8)}
        for _ in range(150)
    ]
    index = build_index(
        [list(item) for item in items], [list(item.values()) for item in items]
    )
    for _ in range(100):
        query = rng.sample(range(60), rng.randrange(1, 30))
        scores = {
            n: sum(item.get(term, 0) for term in query) for n, item in enumerate(items)
        }
        expected = {n: score for n, score in scores.items() if score >= threshold}
        terms = index.terms.searchsorted(query)
        assert dict(search(index, terms.tolist(), threshold)) == pytest.approx(expected)
        assert (
            find_candidate_queries(index, np.zeros(len(terms), int), terms, threshold)
            or not expected
        )


@pytest.mark.parametrize("shard_words", [10**6, 300])
def test_detects_injected_items_at_any_position(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, rng.randrange(20, 60)), generate_text(rng, 6))
        for n in range(20)
    ]
    contaminated_docs = {}
    for doc_id in range(140):
        _, question, answer = items[doc_id % 20]
        variants = (
            f"{question} {answer}",
            question.upper().replace(" ", ",\n"),
            f"{apply_random_edits(rng, question, 2)} “{answer}”",
        )
        contaminated_docs[doc_id] = (
            f"{generate_text(rng, doc_id)} {variants[doc_id % 3]} {generate_text(rng, doc_id % 5 * 40)}"
        )
    contaminated_docs[160] = f"{generate_text(rng, 30_000)} {items[0][1]}"
    partial_mentions = " ".join(
        f"{' '.join(question.split()[:6])} {answer}" for _, question, answer in items
    )
    clean_texts = [
        None,
        "",
        generate_text(rng, 5000),
        partial_mentions,
        " ".join(sorted(items[0][1].split())),
        "short too",
    ]
    rows = [
        *contaminated_docs.items(),
        *enumerate(clean_texts, 200),
        (0, contaminated_docs[0]),
        (None, contaminated_docs[0]),
    ]
    edge_case_items = [items[0], (50, None, None), (51, "too short", None)]
    result = detect_contamination(
        frame(spark, rows), frame(spark, items + edge_case_items, ITEMS_SCHEMA)
    ).collect()
    assert sorted((row.doc_id, row.contaminated, row.item_ids) for row in result) == [
        *((doc_id, True, [doc_id % 20]) for doc_id in contaminated_docs),
        *((doc_id, False, []) for doc_id in range(200, 200 + len(clean_texts))),
    ]


def _bm25_shares(texts: list[str]) -> list[dict]:
    """Return each item's bigram weights, normalized by the item's BM25 score against itself."""
    bags = [Counter(pairwise(tokenize_words(text))) for text in texts]
    doc_freq = Counter(bigram for bag in bags for bigram in bag)
    mean_length = sum(bag.total() + 1 for bag in bags) / len(bags)
    weights = []
    for bag in bags:
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * (bag.total() + 1) / mean_length)
        idf = {
            bigram: log1p(
                (len(bags) - doc_freq[bigram] + 0.5) / (doc_freq[bigram] + 0.5)
            )
            for bigram in bag
        }
        scores = {
            bigram: idf[bigram] * tf * (BM25_K1 + 1) / (tf + length_norm)
            for bigram, tf in bag.items()
        }
        weights.append(
            {bigram: score / sum(scores.values()) for bigram, score in scores.items()}
        )
    return weights


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_sharded_scoring_uses_one_pass_and_matches_reference_bm25(
    spark, monkeypatch, capsys, is_broadcast
):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 150)
    if not is_broadcast:
        monkeypatch.setattr(item_index, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(item_index, "HELD_BYTES", 1500)
        monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    rng = random.Random(5)
    items, texts = (
        [
            " ".join(rng.choices("abcdefghijkl", k=rng.randrange(10, word_limit)))
            for _ in range(30)
        ]
        for word_limit in (40, 128)
    )
    scores = {
        (doc_id, item_id): sum(
            weights.get(bigram, 0) for bigram in set(pairwise(tokenize_words(text)))
        )
        for item_id, weights in enumerate(_bm25_shares(items))
        for doc_id, text in enumerate(texts)
    }
    rules = LeakRules(question_overlap=0)
    expected = {
        pair: score for pair, score in scores.items() if score >= rules.min_score
    }
    items_df = frame(
        spark, [(n, text, None) for n, text in enumerate(items)], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(frame(spark, list(enumerate(texts))), items_df, rules)
    leaks_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    rows = leaks_df.collect()
    assert 0 < len(rows) == len(expected) < len(scores)
    assert {(row.doc_id, row.item_id): row.score for row in rows} == pytest.approx(
        expected
    )


def test_short_items_require_a_full_match(spark):
    items = [(1, "What is the capital of Australia?", "Canberra"), (2, None, "xyzzy")]
    filler = generate_text(random.Random(3), 125)
    texts = [
        f"{filler} what is the capital of Australia? Canberra. {filler}",
        "What is the capital of Australia? Not Canberra",
        f"{filler} {filler} XYZZY",
    ]
    leaks = find_leaks(
        frame(spark, list(enumerate(texts))), frame(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert {(row.doc_id, row.item_id) for row in leaks} == {(0, 1), (2, 2)}


def test_long_item_does_not_widen_match_window_of_other_items(spark):
    rng = random.Random(4)
    question = generate_text(rng, 40).split()
    long_item = generate_text(rng, 1500)
    split_question_text = " ".join(
        [*question[:20], generate_text(rng, 600), *question[20:]]
    )
    docs_df = frame(
        spark,
        [(1, split_question_text), (2, f"{generate_text(rng, 3000)} {long_item}")],
    )
    items_df = frame(
        spark, [(1, " ".join(question), None), (2, long_item, None)], ITEMS_SCHEMA
    )
    assert {
        (row.doc_id, row.item_id) for row in find_leaks(docs_df, items_df).collect()
    } == {(2, 2)}


def test_detects_items_with_null_id_and_question(spark):
    text = generate_text(random.Random(2), 30)
    (leak,) = find_leaks(
        frame(spark, [(1, text)]), frame(spark, [(None, None, text)], ITEMS_SCHEMA)
    ).collect()
    assert tuple(leak) == (1, -1, 0, 30, pytest.approx(1), None, 1.0)


def test_empty_tables(spark):
    assert detect_contamination(
        frame(spark, []), frame(spark, [(1, "a b c d e f g h", "i")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        not detect_contamination(
            frame(spark, [(1, "text")]), frame(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_report_flags_documents_containing_a_benchmark_item(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    items = [
        b" ".join(tokenize_words(text))
        for (text,) in read_table_rows(data_dir, "benchmark", "text")
    ]
    docs = {
        doc_id: b" ".join(tokenize_words(text))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    flagged = (
        benchmark_contamination(spark, str(data_dir)).filter("contaminated").collect()
    )
    assert {row.doc_id for row in flagged} == {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
