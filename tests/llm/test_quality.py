"""Test the co-trained classifier on held-out labels and synthetic edge cases."""

from __future__ import annotations

import random

import pytest

from apptrail.llm import quality
from apptrail.llm.corpus import read_corpus_table
from apptrail.llm.quality import CoTrainingConfig, score_quality
from apptrail.llm.quality_views import views, hash_word_features
from apptrail.llm.reports import labelled_faults
from tests.llm.made_up_texts import frame, generate_text

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
FAULTS_SCHEMA = "doc_id long, junk boolean"


def test_accuracy_and_calibration_on_held_out_labels(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels_df = labelled_faults(spark, data_dir)
    scores_df = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        labels_df.where("doc_id % 3 > 0"),
    )
    held_out = scores_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (
        (held_out.low_quality_probability > 0.5) == held_out.low_quality
    ).mean() > 0.98
    assert (
        abs(held_out.low_quality_probability.mean() - held_out.low_quality.mean())
        < 0.02
    )
    assert (held_out.toxic_probability[held_out.toxic] > 0.5).mean() > 0.8
    assert held_out.keep[~held_out.low_quality & ~held_out.toxic].mean() > 0.98


def test_co_training_adds_pseudo_labels_and_scores_edge_case_rows(spark, monkeypatch):
    rng, train_sizes = random.Random(0), []
    original_fit = quality.fit_logistic
    monkeypatch.setattr(
        quality,
        "fit_logistic",
        lambda x, y: train_sizes.append(len(y)) or original_fit(x, y),
    )
    rows = [
        (
            n,
            (
                "$$$ buy " * rng.randrange(30, 90)
                if n % 4 == 0
                else generate_text(rng, rng.randrange(40, 200))
            ),
            "s",
            None,
        )
        for n in range(600)
    ]
    edge_case_rows = [
        (700, None, None, None),
        (701, " ", "s", "en"),
        (None, "x", "s", "en"),
        rows[1],
    ]
    edge_case_rows.append((702, generate_text(rng, 50_000), "new", "xx"))
    labels = [(n, n % 4 == 0) for n in range(300)] + [
        (0, False),
        (301, None),
        (None, True),
        (999, True),
    ]
    labels_df = spark.createDataFrame(labels, FAULTS_SCHEMA)
    result = score_quality(
        frame(spark, rows + edge_case_rows, DOCS_SCHEMA),
        labels_df,
        CoTrainingConfig(max_labelled=200),
    ).collect()
    keep_by_id = {row.doc_id: row.keep for row in result}
    assert len(result) == 603 and all(0 <= row.junk_probability <= 1 for row in result)
    assert [keep_by_id[n] for n in (*range(600), 700, 701)] == [
        n % 4 > 0 for n in range(600)
    ] + [False, False]
    assert (
        train_sizes[0] == train_sizes[1] <= 200
        and min(train_sizes[-2:]) > train_sizes[0]
    )


def test_co_training_with_few_labels_detects_unlabelled_junk_type(spark):
    """Only symbol junk is labelled. Numeric junk appears in the same source and in good sources."""
    rng = random.Random(2)

    def generate_document(kind: str) -> str:
        words = generate_text(rng, rng.randrange(60, 120)).split()
        transforms = {
            "good": str,
            "symbols": "$#{}".format,
            "numbers": lambda _: rng.randrange(10**5),
        }
        return " ".join(str(transforms[kind](word)) for word in words)

    labelled = [("symbols", "farm"), ("good", "press")] * 20
    unlabelled = [("numbers", "farm"), ("good", "press")] * 150 + [
        ("numbers", "press")
    ] * 20
    doc_specs = labelled + unlabelled
    rows = [
        (n, generate_document(kind), source, "en")
        for n, (kind, source) in enumerate(doc_specs)
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2 == 0) for n in range(len(labelled))], FAULTS_SCHEMA
    )

    def count_misclassified(rounds: int) -> int:
        config = CoTrainingConfig(rounds=rounds, growth=2, confidence=0.9)
        scores = score_quality(
            frame(spark, rows, DOCS_SCHEMA), labels_df, config
        ).collect()
        return sum(row.keep != (doc_specs[row.doc_id][0] == "good") for row in scores)

    assert count_misclassified(rounds=3) < count_misclassified(rounds=0)


def test_content_and_metadata_views_are_independent():
    def extract_features(text: bytes, source: str) -> tuple:
        return next(views(1, text, source, "en", []))[2:]

    content, metadata = extract_features(b"some plain words\nand more", "a")
    assert extract_features(b"$$$$$$$$$$$$$$$$\n12345678", "a")[1] == metadata
    assert extract_features(b"some plain words\nand more", "b")[0] == content


def test_learns_all_cue_words_for_a_label(spark):
    slang = " ".join(f"slang{n}" for n in range(2500))
    rng = random.Random(1)
    rows = [(n, f"{generate_text(rng, 5)} {slang * (n < 20)}") for n in range(80)]
    labels_df = spark.range(80).selectExpr(
        "id AS doc_id", "double(id < 20) AS fault_0", "false AS held_out"
    )
    (cue_words,) = quality._learn_cue_words(
        quality._prepare_documents(frame(spark, rows)), labels_df, 1
    )
    assert cue_words.keys() == hash_word_features(slang.encode().split())


@pytest.mark.parametrize("labels", [[], [(1, True)]])
def test_keeps_all_documents_when_a_class_has_no_examples(spark, labels):
    result = score_quality(
        frame(spark, [(1, "some text")]), spark.createDataFrame(labels, FAULTS_SCHEMA)
    )
    assert list(map(tuple, result.collect())) == [(1, 0.0, True)]


def test_empty_input_returns_no_rows(spark):
    assert score_quality(
        frame(spark, [], DOCS_SCHEMA), spark.createDataFrame([(1, True)], FAULTS_SCHEMA)
    ).isEmpty()
