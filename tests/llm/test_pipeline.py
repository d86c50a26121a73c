"""Test each pipeline stage on the output of the previous stage."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline
from apptrail.llm.corpus import read_corpus_table, stored
from apptrail.workspace import prepare_shared_folder
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMN_NAMES,
    index_texts_by_id,
    frame,
    generate_text,
    read_table_rows,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _collect_texts(docs) -> dict[int, str]:
    return index_texts_by_id(docs.select("doc_id", "text").collect())


def test_each_stage_produces_expected_output_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    stage_dfs = [read_corpus_table(spark, str(data_dir), "documents")]
    shared_dir = Path(prepare_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], str(data_dir)), name))
    new_dir_prefixes = {
        path.name.rpartition("-")[0]
        for path in set(shared_dir.iterdir()) - existing_paths
    }
    assert new_dir_prefixes == {
        "dropped-ids",
        "cut-texts",
        *dict(corpus_pipeline.STAGES),
    }
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, doc_deduped, substring_deduped, decontaminated = map(
        _collect_texts, stage_dfs[:-1]
    )

    labels = read_table_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    label_matches = [
        (doc_id in filtered) == bool(quality)
        for doc_id, quality, toxic in labels
        if not toxic
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
    shingles = brute_force.shingle_sets(filtered)
    assert set(doc_deduped) == set(
        brute_force.components(shingles, brute_force.links(shingles)).values()
    )
    expected = {
        doc_id: words
        for doc_id, words in brute_force.get_retained_words(doc_deduped, 20).items()
        if words
    }
    assert {
        doc_id: text.encode().split() for doc_id, text in substring_deduped.items()
    } == expected
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    items = [text for (text,) in read_table_rows(data_dir, "benchmark", "text")]
    assert 0.9 * len(substring_deduped) < len(decontaminated) < len(substring_deduped)
    assert not any(item in text for item in items for text in decontaminated.values())
    assert {
        row.doc_id for row in stage_dfs[-1].filter("n_tokens > 0").collect()
    } == set(decontaminated)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_root, name, stage
):
    long_text = generate_text(random.Random(0), 40_000)
    rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "s", 0),
        (None, "x", "en", "s", 1),
    ]
    rows += [
        (-4, long_text, "en", "s", 1),
        (-4, long_text, "en", "s", 1),
        (-3, long_text, None, "s", 1),
    ]
    data_dir = str(sample_root / "sf0.001")
    docs = frame(spark, rows, SCHEMA)
    result = stage(spark, docs, data_dir)
    expected_ids_by_stage = {
        "quality_classifier": [-4, -3],
        "jaccard_join": [-4, -2, -1],
        "substring_dedup": [-4, -2, -1],
    }
    assert sorted(row.doc_id for row in result.collect()) == expected_ids_by_stage.get(
        name, [-4, -3, -2, -1]
    )
    assert name == "bpe_encoding" or result.columns[5:] == list(
        CONFLICTING_COLUMN_NAMES
    )
    assert stage(spark, frame(spark, [], SCHEMA), data_dir).isEmpty()
