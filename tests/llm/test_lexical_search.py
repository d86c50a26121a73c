"""Test ranked search against brute-force scoring of every document-item pair."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from apptrail.llm import lexical_search, term_bags
from apptrail.llm.lexical_search import group_equivalent_documents, search
from apptrail.llm.reports import BENCHMARK_SEARCH_SQL, benchmark_search
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    index_texts_by_id,
    frame,
    generate_text,
    generate_overlapping_docs,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("places", "block_bytes", "cells"), [(20, 10**6, 10**6), (3, 1500, 50)]
)
def test_rankings_match_brute_force_for_any_block_size(
    spark, monkeypatch, places, block_bytes, cells
):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(term_bags, "_CELLS_AT_ONCE", cells)
    rng = random.Random(places)
    # Two large equivalence classes with tied scores. Members have interleaved IDs and differ in non-query terms.
    tied_rows = [(1000 + n, f"{('Left', 'right')[n % 2]}, other{n}") for n in range(90)]
    rows = [
        *generate_overlapping_docs(seed=places),
        *tied_rows,
        *((2000 + n, generate_text(rng, 6, 9)) for n in range(200)),
    ]
    items = [(n, generate_text(rng, 8, 12)) for n in range(8)]
    items += [
        (20, "left_RIGHT"),
        (21, "É 日本語 one one"),
        (22, None),
        (23, "?!"),
        (24, "absent"),
    ]
    items += [items[0], (None, "w1"), (25, generate_text(rng, 300))]
    result = search(frame(spark, rows), frame(spark, items, ITEMS_SCHEMA), places)
    assert sorted(result.collect()) == brute_force.rank_documents(
        index_texts_by_id(rows), index_texts_by_id(items), places
    )


def test_hash_collisions_do_not_merge_equivalence_classes(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0))
    bags = [(n, 10, [0, 4], [1, 2]) for n in range(50, 0, -1)]
    bags += [(60, 10, [0, 4], [2, 1]), (61, 40, [0, 4], [1, 2]), (62, 10, [], [])]
    classes_df = group_equivalent_documents(
        spark.createDataFrame(bags, term_bags.BAGS_SCHEMA), 53, 560, places=3
    )
    assert sorted(row.members for row in classes_df.collect()) == [
        [1, 2, 3],
        [60],
        [61],
    ]
    assert "Partial" in classes_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "")]),
    ],
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, items):
    assert search(frame(spark, docs), frame(spark, items, ITEMS_SCHEMA)).collect() == []


def test_report_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir / name}.parquet'")
    result = benchmark_search(spark, str(data_dir))
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    expected = sorted(conn.sql(BENCHMARK_SEARCH_SQL).fetchall())
    assert expected and sorted(result.collect()) == expected
