"""Test stratified sharding: shard sizes, slot order, source distribution and determinism."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq

from apptrail.llm.reports import stratified_shards
from apptrail.llm.sharding import assign_stratified_shards, write_shards
from tests.llm.made_up_texts import frame, read_table_rows

SCHEMA = "doc_id long, text string, source string"


def _assert_shards_balanced(rows: list, n_shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert set(shard_sizes) <= set(range(n_shards))
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    )
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / n_shards) <= 3
            for shard in shard_sizes
        )


def test_shards_preserve_source_distribution_with_edge_case_rows(spark):
    rows = [(i, "text", "hot" if i % 3 == 0 else f"source{i % 7}") for i in range(3000)]
    rows += (
        [(None, None, None)] * 50 + [(1, "", "hot")] * 3 + [(5, "x" * 10**6, "alone")]
    )
    docs_df = frame(spark, rows, SCHEMA).selectExpr(
        "*", "map(1, 2) AS draw", "'old' AS shard"
    )
    result = assign_stratified_shards(docs_df, 24).collect()
    assert Counter(row[:3] for row in result) == Counter(rows)
    assert {(row.count("extra"), row.draw[1]) for row in result} == {(11, 2)}
    _assert_shards_balanced(result, 24)


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = frame(spark, [(i, "", f"s{i % 4}") for i in range(200)], SCHEMA)
    baseline = set(assign_stratified_shards(docs_df, 5).collect())
    assert baseline == set(
        assign_stratified_shards(docs_df.repartition(7), 5).collect()
    )
    assert baseline != set(assign_stratified_shards(docs_df, 5, seed=1).collect())


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    _assert_shards_balanced(
        assign_stratified_shards(
            frame(spark, [(i, "", "s") for i in range(5)], SCHEMA), 24
        ).collect(),
        24,
    )
    assert assign_stratified_shards(frame(spark, [], SCHEMA), 24).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_stratified_shards(
            frame(spark, [(i, "", "s") for i in range(90)], SCHEMA), 3
        ),
        f"{tmp_path}/out",
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
        ] == list(range(30))


def test_report_on_sample_data_is_correct_without_python_udfs(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    report_df = stratified_shards(spark, str(data_dir))
    result = report_df.collect()
    _assert_shards_balanced(result, 24)
    assert {row[:3] for row in result} == {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
