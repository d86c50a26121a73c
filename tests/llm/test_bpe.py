"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
import struct
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apptrail.llm.batches import BATCH_ROWS
from apptrail.llm.bpe import SPLIT_PATTERN, ByteBpe, merge_piece, read_ranks
from apptrail.llm.reports import bpe_round_trip
from tests.llm.made_up_texts import frame, read_table_rows

RANKS = read_ranks()
ORACLE = tiktoken.Encoding(
    "oracle", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@settings(max_examples=500, deadline=None)
@given(st.text("aaeinst  \n\t\x1c\xa0é日😀'.=0", max_size=120))
def test_merges_match_tiktoken(text):
    pieces = regex.findall(SPLIT_PATTERN, text)
    assert [
        i for p in pieces for i in merge_piece(p.encode(), RANKS)
    ] == ORACLE.encode_ordinary(text)


def test_round_trip_handles_edge_cases_and_preserves_rows(spark):
    long_piece = "".join(random.Random(0).choices("etaoin", k=60_000))
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 5001,
        long_piece,
        "I'll  go\r\n\x00 😀",
        "x",
        "x",
    ]
    bpe = ByteBpe(spark, RANKS)
    encoded_df = frame(spark, [(None, text) for text in texts]).withColumn(
        "ids", bpe.encode(F.col("text"))
    )
    result = encoded_df.withColumn("decoded", bpe.decode(F.col("ids"))).collect()
    assert [row.text for row in result] == texts
    for row in result:
        assert row.ids == ORACLE.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert (
        frame(spark, []).select(bpe.decode(bpe.encode(F.col("text")))).collect() == []
    )


def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([64, 99_999],), ([-1],), ([None],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(ByteBpe(spark, RANKS).decode(F.col("ids"))).collect()
    assert [row[0] for row in decoded] == [None, None, None, b""]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe(spark, {b"a": 0})


def test_report_matches_tiktoken_on_sample_data(spark, sample_root):
    data_dir, expected = sample_root / "sf0.01", {}
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = ORACLE.encode_ordinary(text)
        digests = (
            sha256(b).hexdigest()
            for b in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected[doc_id] = len(ids), *digests
    assert {
        row[0]: row[1:] for row in bpe_round_trip(spark, str(data_dir)).collect()
    } == expected


def test_round_trip_uses_single_udf_pass_and_keeps_rows_aligned(spark):
    bpe = ByteBpe(spark, read_ranks())
    texts = [None, "", *(f"row {n} é" * (n % 7) for n in range(3 * BATCH_ROWS))]
    texts_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(1)
    round_trip_df = texts_df.select("text", bpe.round_trip(F.col("text")).alias("trip"))
    round_trip_df = round_trip_df.select("text", "trip.*")
    assert (
        round_trip_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    result = round_trip_df.withColumn("ids", bpe.encode(F.col("text"))).collect()
    assert [row.text for row in result] == texts
    for text, packed, decoded, ids in result:
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert decoded == (text or "").encode()
