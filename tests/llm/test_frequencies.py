"""Test corpus-wide key counts against a Counter, with single-hop and multi-hop shuffles."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from apptrail.llm import frequencies
from apptrail.llm.corpus import documents
from tests.llm.made_up_texts import frame


def _collect_counts(spark, rows: list[tuple]) -> list[tuple]:
    def extract_keys(text: bytes) -> np.ndarray:
        return np.array([int(word) for word in text.split()], np.uint64)

    def emit_count_rows(doc_id: int, text: bytes, lookup_counts):
        keys = extract_keys(text)
        return (
            (doc_id, key, n)
            for key, n in zip(keys.tolist(), lookup_counts(keys).tolist())
        )

    docs_df = documents(frame(spark, rows))
    schema = "doc_id long, key long, n long"
    return sorted(
        map(
            tuple,
            frequencies.map_with_counts(
                docs_df, extract_keys, emit_count_rows, schema
            ).collect(),
        )
    )


@pytest.mark.parametrize("fan_out", [256, 8, 4])
def test_counts_match_corpus_totals(spark, monkeypatch, fan_out):
    monkeypatch.setattr(frequencies, "FAN_OUT", fan_out)
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 300)
    rng = random.Random(fan_out)
    keys_by_doc = {
        n: [7, *rng.choices(range(3000), k=rng.randrange(20))] for n in range(300)
    }
    rows = [(n, " ".join(map(str, keys))) for n, keys in keys_by_doc.items()] + [
        (300, None),
        (301, ""),
    ]
    totals = Counter(key for keys in keys_by_doc.values() for key in keys)
    assert _collect_counts(spark, rows) == sorted(
        (n, k, totals[k]) for n in keys_by_doc for k in keys_by_doc[n]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "5"), (2, "6")]])
def test_multi_hop_shuffle_handles_input_without_repeated_keys(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(frequencies, "FAN_OUT", 4)
    assert _collect_counts(spark, rows) == [
        (n, int(text), 1) for n, text in rows if text
    ]


@pytest.mark.parametrize("n_blocks", [16, 1000, 25_000_000])
def test_node_fan_out_is_bounded_for_any_corpus_size(spark, n_blocks):
    n_nodes, hops = frequencies._plan_shuffle_hops(n_blocks)
    assert n_blocks <= n_nodes < 1.2 * n_blocks
    node = n_nodes - 1
    slots = np.unique(
        frequencies._keys_to_slots(np.arange(200_000, dtype=np.uint64), n_nodes)
    )
    for hop in hops:
        messages = hop.sent(node, slots, np.ones(len(slots)))
        assert messages.num_rows <= frequencies.FAN_OUT and np.array_equal(
            hop.entries(messages)[0], slots
        )
        last_message = messages.slice(messages.num_rows - 1)
        node, (slots, _) = last_message["receiver"][0].as_py(), hop.entries(
            last_message
        )
    assert set((slots >> np.uint64(32)).tolist()) == {node}


@given(st.integers(4, 8), st.lists(st.integers(0, 2**64 - 1)))
def test_packing_keeps_the_low_bytes(width, values):
    packed = frequencies._pack(np.array(values, np.uint64), width)
    assert frequencies._unpack(packed, width).tolist() == [
        value % 256**width for value in values
    ]
