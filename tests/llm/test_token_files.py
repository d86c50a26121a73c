"""Test that token files contain exactly the IDs produced by tokenizing each full text."""

from __future__ import annotations

import os
import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from apptrail.llm import token_ids
from apptrail.llm.plane_format import Layout, PlaneFile, write_plane_file
from apptrail.llm.reports import token_file_round_trip
from apptrail.llm.token_files import read_token_files, write_token_files
from apptrail.llm.token_ids import BatchEncoder
from tests.llm.made_up_texts import (
    index_texts_by_id,
    frame,
    generate_text,
    read_table_rows,
    generate_overlapping_docs,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
# Synthetic fragments for which splitting the text on whitespace could change the token IDs.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ́Σσİ1'.,\x00😀",
    "s",
    "ll",
    "e",
    "<|endoftext|>",
]


def _tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _expected_token_rows(
    docs: dict[int, str], tokenizer_name: str, end_id: int = 2
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(_tokenizer_file(tokenizer_name))
    rows = []
    offset = 0
    encodings = tokenizer.encode_batch(list(docs.values()), add_special_tokens=False)
    for doc_id, encoding in zip(docs, encodings):
        ids = np.array([*encoding.ids, end_id], "<u4")
        rows.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    return rows


def _serialize_token_ids(ids: np.ndarray, layout: Layout) -> bytes:
    sink = pa.BufferOutputStream()
    write_plane_file(sink, layout, np.array([7]), np.array([len(ids)]), ids)
    return sink.getvalue().to_pybytes()


@pytest.fixture(scope="module")
def word_encoders() -> tuple[BatchEncoder, Tokenizer]:
    tokenizer_json = Path(_tokenizer_file(WORD_BPE)).read_text(encoding="utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoders, texts):
    encoder, tokenizer = word_encoders
    ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder.is_word_by_word
    assert [text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(word_encoders, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 2000)
    (encoder, tokenizer), rng = word_encoders, random.Random(0)
    for text in (generate_text(rng, 40, 200) for _ in range(20)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
        assert encoder._words.nbytes < 2000


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
def test_token_id_ranges_round_trip(plane_bits, id_bytes):
    ids = np.random.default_rng(0).integers(0, 256**id_bytes, 100, np.uint32)
    reader = PlaneFile(
        pa.BufferReader(_serialize_token_ids(ids, Layout(13, id_bytes, plane_bits)))
    )
    for start, stop in [(0, 100), (0, 0), (12, 14), (13, 26), (99, 100), (40, 40)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_shuffle_transposes_ids_into_byte_and_bit_planes():
    ids = np.array([0x0102, 0x0304, 0x0507], np.uint32)
    assert Layout(8, 2, 8).shuffled(ids).tolist() == [[2, 4, 7], [1, 3, 5]]
    assert Layout(8, 2, 1).shuffled(ids)[:3, 0].tolist() == [
        0b00100000,
        0b10100000,
        0b01100000,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        Layout(8, 1, 8).shuffled(ids)


def test_corruption_is_detected_and_isolated_to_its_chunk():
    ids = np.random.default_rng(0).integers(0, 2**16, 300, np.uint32)
    content = bytearray(_serialize_token_ids(ids, Layout(100, 2, 8)))
    # Simulate corruption: flip one bit in the first chunk, then truncate the last byte.
    content[50] ^= 1
    reader = PlaneFile(pa.BufferReader(bytes(content)))
    assert reader.ids(100, 300).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="whole"):
        PlaneFile(pa.BufferReader(bytes(content[:-1])))


@pytest.mark.parametrize(
    ("name", "plane_bits", "end_id"), [(WORD_BPE, 8, 2), (BYTE_BPE, 1, 70_000)]
)
def test_token_files_round_trip_all_documents_in_order(
    spark, many_slices, tmp_path, name, plane_bits, end_id
):
    rows = generate_overlapping_docs(seed=11)
    output_dir = tmp_path / "token files"
    manifest = (
        write_token_files(
            frame(spark, rows),
            str(output_dir),
            _tokenizer_file(name),
            end_id,
            plane_bits,
            1000,
            3000,
        )
        .orderBy("file")
        .collect()
    )
    expected = _expected_token_rows(index_texts_by_id(rows), name, end_id)
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected

    assert len(manifest) > 8
    assert [(row.file, row.n_bytes) for row in manifest] == [
        (file.name, file.stat().st_size) for file in sorted(output_dir.glob("*.planes"))
    ]
    assert [row.start for row in manifest[1:]] == [
        row.start + row.n_ids for row in manifest[:-1]
    ]
    filtered_df = read_token_files(spark, str(output_dir), 3, 100)
    assert sorted(filtered_df.collect()) == [
        row for row in expected if 3 <= row[0] <= 100
    ]


def test_empty_input_writes_no_files_and_output_is_never_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(frame(spark, []), output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, [(1, "late")]), output_dir)
    assert read_token_files(spark, output_dir).collect() == []


def test_report_matches_reference_tokenizer_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    expected = _expected_token_rows(
        index_texts_by_id(read_table_rows(data_dir, "documents", "doc_id", "text")),
        WORD_BPE,
    )
    assert sorted(token_file_round_trip(spark, str(data_dir)).collect()) == [
        (*metadata, crc32(ids)) for *metadata, ids in expected
    ]
