"""Store a corpus as a single token id stream in compressed plane files (see ``plane_format``).

Documents are range-partitioned by id, and each task encodes its partition and writes its own files,
so token ids are never shuffled. Files are named after their first and last document, and writes are
idempotent across task attempts. The folder's ``manifest`` lists each file with its offset in the
stream.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apptrail.folders import Folder
from apptrail.llm.batches import split_batches_by_text_bytes, rows_of, slices
from apptrail.llm.corpus import ceil_div, documents, stored
from apptrail.llm.plane_format import Layout, PlaneFile, write_plane_file
from apptrail.llm.token_ids import BatchEncoder
from apptrail.operators.timeline import Timeline
from apptrail.task_files import get_subtree_filesystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 23

_TEXT_BYTES_PER_BATCH = 8 << 20
_IDS_PER_READ = 1 << 20
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, start long, n_ids long, n_bytes long"
_WRITTEN_FILES_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_ids long, n_bytes long, task long"


class _EncodedDocuments(NamedTuple):
    """Consecutive documents with their token counts and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    plane_bits: int = 8,
    block_ids: int = BLOCK_IDS,
    file_ids: int = FILE_IDS,
) -> DataFrame:
    """Write each document's token ids and ``end_id`` in ``doc_id`` order, and return the manifest.

    ``folder`` must not exist and is published atomically. The default tokenizer is loaded from
    ``TOKENIZER_DIR``, and encoding adds no special tokens. Files roll over at the first document
    boundary at or after ``file_ids`` tokens, so texts may be of any length. Null, empty and blank
    texts produce only ``end_id``, invalid UTF-8 is replaced with U+FFFD, and empty input produces
    no token files. Document ids and other columns are handled by ``corpus.documents``.
    """
    spark = docs.sparkSession
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = tokenizer_path.read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    layout = Layout(block_ids, ceil_div(max_token_id.bit_length(), 8), plane_bits)
    texts = documents(docs).selectExpr(
        "doc_id", "make_valid_utf8(string(text)) AS text"
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with Folder(spark, folder).publishing() as staging:
        write_partition = partial(
            _write_range,
            tokenizer=spark.sparkContext.broadcast({"definition": definition}),
            end_id=end_id,
            layout=layout,
            file_ids=file_ids,
            uri=staging.uri,
        )
        files = stored(
            sorted_texts.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA),
            "token-files",
        )
        timeline = Timeline.in_blocks(files, [], ["first_doc_id"], F.col("task"))
        files = timeline.with_running(stop=("sum", "n_ids")).rows
        files.selectExpr(
            "file",
            "first_doc_id",
            "last_doc_id",
            "stop - n_ids AS start",
            "n_ids",
            "n_bytes",
        ).write.parquet(f"{staging.path}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's document id range, ``start`` offset in the token stream, and size."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, optionally for a document range.

    Token ids are packed as little-endian unsigned 32-bit integers for zero-copy access from NumPy.
    The manifest is used to prune files, and each file's index to select the chunks to read.
    """
    files = read_manifest(spark, folder).filter(
        (F.col("last_doc_id") >= first_doc_id) & (F.col("first_doc_id") <= last_doc_id)
    )
    files = files.select("file", "start").repartition(max(1, files.count()))
    read_partition = partial(
        _read_files, uri=Folder(spark, folder).uri, first=first_doc_id, last=last_doc_id
    )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _write_range(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    layout: Layout,
    file_ids: int,
    uri: str,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = BatchEncoder(tokenizer.value["definition"])
    fs = get_subtree_filesystem(uri)
    for docs in _group_into_files(
        _encoded(batches, tokenizer.value["encoder"], end_id), file_ids
    ):
        first_doc_id = int(docs.doc_ids[0])
        last_doc_id = int(docs.doc_ids[-1])
        name = f"{first_doc_id + 2**63:016x}-{last_doc_id + 2**63:016x}.planes"
        temp_name = f"_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_name) as out:
            write_plane_file(
                out, layout, docs.doc_ids, np.cumsum(docs.lengths), docs.ids
            )
            sizes = {"n_ids": len(docs.ids), "n_bytes": out.tell()}
        fs.move(temp_name, name)
        entry = {
            "file": name,
            "first_doc_id": first_doc_id,
            "last_doc_id": last_doc_id,
            **sizes,
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"task": TaskContext.get().partitionId()}]
        )


def _encoded(
    batches: Iterable[pa.RecordBatch], encoder: BatchEncoder, end_id: int
) -> Iterator[_EncodedDocuments]:
    for batch in split_batches_by_text_bytes(batches, _TEXT_BYTES_PER_BATCH):
        token_ids, end_offsets = encoder.encode(batch["text"].cast(pa.string()))
        lengths = np.diff(end_offsets, prepend=0) + 1
        yield _EncodedDocuments(
            batch["doc_id"].to_numpy(),
            lengths,
            np.insert(token_ids, end_offsets, end_id),
        )


def _group_into_files(
    encoded_batches: Iterable[_EncodedDocuments], file_ids: int
) -> Iterator[_EncodedDocuments]:
    """Regroup documents into files. File boundaries do not depend on how the rows were batched."""
    buffer, remaining = [], file_ids
    for doc_ids, lengths, token_ids in encoded_batches:
        while len(token_ids) >= remaining:
            end_offsets = np.cumsum(lengths)
            n_docs = end_offsets.searchsorted(remaining) + 1
            buffer.append(
                (
                    doc_ids[:n_docs],
                    lengths[:n_docs],
                    token_ids[: end_offsets[n_docs - 1]],
                )
            )
            yield _EncodedDocuments(*map(np.concatenate, zip(*buffer)))
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[end_offsets[n_docs - 1] :]
            buffer, remaining = [], file_ids
        if len(token_ids):
            buffer.append((doc_ids, lengths, token_ids))
            remaining -= len(token_ids)
    if buffer:
        yield _EncodedDocuments(*map(np.concatenate, zip(*buffer)))


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, first: int, last: int
) -> Iterator[pa.RecordBatch]:
    fs = get_subtree_filesystem(uri)
    for name, file_start in (row for batch in batches for row in rows_of(batch)):
        with fs.open_input_file(name) as source:
            plane_file = PlaneFile(source)
            low, high = plane_file.doc_ids.searchsorted(
                first
            ), plane_file.doc_ids.searchsorted(last, "right")
            doc_ids, bounds = (
                plane_file.doc_ids[low:high],
                plane_file.bounds[low : high + 1],
            )
            for start, stop in slices(np.diff(bounds), _IDS_PER_READ):
                batch_bounds = bounds[start : stop + 1]
                offsets = pa.py_buffer(
                    (4 * (batch_bounds - batch_bounds[0])).astype(np.int32)
                )
                buffers = [
                    None,
                    offsets,
                    pa.py_buffer(plane_file.ids(batch_bounds[0], batch_bounds[-1])),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": file_start + batch_bounds[:-1],
                        "n_tokens": np.diff(batch_bounds),
                        "token_ids": pa.Array.from_buffers(
                            pa.binary(), stop - start, buffers
                        ),
                    }
                )
