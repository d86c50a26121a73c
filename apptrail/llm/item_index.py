"""A sharded inverted index of test items, stored as flat arrays, and its distribution to tasks.

Shards are built on the executors and take about 56 bytes per word. An index of at most
``BROADCAST_BYTES`` is broadcast. A larger one is never collected to the driver: each task buffers
the word hashes of a batch of documents and streams the shards one at a time from shared storage.
Either way the corpus is read and tokenised once, and is not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.batches import ddl_to_arrow_schema, rows_to_arrow_table
from apptrail.llm.block_max_wand import InvertedIndex, build_index
from apptrail.llm.corpus import stored

BROADCAST_BYTES = 128 << 20
HELD_BYTES = 128 << 20

_BYTES_PER_BUFFERED_DOCUMENT = 200
_SHARDS_SCHEMA = (
    "stride long, width long, item_ids array<long>, bounds array<long>, words array<long>,"
    " terms array<long>, term_max array<double>, starts array<int>, items array<int>,"
    " weights array<double>, block_starts array<int>, blocks array<int>, block_max array<double>,"
    " n_bytes long"
)

# A document's id and the hashes of its words.
Document = tuple[int, np.ndarray]


class Shard(NamedTuple):
    """Items whose passages start every ``stride`` words and whose terms have ``width`` words."""

    stride: int
    width: int
    item_ids: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    inverted: InvertedIndex

    def item(self, number: int) -> tuple[int, list[int], list[int]]:
        """Return an item's id and the word hashes of its question and answer."""
        start, answer_start, stop = self.bounds[2 * number : 2 * number + 3]
        question = self.words[start:answer_start]
        answer = self.words[answer_start:stop]
        return int(self.item_ids[number]), question.tolist(), answer.tolist()


ShardScanner = Callable[[Iterable[Document]], Iterator[tuple[Document, Shard]]]


def build_distributed_index(items: DataFrame, n_shards: int) -> ShardScanner:
    """Index the items and return a function that pairs a task's documents with every shard.

    An item has a unique ``key``, ``item_id``, ``stride``, ``width``, the word hashes of its
    ``question`` and ``answer``, and its ``terms`` with their ``weights``.
    """
    items = items.withColumn("shard", F.pmod("key", F.lit(n_shards))).repartition(
        n_shards, "shard"
    )
    schema = ddl_to_arrow_schema(_SHARDS_SCHEMA)
    shards = items.groupBy("shard", "stride", "width").applyInArrow(
        lambda members: rows_to_arrow_table([_pack_shard(members)], schema),
        _SHARDS_SCHEMA,
    )
    shards = stored(shards, "item-index")
    if shards.agg(F.sum("n_bytes")).first()[0] > BROADCAST_BYTES:
        return partial(_scan_file_shards, shards.inputFiles(), HELD_BYTES)
    return partial(
        _scan_broadcast_shards,
        items.sparkSession.sparkContext.broadcast(shards.toArrow()),
    )


def _pack_shard(members: pa.Table) -> tuple:
    members = members.sort_by([("item_id", "ascending"), ("key", "ascending")])
    item_ids, questions, answers, terms, weights = (
        members[name].to_numpy()
        for name in ("item_id", "question", "answer", "terms", "weights")
    )
    segments = [segment for item in zip(questions, answers) for segment in item]
    bounds = np.cumsum([0, *map(len, segments)])
    arrays = item_ids, bounds, np.concatenate(segments), *build_index(terms, weights)
    shard_params = (members[name][0].as_py() for name in ("stride", "width"))
    return *shard_params, *arrays, sum(array.nbytes for array in arrays)


def _unpack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Yield shards whose arrays are zero-copy views of the Arrow buffers."""
    for batch in batches:
        for stride, width, *list_scalars, _ in zip(*batch.columns):
            item_ids, bounds, words, *index = (
                scalar.values.to_numpy() for scalar in list_scalars
            )
            shard_params = stride.as_py(), width.as_py()
            yield Shard(*shard_params, item_ids, bounds, words, InvertedIndex(*index))


def _scan_broadcast_shards(
    index: Broadcast, docs: Iterable[Document]
) -> Iterator[tuple[Document, Shard]]:
    shards = list(_unpack_shards(index.value.to_batches()))
    return ((doc, shard) for doc in docs for shard in shards)


def _scan_file_shards(
    uris: list[str], held_bytes: int, docs: Iterable[Document]
) -> Iterator[tuple[Document, Shard]]:
    for doc_batch in _batch_documents(docs, held_bytes):
        for filesystem, path in map(fs.FileSystem.from_uri, uris):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                for shard in _unpack_shards(
                    file.iter_batches(batch_size=1, use_threads=False)
                ):
                    yield from ((doc, shard) for doc in doc_batch)


def _batch_documents(
    docs: Iterable[Document], target_bytes: int
) -> Iterator[list[Document]]:
    batch, n_bytes = [], 0
    for doc_id, words in docs:
        batch.append((doc_id, words))
        n_bytes += words.nbytes + _BYTES_PER_BUFFERED_DOCUMENT
        if n_bytes >= target_bytes:
            yield batch
            batch.clear()
            n_bytes = 0
    if batch:
        yield batch
