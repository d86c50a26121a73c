"""Byte-level BPE encoding and decoding, using a segment tree over pair ranks.

Text is pre-tokenized with a regex and each piece is merged independently, always at the leftmost
pair with the lowest rank. The root of the tree holds that pair and each merge updates three leaves,
so a piece of ``n`` bytes takes ``O(n log n)`` time. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from apptrail.llm.batches import BATCH_ROWS

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary is broadcast; the largest public ones take a few megabytes.
MAX_RANK_FILE_BYTES = 64 << 20
# Each worker caches the token ids of up to this many short pieces.
MAX_CACHED_PIECES = 700_000
MAX_CACHED_PIECE_CHARS = 40

_NO_PAIR = 1 << 62


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file (one base64 token and its id per line), by default from TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if os.path.getsize(path) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as rank_file:
        entries = filter(None, map(bytes.split, rank_file))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids.

    Leaf ``i`` of the tree holds the rank of the pair that starts at byte ``i``, with ``i`` in its
    low bits, so the minimum at the root is the leftmost pair with the lowest rank.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    index_bits = (size - 1).bit_length()
    n_leaves = 1 << index_bits
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    tree = [_NO_PAIR] * (2 * n_leaves)

    def update_leaf(start: int, end: int | None) -> None:
        """Set leaf ``start`` to the pair ending at ``end`` and update its ancestors' minima."""
        rank = get_rank(piece[start:end]) if end and end <= size else None
        node = n_leaves + start
        value = _NO_PAIR if rank is None else rank << index_bits | start
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    for start in range(size - 1):
        update_leaf(start, start + 2)
    while tree[1] != _NO_PAIR:
        start = tree[1] & (n_leaves - 1)
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        update_leaf(right_start, None)
        update_leaf(start, next_start[end])
        if start:
            update_leaf(prev_start[start], end)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class _PackedIdCache(dict):
    """Lazy cache mapping each piece to its token ids, packed as little-endian 32-bit integers."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            if len(self) >= MAX_CACHED_PIECES:
                # Frequent pieces tend to be cached early, so evict the newest entries.
                for _ in range(MAX_CACHED_PIECES // 8):
                    self.popitem()
            self[piece] = packed
        return packed


class ByteBpe:
    """Tokenizer column functions for one vocabulary. Rows and other columns are preserved.

    There are no special tokens: ``<|endoftext|>`` is encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._pattern = pattern
        # Workers reuse broadcast values across tasks, so the merge cache stored there persists too.
        self._shared: Broadcast = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(self, text: Column) -> Column:
        """Tokenize text of any length. Null is treated as empty; invalid UTF-8 becomes U+FFFD."""
        broadcast, pattern = self._shared, self._pattern

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_text = _make_encoder(broadcast, pattern)
            for texts in _slice_batches(batches):
                packed = [encode_text(text.as_py()) for text in texts]
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                yield pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(packed), "<i4")
                )

        return encode(_sanitize_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null list is treated as empty; an unknown id yields null."""
        broadcast = self._shared

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode_ids = _make_decoder(broadcast)
            for id_lists in _slice_batches(batches):
                rows = (
                    decode_ids(id_list.values.fill_null(-1).to_numpy())
                    for id_list in id_lists
                )
                yield pa.array(rows, pa.binary())

        return decode(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the text's ``packed_ids`` and the bytes ``decoded`` from them.

        The ids are little-endian unsigned 32-bit integers, as in a token file, and the text is
        handled as in ``encode``. Encoding and decoding share one Python worker: as separate steps
        they would need a worker each, and every reused worker would build its own merge cache.
        """
        broadcast, pattern = self._shared, self._pattern

        @F.arrow_udf("struct<packed_ids: binary, decoded: binary>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_text = _make_encoder(broadcast, pattern)
            decode_ids = _make_decoder(broadcast)
            for texts in _slice_batches(batches):
                packed = [encode_text(text.as_py()) for text in texts]
                decoded = [decode_ids(np.frombuffer(ids, "<i4")) for ids in packed]
                fields = [pa.array(values, pa.binary()) for values in (packed, decoded)]
                yield pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

        return round_trip(_sanitize_text(text))


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield small slices of each batch, since token ids can take four times the text's size."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _make_encoder(broadcast: Broadcast, pattern: str) -> Callable[[str], bytes]:
    """Return a function that encodes text as packed token ids."""
    get_ids = broadcast.value.setdefault(
        "merged", _PackedIdCache(broadcast.value["ranks"])
    ).__getitem__
    split = partial(regex.compile(pattern).findall, concurrent=False)
    return lambda text: b"".join(map(get_ids, split(text)))


def _make_decoder(broadcast: Broadcast) -> Callable[[np.ndarray], bytes | None]:
    """Return a function that decodes token ids to bytes, or to None if any id is unknown."""
    tokens_by_id = {rank: token for token, rank in broadcast.value["ranks"].items()}
    n_ids = max(tokens_by_id) + 1
    vocab = pa.array(chain(map(tokens_by_id.get, range(n_ids)), [None]), pa.binary())

    def decode_ids(ids: np.ndarray) -> bytes | None:
        tokens = vocab.take(np.where((ids < 0) | (ids > n_ids), n_ids, ids))
        if tokens.null_count:
            return None
        _, offsets, data = tokens.buffers()
        return data[: np.frombuffer(offsets, np.int32)[len(tokens)]].to_pybytes()

    return decode_ids
