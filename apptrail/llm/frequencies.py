"""Compute corpus-wide frequencies for the keys of each document.

A corpus has about as many shingles as words, so one row per shingle would be several times larger
than the text. Instead, documents are hash-partitioned into blocks of a few megabytes, and keys into
the same number of buckets:

1. each block counts its keys locally and sends the counts towards their buckets in packed rows;
2. each bucket sums the counts and responds with the keys that occur more than once;
3. the responses follow the reverse route and are cogrouped with each block's documents.

An all-to-all exchange between blocks and buckets would grow quadratically with the corpus, so rows
are routed through a butterfly network: a node sends at most ``FAN_OUT`` rows, and each hop resolves
one digit of the bucket id. Nodes combine equal keys before forwarding them, so even a key that
appears in every document reaches its bucket at most ``FAN_OUT`` times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.batches import ddl_to_arrow_schema, rows_of, rows_to_arrow_table
from apptrail.llm.corpus import ceil_div
from apptrail.llm.hashing import find_run_starts, mix_bits

BLOCK_BYTES = 4 << 20
# Keeps packed rows at roughly 16 KB or more, which amortizes the per-row overhead.
FAN_OUT = 256

CountLookup = Callable[[np.ndarray], np.ndarray]

_PACKED_SCHEMA = "sender long, receiver long, slots binary, counts binary"
_RESIDUE_BITS = 32
_COUNT_BYTES = 4
_MAX_COUNT = 2**31


def map_with_counts(
    docs: DataFrame,
    extract_keys: Callable[[bytes], np.ndarray],
    map_doc: Callable[[int, bytes, CountLookup], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``map_doc(doc_id, text, get_counts)`` over the output of ``corpus.documents``.

    ``get_counts(keys)`` returns how often ``extract_keys`` produced each of the document's 64-bit
    keys across the corpus. A key is shuffled as its bucket plus 32 bits, so about one key in
    several thousand collides with another. Counts are never underestimated, and equal keys always
    get equal counts.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks, hops = _plan_shuffle_hops(
        max(ceil_div(total_bytes, BLOCK_BYTES), 2 * parallelism)
    )
    first_hop = hops[0]
    output_schema = ddl_to_arrow_schema(schema)

    def count_block(block: pa.Table) -> pa.Table:
        keys = np.concatenate([extract_keys(text) for _, text, _ in rows_of(block)])
        slots = np.sort(_keys_to_slots(keys, n_blocks))
        starts = find_run_starts(slots)
        counts = np.diff(starts, append=len(slots))
        return first_hop.sent(block["block"][0].as_py(), slots[starts], counts)

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        get_totals = first_hop.lookup(responses)

        def get_counts(keys: np.ndarray) -> np.ndarray:
            return get_totals(_keys_to_slots(keys, n_blocks))

        rows = (
            row
            for id_, text, _ in rows_of(block)
            for row in map_doc(id_, text, get_counts)
        )
        return rows_to_arrow_table(rows, output_schema)

    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")
    blocks = docs.select("doc_id", "text", block).repartition("block").groupBy("block")
    responses = _count_repeated_keys(
        blocks.applyInArrow(count_block, _PACKED_SCHEMA), hops
    )
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(map_block, schema)


def _plan_shuffle_hops(min_nodes: int) -> tuple[int, list[_ShuffleHop]]:
    """Return the block count (also the bucket count) and the fewest hops from blocks to buckets."""
    n_hops = next(n for n in count(1) if FAN_OUT**n >= min_nodes)
    fan_out = next(n for n in count(1) if n**n_hops >= min_nodes)
    schema = ddl_to_arrow_schema(_PACKED_SCHEMA)
    return fan_out**n_hops, [
        _ShuffleHop(fan_out**hops_left, schema) for hops_left in reversed(range(n_hops))
    ]


def _count_repeated_keys(
    partial_counts: DataFrame, hops: list[_ShuffleHop]
) -> DataFrame:
    """Return the first hop's ``partial_counts`` filtered to repeated keys, with their totals."""
    hop, *next_hops = hops

    def sum_counts(rows: pa.Table) -> pa.Table:
        slots, counts = hop.entries(rows)
        _, key_indices = np.unique(slots, return_inverse=True)
        return hop.answered(rows, slots, np.bincount(key_indices, counts)[key_indices])

    def forward_counts(rows: pa.Table) -> pa.Table:
        slots, counts = hop.entries(rows)
        slots, key_indices = np.unique(slots, return_inverse=True)
        return next_hops[0].sent(
            rows["receiver"][0].as_py(), slots, np.bincount(key_indices, counts)
        )

    def propagate_totals(rows: pa.Table, responses: pa.Table) -> pa.Table:
        slots, _ = hop.entries(rows)
        return hop.answered(rows, slots, next_hops[0].lookup(responses)(slots))

    by_receiver = partial_counts.repartition("receiver").groupBy("receiver")
    if not next_hops:
        return by_receiver.applyInArrow(sum_counts, _PACKED_SCHEMA)
    responses = _count_repeated_keys(
        by_receiver.applyInArrow(forward_counts, _PACKED_SCHEMA), next_hops
    )
    return by_receiver.cogroup(responses.groupBy("sender")).applyInArrow(
        propagate_totals, _PACKED_SCHEMA
    )


class _ShuffleHop(NamedTuple):
    """Row encoding for one hop, after which each node holds the keys of ``span`` adjacent buckets.

    A receiver's id is the first of those buckets plus the trailing digits of the sender's id, so a
    row only needs to store each slot's offset from that bucket.
    """

    span: int
    schema: pa.Schema

    def sent(self, sender: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack a node's sorted, distinct slots and their counts into one row per receiver."""
        range_ids = slots // np.uint64(self.span << _RESIDUE_BITS)
        rows = (
            self._row(
                sender,
                int(range_ids[start]) * self.span + sender % self.span,
                slots[start:stop],
                counts[start:stop],
            )
            for start, stop in pairwise([*find_run_starts(range_ids), len(slots)])
        )
        return rows_to_arrow_table(rows, self.schema)

    def entries(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack and concatenate the slots and counts of all rows."""
        buckets = rows["receiver"].to_numpy().astype(np.uint64) // self.span * self.span
        offsets = _unpack(b"".join(rows["slots"].to_pylist()), self._slot_bytes())
        slots = (
            np.repeat(buckets << np.uint64(_RESIDUE_BITS), _count_entries(rows))
            + offsets
        )
        return slots, _unpack(
            b"".join(rows["counts"].to_pylist()), _COUNT_BYTES
        ).astype(np.int64)

    def answered(
        self, rows: pa.Table, slots: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        """Build response rows from the totals of all entries, keeping only totals above 1."""
        repeated = np.flatnonzero(totals > 1)
        indices_by_row = np.split(
            repeated, repeated.searchsorted(np.cumsum(_count_entries(rows))[:-1])
        )
        responses = (
            self._row(sender, receiver, slots[indices], totals[indices])
            for (sender, receiver), indices in zip(
                rows_of(rows.select(["sender", "receiver"])), indices_by_row
            )
            if len(indices)
        )
        return rows_to_arrow_table(responses, self.schema)

    def lookup(self, responses: pa.Table) -> CountLookup:
        """Build a slot-to-total lookup from the responses to one sender. Missing slots map to 1."""
        slots, totals = self.entries(responses.sort_by("receiver"))
        slots, totals = np.append(slots, np.uint64(2**64 - 1)), np.append(totals, 1)

        def get_totals(query_slots: np.ndarray) -> np.ndarray:
            indices = slots.searchsorted(query_slots)
            return np.where(slots[indices] == query_slots, totals[indices], 1)

        return get_totals

    def _row(
        self, sender: int, receiver: int, slots: np.ndarray, counts: np.ndarray
    ) -> tuple:
        offsets = slots - np.uint64(receiver // self.span * self.span << _RESIDUE_BITS)
        counts = np.minimum(counts, _MAX_COUNT)
        return (
            sender,
            receiver,
            _pack(offsets, self._slot_bytes()),
            _pack(counts, _COUNT_BYTES),
        )

    def _slot_bytes(self) -> int:
        return ceil_div(_RESIDUE_BITS + (self.span - 1).bit_length(), 8)


def _keys_to_slots(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each key to a slot with its bucket in the high 32 bits and its residue in the low 32."""
    keys = mix_bits(keys)
    shift = np.uint64(_RESIDUE_BITS)
    buckets = (keys >> shift) * np.uint64(n_buckets) >> shift
    return buckets << shift | keys & np.uint64(0xFFFFFFFF)


def _count_entries(rows: pa.Table) -> np.ndarray:
    """Return the number of entries in each packed row."""
    return np.array(
        [len(packed) // _COUNT_BYTES for packed in rows["counts"].to_pylist()], np.int64
    )


def _pack(values: np.ndarray, width: int) -> bytes:
    """Serialize the low ``width`` bytes of each value in little-endian order."""
    values_u64 = values.astype("<u8")
    return np.ndarray(len(values_u64), f"V{width}", values_u64, strides=8).tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    overlapping = np.ndarray(
        len(packed) // width, "<u8", packed + bytes(8), strides=width
    )
    return overlapping & np.uint64(256**width - 1)
