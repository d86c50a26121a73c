"""The token file format: blocks of ids, shuffled into planes and compressed plane by plane.

Frequent tokens have small ids, so a block's high bits have far lower entropy than its low bits.
Grouping the same byte or bit of all ids into a plane lets zstandard encode each plane using its own
statistics. All numbers are little-endian::

    chunks          for each block of ids, its planes as zstandard frames, least significant first
    chunk index     uint64: the start offset of every frame, then the end offset of the last
    document index  int64: every doc_id, then the cumulative id count at each document's end
    footer          ids per block, bytes per id, bits per plane, chunk count, document count, magic
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
COMPRESSION_LEVEL = 1

_FOOTER_FORMAT = "<IHHQQ8s"


@dataclass(frozen=True)
class Layout:
    """Token file layout: ids per block, bytes per id, and bits of each id per plane (1 or 8)."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self) -> None:
        if (
            self.block_ids < 1
            or not 1 <= self.id_bytes <= 4
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"no token file has {self}")

    @property
    def n_planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def shuffled(self, ids: np.ndarray) -> np.ndarray:
        """Byte- or bit-shuffle a block of ids into a byte matrix with one row per plane."""
        if int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(f"id {ids.max()} does not fit into {self.id_bytes} bytes")
        planes = np.stack(
            [(ids >> 8 * byte).astype(np.uint8) for byte in range(self.id_bytes)]
        )
        if self.plane_bits == 8:
            return planes
        return np.stack(
            [np.packbits(plane & 1 << bit) for plane in planes for bit in range(8)]
        )

    def unshuffled(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, "<u4")
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=n_ids)
            ids |= values.astype("<u4") << plane_index * self.plane_bits
        return ids


def write_plane_file(
    out: pa.NativeFile,
    layout: Layout,
    doc_ids: np.ndarray,
    end_offsets: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Write concatenated token ``ids``, with ``end_offsets`` marking where each document ends."""
    compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_checksum=True)
    offsets = [0]
    block_starts = range(0, len(ids), layout.block_ids)
    for start in block_starts:
        for plane in layout.shuffled(ids[start : start + layout.block_ids]):
            offsets.append(offsets[-1] + out.write(compressor.compress(plane)))
    for index in (offsets, doc_ids, end_offsets):
        out.write(np.asarray(index, "<i8").tobytes())
    out.write(
        struct.pack(
            _FOOTER_FORMAT, *astuple(layout), len(block_starts), len(doc_ids), MAGIC
        )
    )


class PlaneFile:
    """A token file reader that loads the indexes eagerly and reads chunks on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a whole token file")
        *layout, n_chunks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._file, self.layout = file, Layout(*layout)
        n_offsets = n_chunks * self.layout.n_planes + 1
        n_bytes = 8 * (n_offsets + 2 * n_docs)
        indexes = np.frombuffer(file.read_at(n_bytes, footer_offset - n_bytes), "<i8")
        self._offsets, self.doc_ids, end_offsets = np.split(
            indexes, [n_offsets, n_offsets + n_docs]
        )
        # Document i spans the token positions [bounds[i], bounds[i + 1]).
        self.bounds = np.append(0, end_offsets)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the chunks that hold them."""
        block_size = self.layout.block_ids
        blocks = [
            self._block(i) for i in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        n_planes = self.layout.n_planes
        block_size = self.layout.block_ids
        offsets = self._offsets[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        chunk = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            zstandard.decompress(chunk[a:b]) for a, b in pairwise(offsets - offsets[0])
        ]
        return self.layout.unshuffled(
            planes, min(block_size, self.bounds[-1] - block_index * block_size)
        )
