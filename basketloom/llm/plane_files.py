"""File format for token store shards.

A shard's token ids are split into fixed-size chunks. Each chunk is transposed into planes, where plane `k` holds
the `k`-th byte or bit of every id. High-order planes are far more compressible than low-order ones, so each plane is
compressed as a separate Zstandard frame. All numbers are little-endian. File layout:

    frames           in chunk order, least significant plane first
    chunk index      start offset of each frame, followed by the end offset of the last (uint64)
    document table   id (int64), id validity flag (uint8) and token count (int64) per document
    footer           see `FOOTER`
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from basketloom.llm.ragged import ID_TYPE

MAGIC = b"IDPLANE1"
# Bits per id, bits per plane, ids per chunk, token count, document count, chunk index offset, magic bytes.
FOOTER = struct.Struct("<BBIQQQ8s")
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout for token ids: `id_bits` bits per id, 8-bit or 1-bit planes, and `chunk_ids` ids per chunk."""

    id_bits: int = 16
    plane_bits: int = 8
    chunk_ids: int = 2**16

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.chunk_ids < 1
        ):
            raise ValueError(f"impossible layout: {self}")

    @property
    def planes(self) -> int:
        return -(-self.id_bits // self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        if int(ids.max()) >> self.id_bits:
            raise ValueError(f"id {ids.max()} needs more than {self.id_bits} bits")
        planes = [
            (ids >> self.plane_bits * plane_idx).astype(np.uint8)
            for plane_idx in range(self.planes)
        ]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        ids = np.zeros(count, ID_TYPE)
        for plane_idx, plane in enumerate(planes):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype(ID_TYPE) << self.plane_bits * plane_idx
        return ids


class ShardWriter:
    """Streams documents to a shard file, buffering only the partial chunk, the chunk index and the document table."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int):
        self.n_ids = self.n_documents = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.zeros(0, ID_TYPE)
        self._frame_offsets = [0]
        self._documents: list[bytes] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)]
        self._documents.append(np.rec.fromarrays(columns, dtype=DOCUMENT).tobytes())
        self.n_ids, self.n_documents = self.n_ids + len(ids), self.n_documents + len(
            doc_ids
        )
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(
            np.array(self._frame_offsets, "<u8").tobytes() + b"".join(self._documents)
        )
        layout = (self._layout.id_bits, self._layout.plane_bits, self._layout.chunk_ids)
        self._stream.write(
            FOOTER.pack(
                *layout, self.n_ids, self.n_documents, self._frame_offsets[-1], MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._frame_offsets.append(
                self._frame_offsets[-1]
                + self._stream.write(self._compressor.compress(plane))
            )


class ShardReader:
    """Random-access shard reader that fetches only the required chunks. Corrupt frames fail checksum validation."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(FOOTER.size, max(file.size() - FOOTER.size, 0))
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        *layout, self.n_ids, n_documents, index_offset, _ = FOOTER.unpack(footer)
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._decompressor = zstandard.ZstdDecompressor()
        metadata = file.read_at(file.size() - index_offset, index_offset)
        n_frames = -(-self.n_ids // self._layout.chunk_ids) * self._layout.planes
        self._frame_offsets = np.frombuffer(metadata, "<u8", n_frames + 1)
        self.documents = np.frombuffer(
            metadata, DOCUMENT, n_documents, self._frame_offsets.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`. Requires `start < stop <= n_ids`."""
        chunk_size = self._layout.chunk_ids
        chunks = [
            self._chunk(chunk_idx)
            for chunk_idx in range(start // chunk_size, (stop - 1) // chunk_size + 1)
        ]
        return np.concatenate(chunks)[start % chunk_size :][: stop - start]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        layout = self._layout
        offsets = self._frame_offsets[chunk_idx * layout.planes :][
            : layout.planes + 1
        ].tolist()
        compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[start - offsets[0] : stop - offsets[0]]
            for start, stop in pairwise(offsets)
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return layout.from_planes(
            planes, min(layout.chunk_ids, self.n_ids - chunk_idx * layout.chunk_ids)
        )
