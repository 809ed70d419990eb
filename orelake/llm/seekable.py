"""Token file format: one Zstandard frame per document, a document index and a trailing seek table.

    frame 0 .. frame n-1   one document's token ids each, little-endian, compressed independently
    document index         skippable frame: bytes per token, n int64 doc ids, n valid flags, checksum
    seek table             skippable frame: each frame's compressed size, raw size and checksum

This follows the Zstandard Seekable Format, so `zstd -d` outputs all token ids as one flat array and
other readers of the format can seek in the file. Checksums are the low 32 bits of an XXH64 hash.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor, ZstdError, frame_content_size

# Magic numbers, flags and record layouts of the seekable format.
_INDEX_FRAME = 0x184D2A50
_SEEK_TABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM = struct.Struct("<I")


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Streams documents into a token file, keeping only their index entries in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1):
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._stream, self._id_bytes = stream, id_bytes
        self._compress = ZstdCompressor(level).compress
        self._seek_entries = bytearray()

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._add_frame(self._compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        ids = np.array([doc_id or 0 for doc_id in self.doc_ids], "<i8").tobytes()
        index = (
            bytes([self._id_bytes])
            + ids
            + bytes(doc_id is not None for doc_id in self.doc_ids)
        )
        self._add_frame(
            _build_skippable_frame(
                _INDEX_FRAME, index + _CHECKSUM.pack(_checksum(index))
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _CHECKSUM_FLAG, _SEEKABLE)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_FRAME, self._seek_entries + footer)
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._seek_entries += _SEEK_ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Provides random access to a token file. Opening it reads only the index and the seek table.

    Document i has the id `doc_ids[i]` and begins at token offset `starts[i]` in the file.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = ZstdDecompressor().decompress
        compressed_sizes, self._plain_sizes, self._checksums = self._seek_table().T
        self._offsets = np.append(0, compressed_sizes.cumsum())
        n_docs = len(compressed_sizes) - 1
        frame = self._stored(n_docs)
        index = frame[_SKIPPABLE_HEADER.size : -_CHECKSUM.size]
        if frame[-_CHECKSUM.size :] != _CHECKSUM.pack(_checksum(index)):
            raise CorruptTokenFile("The document index does not match its checksum")
        self._id_type = np.dtype(f"<u{index[0]}")
        has_id = np.frombuffer(index, bool, n_docs, 1 + 8 * n_docs)
        self.doc_ids = pa.array(np.frombuffer(index[1:], "<i8", n_docs), mask=~has_id)
        self.starts = (
            np.append(0, self._plain_sizes.cumsum())[:n_docs] // self._id_type.itemsize
        )

    def token_ids(self, frame_index: int) -> np.ndarray:
        """Read, decompress and verify the frame of one document."""
        frame = self._stored(frame_index)
        try:
            size_matches = frame_content_size(frame) == self._plain_sizes[frame_index]
            uncompressed = self._decompress(frame) if size_matches else None
        except ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if (
            uncompressed is None
            or _checksum(uncompressed) != self._checksums[frame_index]
        ):
            raise CorruptTokenFile(f"Frame {frame_index} does not match its seek entry")
        return np.frombuffer(uncompressed, self._id_type)

    def _stored(self, frame_index: int) -> bytes:
        start, stop = self._offsets[frame_index : frame_index + 2].tolist()
        return self._file.read_at(stop - start, start)

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._file.size() - _FOOTER.size
        footer = self._file.read_at(_FOOTER.size, max(footer_offset, 0)).ljust(
            _FOOTER.size
        )
        n_frames, flags, magic = _FOOTER.unpack(footer)
        entries_offset = footer_offset - n_frames * _SEEK_ENTRY.size
        if (
            (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE)
            or not n_frames
            or entries_offset < 0
        ):
            raise CorruptTokenFile("The file does not end in a seek table")
        entries = np.frombuffer(
            self._file.read_at(footer_offset - entries_offset, entries_offset), "<u4"
        )
        entries = entries.reshape(n_frames, -1).astype(np.int64)
        if entries[:, 0].sum() != entries_offset - _SKIPPABLE_HEADER.size:
            raise CorruptTokenFile("The seek table does not fit the size of the file")
        return entries


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
