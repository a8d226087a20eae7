"""Read and write token id files in the Zstandard Seekable Format.

    one frame per document        its token ids as little-endian integers, compressed independently
    a skippable frame             the byte width of a token id, and the document ids
    the seek table                each frame's compressed size, decompressed size and content checksum

Any zstd decoder can decompress the file to raw token ids. The seek table provides random access, so a reader
decompresses only the requested documents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from dockmart.llm.arrays import offsets

# Magic numbers for a skippable frame, the seek table frame and the seek table footer.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_SKIPPABLE = struct.Struct("<II")  # magic, content size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic
_DIRECTORY = struct.Struct(
    "<II"
)  # bytes per token id, number of documents with a null id

# Adjacent frames are coalesced into a single read of up to roughly this size.
READ_BYTES = 2**20


class DamagedFile(OSError):
    """Raised when a file is truncated, corrupt or fails checksum validation."""


class FrameWriter:
    """Writes one frame per document. Documents must be added in ascending id order, nulls first."""

    def __init__(self, stream: pa.NativeFile, dtype: np.dtype, level: int) -> None:
        self._stream, self._dtype = stream, dtype
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self._doc_ids = bytearray()
        self._without_id = 0

    def add(self, doc_id: int | None, token_bytes: bytes) -> None:
        """Compress one document and append it as a frame."""
        self._write_frame(self._compressor.compress(token_bytes), token_bytes)
        if doc_id is None:
            self._without_id += 1
        else:
            self._doc_ids += struct.pack("<q", doc_id)

    def finish(self) -> None:
        """Append the document id directory and the seek table."""
        directory = (
            _DIRECTORY.pack(self._dtype.itemsize, self._without_id) + self._doc_ids
        )
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(directory)
        self._write_frame(_pack_skippable_frame(SKIPPABLE_MAGIC, compressed), b"")
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Reads selected documents from a file. Initialization reads only the trailing metadata."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = _read_seek_table(file).T
        self._offsets = offsets(compressed_sizes)
        directory = self._decompress(
            file.read_at(compressed_sizes[-1], self._offsets[-2])[_SKIPPABLE.size :]
        )
        token_width, self._without_id = _DIRECTORY.unpack_from(directory)
        self._doc_ids = np.frombuffer(directory, "<i8", offset=_DIRECTORY.size)
        self._starts = offsets(decompressed_sizes) // token_width
        self.dtype = np.dtype(f"<u{token_width}")

    def read(
        self, doc_ids: np.ndarray | None = None
    ) -> Iterator[list[tuple[int | None, int, bytes]]]:
        """Yield batches of ``(doc_id, token_offset, token_bytes)`` for ``doc_ids``, or for all documents if None."""
        if doc_ids is None:
            frames = np.arange(self._without_id + len(self._doc_ids))
        else:
            frames = self._without_id + np.flatnonzero(np.isin(self._doc_ids, doc_ids))
        is_boundary = (np.diff(frames) > 1) | (
            np.diff(self._offsets[frames] // READ_BYTES) > 0
        )
        for run in np.split(frames, np.flatnonzero(is_boundary) + 1):
            if len(run):
                yield self._read_run(run[0], run[-1] + 1)

    def _read_run(self, start: int, end: int) -> list[tuple[int | None, int, bytes]]:
        base = self._offsets[start]
        buffer = self._file.read_at(self._offsets[end] - base, base)
        documents = []
        for frame in range(start, end):
            token_bytes = self._decompress(
                buffer[self._offsets[frame] - base : self._offsets[frame + 1] - base]
            )
            if _checksum(token_bytes) != self._checksums[frame]:
                raise DamagedFile(f"frame {frame} does not match its checksum")
            doc_id = (
                None
                if frame < self._without_id
                else int(self._doc_ids[frame - self._without_id])
            )
            documents.append((doc_id, int(self._starts[frame]), token_bytes))
        return documents

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFile("a frame cannot be decompressed") from error


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    table_end = file.size() - _FOOTER.size
    n_frames, flags, magic = (
        _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        if table_end >= 0
        else (0, 0, 0)
    )
    table_size = n_frames * _ENTRY.size
    if (flags, magic) != (
        CHECKSUM_FLAG,
        SEEKABLE_MAGIC,
    ) or not 0 < table_size <= table_end:
        raise DamagedFile("the file does not end in a seek table")
    return np.frombuffer(
        file.read_at(table_size, table_end - table_size), "<u4"
    ).reshape(n_frames, 3)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
