"""Read and write token ids in the Zstandard seekable format, with one independent frame per document.

The document frames are followed by a skippable metadata frame holding the token id width and the document ids, and then
by the standard seek table, which records each frame's compressed size, uncompressed size and checksum. Any Zstandard
tool can decompress the whole file to raw little-endian token ids.
"""

import os
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, flag and record layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"

_DOC_ID_FORMAT = "<?q"


class CorruptFileError(ValueError):
    """Raised when a token file is truncated, corrupt or in an unexpected format."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class Writer:
    """Appends documents to a stream. Only the seek table and document ids are buffered until :meth:`finish`."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int) -> None:
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()
        self._contents = bytearray([id_bytes])

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as the next frame."""
        uncompressed = ids.astype(self._id_type).tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self._contents += pack(_DOC_ID_FORMAT, doc_id is not None, doc_id or 0)

    def finish(self) -> None:
        """Write the metadata frame and the seek table."""
        self._write(_pack_skippable_frame(_SKIPPABLE_MAGIC, self._contents), b"")
        footer = pack(
            _FOOTER_FORMAT,
            len(self._table) // calcsize(_ENTRY_FORMAT),
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer)
        )

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._table += pack(
            _ENTRY_FORMAT, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class Reader:
    """Loads the seek table and metadata from the end of a file, then reads frames on demand.

    ``doc_ids`` holds each frame's document id, and ``starts`` holds its token offset within this file.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, os.SEEK_END)
        num_frames, flags, magic = unpack(
            _FOOTER_FORMAT,
            self._read(file_size - calcsize(_FOOTER_FORMAT), calcsize(_FOOTER_FORMAT)),
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        table_start = (
            file_size - calcsize(_FOOTER_FORMAT) - num_frames * calcsize(_ENTRY_FORMAT)
        )
        seek_table = np.frombuffer(
            self._read(table_start, num_frames * calcsize(_ENTRY_FORMAT)), "<u4"
        ).reshape(num_frames, 3)
        self._sizes, uncompressed_sizes, self._checksums = seek_table.T.astype(np.int64)
        self._places = np.cumsum(self._sizes) - self._sizes
        if self._sizes.sum() != table_start - calcsize(_SKIPPABLE_HEADER_FORMAT):
            raise CorruptFileError("The seek table does not add up to the file's size.")
        metadata = self._read(self._places[-1], self._sizes[-1])[
            calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        self._id_type = np.dtype(f"<u{metadata[0]}")
        self.doc_ids = [
            doc_id if has_id else None
            for has_id, doc_id in iter_unpack(_DOC_ID_FORMAT, metadata[1:])
        ]
        self.starts = (
            np.cumsum(uncompressed_sizes) - uncompressed_sizes
        ) // self._id_type.itemsize

    def ids(self, frame_index: int) -> np.ndarray:
        """Return a frame's token ids after validating them against the checksum in the seek table."""
        try:
            uncompressed = self._decompressor.decompress(
                self._read(self._places[frame_index], self._sizes[frame_index])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptFileError(f"Frame {frame_index} does not match its checksum.")
        return np.frombuffer(uncompressed, self._id_type)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is too short for its seek table.")
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
