"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can read the file
sequentially, while a format-aware reader can fetch one frame with a single range read.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record is split between frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._sizes), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes()
        seek_table += struct.pack(_FOOTER_FORMAT, len(self._sizes), 0, SEEKABLE_MAGIC)
        self._sink.write(
            struct.pack(_TABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._sizes.append((len(frame), len(self._pending)))
            self._pending = bytearray()


class FrameReader:
    """Random access to the frames of a seekable file. Opening it reads only the seek table."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - _FOOTER_BYTES
        footer = self._read(max(footer_offset, 0), _FOOTER_BYTES).rjust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        table_bytes = 4 * n_fields * n_frames
        if magic != SEEKABLE_MAGIC or table_bytes > footer_offset:
            raise ValueError("the file does not end with a seek table")
        sizes = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), "<u4"
        )[::n_fields]
        self._starts = [0, *np.cumsum(sizes, dtype=np.int64).tolist()]

    def __len__(self) -> int:
        return len(self._starts) - 1

    @property
    def compressed_bytes(self) -> int:
        """Total compressed size of all frames, according to the seek table."""
        return self._starts[-1]

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed bytes, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)
