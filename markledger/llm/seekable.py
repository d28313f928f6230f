"""The Zstandard seekable format: independent frames followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read the file sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Seek table magic numbers, and the struct formats of its header, entries and footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. A record is never split across frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self._frame.clear()

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _FOOTER_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER_FORMAT, _TABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Loads the seek table from the end of a file, then reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(source.size() - footer_bytes, 0)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT,
            source.read_at(footer_bytes, footer_offset).ljust(footer_bytes),
        )
        if magic != _FOOTER_MAGIC or flags:
            raise ValueError("the file does not end in a seek table")
        table_bytes = num_frames * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, source.read_at(table_bytes, footer_offset - table_bytes)
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``, verifying its checksum."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
