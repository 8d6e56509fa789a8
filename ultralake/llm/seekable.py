"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table enables random access to frames.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Constants and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER_FORMAT = "<II"  # magic number, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # frame count, descriptor, magic number


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes compressed frames to a stream, followed by their seek table."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor()
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Compress and write one frame, returning its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )


class FrameReader:
    """Reads individual frames using the file's seek table. Raises `ValueError` on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        entry_size = struct.calcsize(_ENTRY_FORMAT)
        footer_offset = file.seek(max(file.seek(0, os.SEEK_END) - footer_size, 0))
        n_frames, *markers = struct.unpack(
            _FOOTER_FORMAT, file.read(footer_size).ljust(footer_size)
        )
        if (
            markers != [_HAS_CHECKSUMS, _SEEKABLE_MAGIC]
            or n_frames * entry_size > footer_offset
        ):
            raise ValueError("The file does not end in a seek table with checksums")
        file.seek(footer_offset - n_frames * entry_size)
        self._entries = list(
            struct.iter_unpack(_ENTRY_FORMAT, file.read(n_frames * entry_size))
        )
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, frame_index: int) -> bytes:
        """Return the decompressed content of one frame after verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[frame_index]
        self._file.seek(self._starts[frame_index])
        try:
            content = zstandard.decompress(
                self._file.read(compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame_index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {frame_index} is damaged")
        return content
