"""Read and write token files in the Zstandard seekable format, with one frame per document.

    frame ... frame     little-endian token ids, each document compressed independently
    document table      skippable: a checksum, the bytes per token id, and each document's id
    seek table          skippable: each frame's compressed size, decompressed size and checksum,
                        followed by the frame count

Any Zstandard decoder skips the two tables and yields the concatenated ids. The seek table allows
random access, so a reader can fetch and decompress only the documents it needs.
"""

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and binary layouts for the seekable format and the additional document table.
_DOCUMENT_TABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_ENTRY = np.dtype([("has_id", "?"), ("doc_id", "<i8")])


class DamagedTokenFile(ValueError):
    """Raised when a file is truncated, has the wrong format or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to a stream, keeping only their table entries in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as a frame. ``ids`` needs an unsigned dtype that fits ``id_bytes``."""
        payload = ids.astype(
            f"<u{self._id_bytes}", casting="safe", copy=False
        ).tobytes()
        self._write_frame(self._compressor.compress(payload), payload)
        self.doc_ids.append(doc_id)
        self.tokens += len(ids)

    def finish(self) -> None:
        """Write the document and seek tables. The reader rejects files without them."""
        rows = np.array(
            [(doc_id is not None, doc_id or 0) for doc_id in self.doc_ids],
            _DOCUMENT_ENTRY,
        )
        table_body = bytes([self._id_bytes]) + rows.tobytes()
        checksum = _checksum(table_body).to_bytes(4, "little")
        self._write_frame(
            _pack_skippable_frame(_DOCUMENT_TABLE_MAGIC, checksum + table_body), b""
        )
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        entries = np.array(self._entries, _SEEK_ENTRY).tobytes()
        self._stream.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer))

    def _write_frame(self, frame: bytes, decompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(decompressed), _checksum(decompressed)))


class TokenFile:
    """Random-access reader for a seekable stream: ``file[n]`` returns document n's token ids.

    ``doc_ids``, ``lengths`` and ``starts`` hold each document's id, token count and token offset
    within this file.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._entries = self._read_seek_table()
        self._ends = np.cumsum(self._entries["stored"], dtype=np.int64)
        table = self._stored_frame(-1)[_HEADER_BYTES:]
        checksum = int.from_bytes(table[:4], "little")
        table_body = table[4:]
        if checksum != _checksum(table_body):
            raise DamagedTokenFile("The document table fails its checksum")
        rows = np.frombuffer(table_body[1:], _DOCUMENT_ENTRY).tolist()
        self.doc_ids = [doc_id if has_id else None for has_id, doc_id in rows]
        self._kind = np.dtype(f"<u{table_body[0]}")
        self.lengths = (
            self._entries["plain"][:-1].astype(np.int64) // self._kind.itemsize
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, place: int) -> np.ndarray:
        place = range(len(self))[place]
        _, size, checksum = self._entries[place].item()
        try:
            decompressed = self._decompressor.decompress(self._stored_frame(place))
        except zstandard.ZstdError as error:
            raise DamagedTokenFile(f"Frame {place} can't be decompressed") from error
        if (len(decompressed), _checksum(decompressed)) != (size, checksum):
            raise DamagedTokenFile(f"Frame {place} fails its checksum")
        return np.frombuffer(decompressed, self._kind)

    def _read_seek_table(self) -> np.ndarray:
        end = self._stream.seek(0, io.SEEK_END) - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(end, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise DamagedTokenFile("The file doesn't end in a seek table")
        start = end - num_frames * _SEEK_ENTRY.itemsize
        entries = np.frombuffer(self._read(start, end - start), _SEEK_ENTRY)
        if (
            not num_frames
            or entries["stored"].sum(dtype=np.int64) != start - _HEADER_BYTES
        ):
            raise DamagedTokenFile(
                "The seek table doesn't add up to the size of the file"
            )
        return entries

    def _stored_frame(self, place: int) -> bytes:
        size = int(self._entries["stored"][place])
        return self._read(int(self._ends[place]) - size, size)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise DamagedTokenFile("The file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
