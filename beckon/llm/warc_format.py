"""Encode and parse WARC (ISO 28500) records, either uncompressed or as one gzip member per record."""

import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 14

# A gzip header with one extra field, "ML", that stores the member length in eight bytes. Other readers ignore
# the field. RecordReader uses it to skip a record without decompressing it.
_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + struct.pack(
    "<H2sH", 12, b"ML", 8
)
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + 8


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed."""


def encode_record(
    headers: Iterable[tuple[str, str]], block: bytes, level: int | None
) -> bytes:
    """Encode a record as a gzip member at compression ``level``, or uncompressed if ``level`` is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    # Escape line breaks so a value cannot terminate the header early or inject another one.
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])
    if level is None:
        return record
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record) % 2**32
    )
    return _MEMBER_START + struct.pack("<Q", _MEMBER_HEADER_BYTES + len(body)) + body


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded header section and raw body."""
    header, separator, body = block.partition(_HEADER_TERMINATOR)
    if not separator or b"\n\n" in header:
        header, _, body = block.partition(b"\n\n")
    return header.decode(errors="replace"), body


class RecordReader:
    """Sequential WARC reader. For each record, call ``headers``, then either ``read_block`` or ``skip_block``."""

    def __init__(self, file: BinaryIO):
        self._size = file.seek(0, 2)
        file.seek(0)
        self._file = file
        self._compressed = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        self._buffer = b""
        self._inflater = None
        self._member_end: int | None = None

    def headers(self) -> dict[str, str] | None:
        """Return the next record's header fields keyed by lowercase name, or None at EOF."""
        self._buffer = self._buffer.lstrip(b"\r\n")
        while _HEADER_TERMINATOR not in self._buffer:
            chunk = self._read(1024)
            if not chunk and not self._buffer:
                return None
            if not chunk or len(self._buffer) > _MAX_HEADER_BYTES:
                raise WarcError("a record's header does not end")
            self._buffer = (self._buffer + chunk).lstrip(b"\r\n")
        header, _, self._buffer = self._buffer.partition(_HEADER_TERMINATOR)
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        version, *lines = unfolded.split("\r\n")
        fields: dict[str, str] = {}
        for name, _, value in (line.partition(":") for line in lines):
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise WarcError("a record lacks its version or its length")
        return fields

    def read_block(self, length: int) -> bytes:
        return b"".join(self._chunks(length))

    def skip_block(self, length: int) -> None:
        """Skip a content block. Only gzip members without a stored length need to be decompressed."""
        if not self._compressed:
            self._seek(self._file.tell() - len(self._buffer) + length)
        elif self._member_end is not None:
            self._seek(self._member_end)
        else:
            for _ in self._chunks(length):
                pass

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise WarcError("a record's block is cut off")
        self._file.seek(position)
        self._buffer, self._inflater = b"", None

    def _chunks(self, length: int) -> Iterable[bytes]:
        while length:
            self._buffer = self._buffer or self._read(
                min(length, 1 << 20) + len(_HEADER_TERMINATOR) + 1
            )
            if not self._buffer:
                raise WarcError("a record's block is cut off")
            chunk, self._buffer = self._buffer[:length], self._buffer[length:]
            length -= len(chunk)
            yield chunk

    def _read(self, size: int) -> bytes:
        """Read up to ``size`` uncompressed bytes without spanning gzip members. Return empty bytes at EOF."""
        if not self._compressed:
            return self._file.read(size)
        while self._inflater is not None or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            try:
                content = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise WarcError(f"a gzip member is damaged ({error})") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not content:
                raise WarcError("a gzip member is cut off")
            if content:
                return content
        return b""

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        if not header:
            return False
        self._file.seek(start)
        has_length = len(header) == _MEMBER_HEADER_BYTES and header.startswith(
            _MEMBER_START
        )
        self._member_end = (
            start + max(int.from_bytes(header[-8:], "little"), 1)
            if has_length
            else None
        )
        self._inflater = zlib.decompressobj(wbits=31)
        return True
