"""Executor-side parsers for WARC records and HTTP message bodies."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

Record = tuple[dict[str, str], bytes]

#: Header of the placeholder record emitted for unparseable bytes.
MALFORMED_HEADER = {"warc-type": "malformed"}

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,15}")
_READ_BYTES = 1 << 20
_COMPRESSED_READ_BYTES = 1 << 14


def split_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the header and block of each record in a file, optionally gzipped as a whole or per record.

    Only one record is held in memory at a time. Each corrupt region yields one `MALFORMED_HEADER` record.
    Reading resumes at the next record or, if decompression fails, at the next gzip member.
    """
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    in_corrupt_region = False
    for record in _iter_gzipped_records(file) if is_gzipped else _records(file):
        if record or not in_corrupt_region:
            yield record or (MALFORMED_HEADER, b"")
        in_corrupt_region = not record


def extract_http_payload(block: bytes) -> bytes | None:
    """Return the HTTP body with any chunked transfer encoding decoded, or None if the encoding is invalid."""
    stream = io.BytesIO(block)
    stream.readline()
    is_chunked = (
        _read_header_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    )
    return _decode_chunked(block, stream.tell()) if is_chunked else stream.read()


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. Unlike `gzip.GzipFile`, it exposes the current member's `start`."""

    def __init__(self, file: BinaryIO):
        self._file, self._packed = file, b""
        self._begin_member()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while compressed := self._packed or self._file.read(_COMPRESSED_READ_BYTES):
            if self._member.eof:
                self._packed = compressed.lstrip(b"\0")
                if self._packed:
                    self._begin_member()
                continue
            data = self._member.decompress(compressed, len(buffer))
            self._packed = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
        if not self._member.eof:
            raise EOFError("the file ends within a gzip member")
        return 0

    def _begin_member(self) -> None:
        self._member, self.start = zlib.decompressobj(
            _GZIP_WBITS
        ), self._file.tell() - len(self._packed)


def _iter_gzipped_records(file: BinaryIO) -> Iterator[Record | None]:
    offset = 0
    while _seek_member(file, offset):
        reader = _GzipMemberReader(file)
        try:
            yield from _records(io.BufferedReader(reader, 4 * _COMPRESSED_READ_BYTES))
            return
        except (EOFError, zlib.error):
            offset = reader.start + 1
            yield None


def _seek_member(file: BinaryIO, offset: int) -> bool:
    """Seek to the first candidate gzip member at or after `offset`, and return whether one was found."""
    while True:
        file.seek(offset)
        window = file.read(_COMPRESSED_READ_BYTES + len(_GZIP_MAGIC) - 1)
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            file.seek(offset + index)
            return True
        if len(window) <= _COMPRESSED_READ_BYTES:
            return False
        offset += _COMPRESSED_READ_BYTES


def _records(stream: BinaryIO) -> Iterator[Record | None]:
    """Yield each record, or None for each line or record that cannot be parsed."""
    for line in filter(bytes.strip, iter(partial(stream.readline, _READ_BYTES), b"")):
        yield _read_record(stream) if line.startswith(b"WARC/") else None


def _read_record(stream: BinaryIO) -> Record | None:
    header = _read_header_fields(stream)
    if not _CONTENT_LENGTH_PATTERN.fullmatch(header.get("content-length", "")):
        return None
    parts = []
    remaining = int(header["content-length"])
    while part := stream.read(min(remaining, _READ_BYTES)):
        parts.append(part)
        remaining -= len(part)
    return None if remaining else (header, b"".join(parts))


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next empty line, keyed by lowercase name."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def _decode_chunked(block: bytes, offset: int) -> bytes | None:
    """Concatenate chunks from `offset` to the terminating empty chunk, ignoring extensions and trailers."""
    chunks = []
    while size_line := _CHUNK_SIZE_PATTERN.match(block, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        if not (line_end := _LINE_END_PATTERN.match(block, start + size)):
            break
        chunks.append(block[start : start + size])
        offset = line_end.end()
    return None
