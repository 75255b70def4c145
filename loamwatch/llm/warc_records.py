"""Encode and decode WARC (ISO 28500) records, uncompressed or with per-record gzip compression."""

import io
import struct
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"

# Gzip header with the WARC standard's "sl" (skip lengths) extra field, which stores a record's
# compressed and uncompressed sizes so that readers can seek past it.
_MEMBER_START = GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_MEMBER_HEADER = struct.Struct("<10s6sII")
_MEMBER_TRAILER = struct.Struct("<II")
_ZLIB_OR_GZIP = 32 + zlib.MAX_WBITS

_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**24
_READ_BYTES = 2**12


def encode_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, as a gzip member if ``gzip_level`` is set. Escapes CR/LF in headers."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = warc_header.encode() + block + _RECORD_END
    if gzip_level is None:
        return record
    compressed = zlib.compress(record, gzip_level, wbits=-zlib.MAX_WBITS)
    member_size = _MEMBER_HEADER.size + len(compressed) + _MEMBER_TRAILER.size
    gzip_header = _MEMBER_HEADER.pack(
        _MEMBER_START, _SKIP_FIELD, member_size, len(record)
    )
    return (
        gzip_header + compressed + _MEMBER_TRAILER.pack(zlib.crc32(record), len(record))
    )


def read_records(
    file: BinaryIO, should_read_block: Callable[[dict[str, str]], bool]
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's headers, keyed by lowercase name, and its block (``None`` if skipped).

    ``file`` must be buffered and seekable. Blocks rejected by ``should_read_block`` are skipped by
    seeking, unless they are compressed without a skip length. Raises ``ValueError`` if the archive
    is corrupt or truncated.
    """
    reader = (
        _GzipMemberReader(file)
        if file.peek(2).startswith(GZIP_MAGIC)
        else _UncompressedReader(file)
    )
    while version := reader.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        headers = _parse_headers(iter(reader.readline, b""))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        length = int(headers["content-length"])
        if should_read_block(headers):
            yield headers, reader.read(length)
        else:
            reader.skip(length)
            yield headers, None


def encode_response(status: int, content_type: str | None, payload: bytes) -> bytes:
    """Build the HTTP message that forms a response record's content block."""
    lines = [f"HTTP/1.1 {status} ", f"Content-Length: {len(payload)}"]
    if content_type:
        lines.append(f"Content-Type: {' '.join(content_type.split())}")
    return "\r\n".join([*lines, "", ""]).encode() + payload


def decode_message(block: bytes) -> tuple[int | None, str | None, bytes]:
    """Parse an HTTP message into its status code, content type and payload.

    Decodes chunked, gzip and deflate encodings. A body that does not match its declared encoding is
    returned unchanged, since many crawlers decode bodies but keep the original headers.
    """
    message = io.BytesIO(block)
    status = message.readline().split()[1:2]
    headers = _parse_headers(message)
    body = message.read()
    with suppress(ValueError):
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = _decode_chunked(io.BytesIO(body))
    with suppress(zlib.error):
        if headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
            body = zlib.decompress(body, _ZLIB_OR_GZIP)
    code = (
        int(status[0])
        if status and len(status[0]) == 3 and status[0].isdigit()
        else None
    )
    return code, headers.get("content-type"), body


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to a blank line, unfolding lines and comma-joining repeated fields."""
    fields, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked(body: BinaryIO) -> bytes:
    chunks = []
    while size := int(body.readline().partition(b";")[0], 16):
        chunks.append(body.read(min(size, sys.maxsize)))
        body.readline()
    return b"".join(chunks)


class _UncompressedReader:
    """Reads bytes from an uncompressed WARC file."""

    def __init__(self, file: BinaryIO):
        self._file = file

    def readline(self) -> bytes:
        return self._file.readline(_MAX_LINE_BYTES)

    def read(self, size: int) -> bytes:
        if len(data := self._file.read(size)) < size:
            raise ValueError("the last record is cut off")
        return data

    def skip(self, size: int) -> None:
        if size:
            self._file.seek(size - 1, io.SEEK_CUR)
            self.read(1)


class _GzipMemberReader:
    """Reads concatenated gzip members, decompressing only on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._ready = bytearray()
        self._inflater = None
        # Current member's end offset and remaining uncompressed bytes, if it has an "sl" field.
        self._end: int | None = None
        self._left = 0

    def readline(self) -> bytes:
        while not (size := self._ready.find(b"\n") + 1):
            if len(self._ready) > _MAX_LINE_BYTES or not self._inflate(
                512 + len(self._ready)
            ):
                return self.read(len(self._ready))
        return self.read(size)

    def read(self, size: int) -> bytes:
        while len(self._ready) < size:
            if not self._inflate(size + len(_RECORD_END) + 1 - len(self._ready)):
                raise ValueError("the last record is cut off")
        data = bytes(self._ready[:size])
        del self._ready[:size]
        return data

    def skip(self, size: int) -> None:
        if self._end and len(self._ready) + self._left == size + len(_RECORD_END):
            saved_offset = self._file.tell()
            self._file.seek(self._end - 1)
            if self._file.read(1) and GZIP_MAGIC.startswith(self._file.peek(2)[:2]):
                self._ready, self._inflater = bytearray(), None
                return
            self._file.seek(saved_offset)
        while size:
            size -= len(self.read(min(size, 2**20)))

    def _inflate(self, max_bytes: int) -> bool:
        """Buffer up to ``max_bytes`` more decompressed bytes. Return ``False`` at EOF."""
        if self._inflater is None:
            if not (compressed := self._file.read(_READ_BYTES)):
                return False
            self._begin_member(compressed)
        else:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
        try:
            decompressed = self._inflater.decompress(compressed, max_bytes)
        except zlib.error as error:
            raise ValueError(f"a gzip member is damaged: {error}") from error
        self._ready += decompressed
        self._left -= len(decompressed)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        elif not (compressed or decompressed):
            raise ValueError("the last gzip member is cut off")
        return True

    def _begin_member(self, compressed: bytes) -> None:
        self._inflater, self._end = zlib.decompressobj(_ZLIB_OR_GZIP), None
        if len(compressed) >= _MEMBER_HEADER.size:
            _, extra_field, member_size, self._left = _MEMBER_HEADER.unpack_from(
                compressed
            )
            if extra_field == _SKIP_FIELD and member_size > _MEMBER_HEADER.size:
                self._end = self._file.tell() - len(compressed) + member_size
