"""Split a WARC file (ISO 28500) into records, tolerating corrupt data.

A file is either uncompressed or, if its name ends in `.gz`, has one gzip member per record. Reads are streamed, so
neither a file nor a record has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_VERSION_LINE = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 64 << 10
_BLOCK_BYTES = 16 << 10
_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(WARC-Record-ID|WARC-Target-URI|Content-Length):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)


class Span(NamedTuple):
    """A raw byte range and its SHA-256, covering either one record or the unparseable data between valid records."""

    offset: int
    length: int
    digest: bytes
    is_record: bool
    record_id: str | None
    target_uri: str | None


def read_spans(file: BinaryIO, is_gzipped: bool) -> Iterator[Span]:
    """Yield spans that cover every byte of the file exactly once, in order. An empty file yields one empty span."""
    read_record, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if is_gzipped
        else (_read_plain_record, _VERSION_LINE)
    )
    size, offset = file.seek(0, 2), 0
    while True:
        record = read_record(file, offset, size)
        if record is None:
            resync_offsets = (
                candidate
                for candidate in _find_magic_offsets(file, magic, offset)
                if read_record(file, candidate, size)
            )
            end, fields = next(resync_offsets, size), {}
        else:
            end, fields = record
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        yield Span(
            offset,
            end - offset,
            _compute_sha256(file, offset, end),
            record is not None,
            *identifiers,
        )
        if (offset := end) == size:
            return


def _parse_header(data: bytes) -> tuple[int, dict[str, str]] | None:
    """Return the leading header's length and relevant fields keyed by lowercase name, or None if it is invalid."""
    length = data.find(_HEADER_TERMINATOR, 0, _MAX_HEADER_BYTES)
    if length < 0 or not data.startswith(_VERSION_LINE):
        return None
    matches = _HEADER_FIELD_PATTERN.findall(data, 0, length)
    fields = {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in matches
    }
    return length + len(_HEADER_TERMINATOR), fields


def _read_plain_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, dict[str, str]] | None:
    """Return the record's end offset and header fields, or None unless a terminator follows Content-Length bytes."""
    file.seek(offset)
    header_length, fields = _parse_header(file.read(_MAX_HEADER_BYTES)) or (0, {})
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_end = offset + header_length + int(fields["content-length"])
    file.seek(min(block_end, size))
    return (
        (block_end + len(_HEADER_TERMINATOR), fields)
        if file.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
        else None
    )


def _read_gzip_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, dict[str, str]] | None:
    """Return the record's end offset and header fields if it is a complete gzip member with a valid checksum."""
    file.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    header_buffer = b""
    for _ in range(offset, size, _BLOCK_BYTES):
        try:
            content = decompressor.decompress(file.read(_BLOCK_BYTES))
        except zlib.error:
            return None
        header_buffer += content[: _MAX_HEADER_BYTES - len(header_buffer)]
        if decompressor.eof:
            header = _parse_header(header_buffer)
            return header and (file.tell() - len(decompressor.unused_data), header[1])
    return None


def _find_magic_offsets(file: BinaryIO, magic: bytes, offset: int) -> Iterator[int]:
    while True:
        file.seek(offset)
        block = file.read(_BLOCK_BYTES + len(magic) - 1)
        yield from (
            offset + match.start() for match in re.finditer(re.escape(magic), block)
        )
        if len(block) <= _BLOCK_BYTES:
            return
        offset += _BLOCK_BYTES


def _compute_sha256(file: BinaryIO, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    file.seek(start)
    for offset in range(start, end, _BLOCK_BYTES):
        digest.update(file.read(min(_BLOCK_BYTES, end - offset)))
    return digest.digest()
