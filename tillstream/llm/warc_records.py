"""Parse a single WARC record (ISO 28500) at a given offset in a plain or gzipped archive."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_PLAIN_MAGIC = re.compile(re.escape(RECORD_END) + rb"(WARC/1\.)")
_GZIP_MAGIC = re.compile(rb"(\x1f\x8b\x08)")
_MAGIC_MARGIN = 16
_READ_BYTES = 2**16


class Record(NamedTuple):
    """A record's header fields (lowercase keys), optional content block and next record offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip(" \t\r\n")
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t\r\n")
        else:
            return None
    return fields


def _read_plain_record(stream: BinaryIO, size: int, with_block: bool) -> Record | None:
    fields = _read_header_fields(stream)
    if not fields or not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    block_end = stream.tell() + length
    if block_end > size:
        return None
    block = stream.read(length) if with_block else None
    stream.seek(block_end)
    has_terminator = stream.read(len(RECORD_END)) == RECORD_END
    return Record(fields, block, stream.tell()) if has_terminator else None


def _read_gzip_record(stream: BinaryIO, with_block: bool) -> Record | None:
    """Read a record from a gzip member. Return None unless the member contains exactly one."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            content += decompressor.decompress(chunk)
            if not b"WARC/".startswith(content[:5]):
                return None
    except zlib.error:
        return None
    record = decompressor.eof and _read_plain_record(
        io.BytesIO(content), len(content), with_block
    )
    if not record or record.successor != len(content):
        return None
    return record._replace(successor=stream.tell() - len(decompressor.unused_data))


class Archive:
    """Random-access record reader for an open WARC file of known size."""

    def __init__(self, file: BinaryIO, size: int, gzipped: bool):
        self._stream = io.BufferedReader(file, _READ_BYTES)
        self._size, self._gzipped = size, gzipped

    def magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        """Yield candidate record offsets in a byte range. Payloads can cause false positives."""
        scan_start = max(start - _MAGIC_MARGIN, 0)
        self._stream.seek(scan_start)
        content = self._stream.read(stop + _MAGIC_MARGIN - scan_start)
        if start == 0:
            yield 0
        for match in (_GZIP_MAGIC if self._gzipped else _PLAIN_MAGIC).finditer(content):
            if max(start, 1) <= scan_start + match.start(1) < stop:
                yield scan_start + match.start(1)

    def record_at(self, offset: int, with_block: bool = False) -> Record | None:
        """Return the record at `offset`, or None if no complete, valid record starts there."""
        self._stream.seek(offset)
        if self._gzipped:
            return _read_gzip_record(self._stream, with_block)
        return _read_plain_record(self._stream, self._size, with_block)
