"""WARC 1.1 serialisation: encode individual records and recover all readable records from an archive."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_VERSION_LINE_BYTES = len(_VERSION_LINES[0])
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_LENGTH = re.compile("[0-9]{1,18}")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_DIGEST_ALGORITHMS = frozenset({"md5", "sha1", "sha256", "sha512"})
_READ_BYTES = 8 << 10
_MAX_HEADER_BYTES = 64 << 20


class Record(NamedTuple):
    """A validated record in the byte range ``[start, end)``. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, or just its body if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


class CorruptRange(NamedTuple):
    """A byte range ``[start, end)`` with no valid record, and the first validation error in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def encode_record(
    fields: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Encode a record as a gzip member at the given compression level, or uncompressed for None.

    Fields set to None are omitted, and control characters in values are percent-encoded.
    """
    digest = hashlib.sha256(block).hexdigest()
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    ]
    record = b"".join(
        (
            _VERSION_LINES[-1],
            "\r\n".join(lines).encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        )
    )
    return record if level is None else zlib.compress(record, level, _GZIP_WBITS)


def scan_archive(archive: BinaryIO, size: int) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a seekable archive in order, covering every byte.

    Records may be uncompressed or in gzip members. After a validation error, reading resumes at the next
    gzip magic number or version line that starts a valid record. One member is held in memory at a time.
    """
    offset, corrupt_range = 0, None
    while offset < size:
        try:
            entries = _read_at(archive, offset, size)
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, size, str(error))
            offset = _find_next_record_start(archive, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=offset)
        yield from entries
        offset, corrupt_range = entries[-1].end, None
    if corrupt_range:
        yield corrupt_range


def _read_at(archive: BinaryIO, start: int, size: int) -> list[Record | CorruptRange]:
    archive.seek(start)
    signature = archive.read(_VERSION_LINE_BYTES)
    archive.seek(start)
    if signature in _VERSION_LINES:
        return [_read_record(archive, start, size)]
    if not signature.startswith(_GZIP_MAGIC):
        raise _CorruptRecordError("no record starts here")
    content, end = _read_gzip_member(archive)
    if not content.startswith(_VERSION_LINES):
        raise _CorruptRecordError("gzip member without a record")
    return [
        entry._replace(start=start, end=end)
        for entry in scan_archive(io.BytesIO(content), len(content))
    ]


def _read_gzip_member(archive: BinaryIO) -> tuple[bytes, int]:
    """Decompress one gzip member, validating its CRC and length, and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    while not decompressor.eof:
        if not (compressed := archive.read(_READ_BYTES)):
            raise _CorruptRecordError("gzip member cut short")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
    return b"".join(chunks), archive.tell() - len(decompressor.unused_data)


def _read_record(archive: BinaryIO, start: int, size: int) -> Record:
    buffer = b""
    while (header_end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) > _MAX_HEADER_BYTES or not (
            chunk := archive.read(len(buffer) + 1024)
        ):
            raise _CorruptRecordError("header without end")
        buffer += chunk
    fields = _parse_fields(
        buffer[_VERSION_LINE_BYTES:header_end].decode(errors="replace")
    )

    block_start = start + header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("record cut short")
    archive.seek(block_start + length)
    if archive.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    archive.seek(block_start)
    block = archive.read(length)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, end, fields, block)


def _parse_fields(header: str) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in _LINE_FOLD.sub(" ", header).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A required field is duplicated when a truncated header runs into the next record's header.
        if not (colon and _FIELD_NAME.fullmatch(name)) or (
            name in fields and name in _REQUIRED_FIELDS
        ):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not _LENGTH.fullmatch(
        fields["content-length"]
    ):
        raise _CorruptRecordError("malformed header")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a hex or Base32 digest. A missing digest or unknown algorithm passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _find_next_record_start(archive: BinaryIO, offset: int, size: int) -> int:
    while offset < size:
        archive.seek(offset)
        if match := _RECORD_START.search(
            archive.read(_READ_BYTES + _VERSION_LINE_BYTES)
        ):
            return offset + match.start()
        offset += _READ_BYTES
    return size
