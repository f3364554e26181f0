"""Parsing and serialization of Zstandard-compressed WARC files.

A file may start with a skippable frame containing a dictionary, which may itself be compressed.
Each record is then stored in its own frame, so that it can be read independently.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import zstandard

# Frame magic numbers. Any value that matches SKIPPABLE_MAGIC apart from its lowest four bits marks a skippable frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
}
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_LENGTH = re.compile(r"[0-9]{1,18}")
_HEADER_FOLD = re.compile(rb"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
# The magic number plus the frame header descriptor, which determines the header size.
_FRAME_PREFIX_BYTES = 5


class ArchiveError(ValueError):
    """An archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A valid WARC record. Header names are lowercased, and ``payload`` is the content block without HTTP headers."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting headers whose value is ``None``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        (
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        )
    )


def _parse_header_fields(lines: bytes, strict: bool) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in filter(
        None, _HEADER_FOLD.sub(b" ", lines).decode(errors="replace").split("\r\n")
    ):
        name, colon, value = line.partition(":")
        if colon and (name := name.strip().lower()):
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
        elif strict:
            raise ArchiveError(f"the header line {line[:60]!r} is no field")
    return fields


def _check_digest(headers: dict[str, str], field: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, data).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{field} does not match the content")


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, validating its version, mandatory fields, date, length, terminator and digests."""
    head, separator, rest = data.partition(_BLANK_LINE)
    version, _, lines = head.partition(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise ArchiveError("the frame does not start with a WARC header")
    headers = _parse_header_fields(lines, strict=True)
    required = (*_MANDATORY_FIELDS, *_FIELDS_BY_TYPE.get(headers.get("warc-type"), ()))
    if missing := [name for name in required if not headers.get(name)]:
        raise ArchiveError(f"the record lacks {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ArchiveError("warc-date is no UTC time")
    content_length = headers["content-length"]
    if (
        not _LENGTH.fullmatch(content_length)
        or rest[int(content_length) :] != _BLANK_LINE
    ):
        raise ArchiveError(
            f"content-length is {content_length[:30]}, but the record does not end there"
        )

    payload = rest[: int(content_length)]
    http_headers = {}
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_header_fields(
            http_head.partition(b"\r\n")[2], strict=False
        )
    # For revisit, truncated, segmented or transfer-encoded records, the payload digest is not of the stored bytes.
    is_partial = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if not is_partial and "transfer-encoding" not in http_headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


class _ArchiveBuffer:
    """A read buffer that lazily consumes a file's consecutive parts. ``offset`` is the current file position."""

    def __init__(self, parts: Iterable[bytes]) -> None:
        self.parts = iter(parts)
        self.held = bytearray()
        self.offset = 0

    def has(self, size: int) -> bool:
        while len(self.held) < size and (part := next(self.parts, None)) is not None:
            self.held += part
        return len(self.held) >= size

    def peek(self, start: int, size: int) -> bytearray:
        if not self.has(start + size):
            raise ArchiveError("the file ends inside a frame")
        return self.held[start : start + size]

    def take(self, size: int) -> bytearray:
        data = self.peek(0, size)
        del self.held[:size]
        self.offset += size
        return data

    def skip_rest(self) -> None:
        self.offset += len(self.held) + sum(map(len, self.parts))
        self.held.clear()


def _read_next_frame(archive: _ArchiveBuffer) -> tuple[int, bytearray]:
    """Consume a frame and return its magic number and bytes, finding its end from the headers without decompressing."""

    def peek_uint(start: int, size: int) -> int:
        return int.from_bytes(archive.peek(start, size), "little")

    magic = peek_uint(0, 4)
    if magic & ~0xF == SKIPPABLE_MAGIC:
        return magic, archive.take(8 + peek_uint(4, 4))
    if magic != zstandard.MAGIC_NUMBER:
        raise ArchiveError("no Zstandard frame starts here")
    header = archive.peek(
        0, zstandard.frame_header_size(archive.peek(0, _FRAME_PREFIX_BYTES))
    )
    end, is_last = len(header), False
    while not is_last:
        block_header = peek_uint(end, 3)
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
    return magic, archive.take(
        end + 4 * zstandard.get_frame_parameters(header).has_checksum
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytearray, max_bytes: int
) -> bytes:
    parts, size = [], 0
    for part in decompressor.read_to_iter(frame):
        if (size := size + len(part)) > max_bytes:
            raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
        parts.append(part)
    return b"".join(parts)


def read_frames(
    parts: Iterable[bytes], max_record_bytes: int
) -> Iterator[tuple[int, int, Record | ArchiveError]]:
    """Yield the offset, compressed length and parsed record or error for each non-skippable frame.

    The file may be split into ``parts`` at any byte. An error within a frame affects only that
    record. If a frame's end cannot be determined, the rest of the file is reported as one error.
    """
    archive = _ArchiveBuffer(parts)
    decompressor = zstandard.ZstdDecompressor()
    while archive.has(1):
        start = archive.offset
        try:
            magic, frame = _read_next_frame(archive)
            if magic == zstandard.MAGIC_NUMBER:
                yield start, len(frame), parse_record(
                    _decompress_frame(decompressor, frame, max_record_bytes)
                )
            elif magic == DICTIONARY_MAGIC:
                dictionary = frame[8:]
                if dictionary[:4] == zstandard.FRAME_HEADER:
                    dictionary = _decompress_frame(
                        zstandard.ZstdDecompressor(), dictionary, max_record_bytes
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(bytes(dictionary))
                )
        except (ArchiveError, zstandard.ZstdError) as error:
            if archive.offset == start:
                archive.skip_rest()
            yield start, archive.offset - start, ArchiveError(str(error))
