"""Web archive record formats: read ARC versions 1 and 2, and read and write WARC."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import product
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple

import pyarrow.fs

# ARC header line patterns, by version. URLs and content types in old crawls may contain spaces.
_ARC_LINE_START = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?) "
)
_ARC_LINES = {
    b"1": re.compile(_ARC_LINE_START + rb"(?P<length>\d+)\s*"),
    b"2": re.compile(
        _ARC_LINE_START
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ (?P<length>\d+)\s*"
    ),
}
_READ_BYTES = 1 << 20
# Bytes read past the end of a gzip member are copied, so keep reads only slightly larger than a typical member.
_INFLATE_BYTES = 1 << 13
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_HTTP_HEAD_END = re.compile(rb"\n\r?\n")
_UNSAFE_IN_URL = re.compile(r"[^!-~]")
_SHA1_DIGEST = re.compile("sha1:[A-Z2-7]{32}")
_BASE32_PAIRS = list(map("".join, product(ascii_uppercase + "234567", repeat=2)))


class Record(NamedTuple):
    """A record's header ``fields`` and content ``block``. An unreadable record has only an error message in ``fault``."""

    fields: dict[str, str]
    block: bytes = b""
    fault: str | None = None


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members that avoids the per-member Python overhead of ``gzip.GzipFile``."""

    def __init__(self, source: BinaryIO):
        self.source = source
        self.member = None
        self.pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed:
            compressed = self.pending or self.source.read(_INFLATE_BYTES)
            if self.member is None:
                if not compressed:
                    return 0
                # Members may be padded with zeros.
                if not (compressed := compressed.lstrip(b"\0")):
                    self.pending = b""
                    continue
                self.member = zlib.decompressobj(_GZIP_FORMAT)
            decompressed, self.pending = (
                self.member.decompress(compressed, len(buffer)),
                self.member.unconsumed_tail,
            )
            if self.member.eof:
                self.member, self.pending = None, self.member.unused_data
            elif not compressed and not decompressed:
                raise EOFError("the file ends within a gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


@contextmanager
def open_archive(files: pyarrow.fs.FileSystem, name: str) -> Iterator[BinaryIO]:
    """Open a plain or multi-member gzip file as a stream of uncompressed bytes."""
    with io.BufferedReader(
        files.open_input_stream(name, compression=None), _READ_BYTES
    ) as raw:
        yield (
            io.BufferedReader(_GzipMemberReader(raw), _READ_BYTES)
            if raw.peek(2).startswith(b"\x1f\x8b")
            else raw
        )


def read_arc(stream: BinaryIO) -> Iterator[Record]:
    """Yield the version block and all records of an ARC file, reading each by its declared length.

    A malformed header line yields one error record, and parsing resumes at the next valid header. An incomplete final
    record is kept and marked as ``truncated``. Corrupt compressed data yields an error record and stops parsing.
    """
    try:
        first_line = stream.readline()
        version_line = stream.readline()
        header_pattern = _ARC_LINES.get(version_line.partition(b" ")[0])
        fields = (
            header_pattern
            and first_line.startswith(b"filedesc:")
            and _parse_arc_header(header_pattern, first_line)
        )
        if not fields:
            yield Record({}, fault="no ARC version block")
            return
        yield Record(
            fields,
            version_line
            + _read_up_to(stream, int(fields["length"]) - len(version_line)),
        )
        in_sync = True
        while line := stream.readline():
            if fields := _parse_arc_header(header_pattern, line):
                block, in_sync = _read_up_to(stream, int(fields["length"])), True
                yield Record(
                    fields,
                    block,
                    "truncated" if len(block) < int(fields["length"]) else None,
                )
            elif in_sync and line.strip():
                in_sync = False
                yield Record({}, fault="malformed header line")
    except (EOFError, zlib.error):
        yield Record({}, fault="damaged compression")


def read_warc(stream: BinaryIO) -> Iterator[Record]:
    """Yield all records of a WARC file with lowercase field names. Corrupt input raises an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        fields = _read_warc_headers(stream)
        block = _read_up_to(stream, int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        expected_digest = fields.get("warc-block-digest", "")
        if _SHA1_DIGEST.fullmatch(expected_digest) and expected_digest != digest(block):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield Record(fields, block)


def encode_warc_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialise a WARC record as a standalone gzip member. Fields set to ``None`` are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    headers = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (headers.encode(), block),
        compression_level,
        _GZIP_FORMAT,
    )


def digest(content: bytes) -> str:
    """Compute the SHA-1 digest in the ``sha1:<base32>`` format that WARC tools use."""
    bits = int.from_bytes(hashlib.sha1(content).digest())
    return "sha1:" + "".join(
        [_BASE32_PAIRS[bits >> shift & 1023] for shift in range(150, -1, -10)]
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers and payload. The headers are empty if it is not an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HTTP_HEAD_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _read_warc_headers(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line. A line starting with whitespace continues the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.lstrip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.lstrip()
    return fields


def _parse_arc_header(header_pattern: re.Pattern, line: bytes) -> dict[str, str] | None:
    """Parse a header line, converting the date to WARC format and percent-encoding unsafe URL characters."""
    if not (match := header_pattern.fullmatch(line)):
        return None
    fields = {
        name: value.decode("latin-1") for name, value in match.groupdict().items()
    }
    timestamp = fields["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}")
    except ValueError:
        return None
    url = _UNSAFE_IN_URL.sub(
        lambda char_match: f"%{ord(char_match[0]):02X}", fields["url"]
    )
    return fields | {"url": url, "date": f"{date.isoformat()}Z"}


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so that an incorrect declared length cannot cause a huge allocation."""
    chunks = []
    while size > 0 and (chunk := stream.read(min(size, _READ_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
