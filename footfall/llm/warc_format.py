"""Encode WARC 1.1 records as individual gzip members, and locate them within a byte range."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa

PAGE_ID_FIELD = "Page-ID"

# Constants defined by the gzip, deflate and WARC specifications.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_MAX_STORED_BLOCK_BYTES = 65_535
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMPRESSION_LEVEL = 3
_INITIAL_READ_BYTES = 1 << 12
_MAX_READ_BYTES = 1 << 20
_SCAN_BYTES = 1 << 16
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header `fields` (lowercase names), content `block` and member `end` offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    def payload(self) -> bytes:
        """Return the content block with any HTTP header removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Encode a page as a gzipped response record, or as a revisit record if `original_id` is set."""
    digest = hashlib.sha256(payload).hexdigest()

    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    is_revisit = original_id is not None
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_FIELD_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _encode_header("WARC/1.1", fields) + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


class ArchiveReader:
    """Random-access reader for the records of an open archive."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()

    def records(self, start: int, end: int) -> Iterator[tuple[int, WarcRecord | None]]:
        """Yield (offset, record) for each gzip member that starts in [`start`, `end`).

        The last member is read in full, even past `end`. Corrupt data yields None as the record,
        and reading resumes at the next verified record boundary. Members just before corrupt data
        cannot be verified as boundaries, so they are read by the range that leads up to them.
        """
        offset = self._find_start(start, end) if start else 0
        while offset < self._size and not (
            offset >= end and self._is_sure_start(offset)
        ):
            record = self._record_at(offset)
            yield offset, record
            offset = record.end if record else self._find_start(offset + 1, end)

    def _find_start(self, start: int, end: int) -> int:
        """Return the first verified record boundary in a range, or the file size if there is none."""
        for chunk_start in range(start, min(end, self._size), _SCAN_BYTES):
            length = min(_SCAN_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            for candidate in re.finditer(
                _GZIP_MAGIC, self._file.read_at(length, chunk_start)
            ):
                if self._is_sure_start(chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return self._size

    def _is_sure_start(self, offset: int) -> bool:
        """Check that `offset` starts a top-level record rather than one nested in a payload.

        Deflate stores incompressible data, such as a nested archive, verbatim. Stored blocks have
        a maximum size, though, so a longer contiguous run of valid members must be top-level.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            record = self._record_at(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Decode a member, or return None if its gzip header, checksum or WARC header is invalid."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        read_size = _INITIAL_READ_BYTES
        while not inflater.eof:
            compressed = self._file.read_at(read_size, offset)
            try:
                content += inflater.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            offset = offset + len(compressed)
            read_size = min(4 * read_size, _MAX_READ_BYTES)
        return _parse_record(bytes(content), offset - len(inflater.unused_data))


def _parse_record(content: bytes, end: int) -> WarcRecord | None:
    header, _, body = content.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    length = fields.get("content-length", "")
    if (
        "warc-type" not in fields
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        return None
    return WarcRecord(fields, body[: int(length)], end)
