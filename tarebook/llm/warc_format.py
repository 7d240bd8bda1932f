"""Encode and parse the WARC file format (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10
_INFLATE_BYTES = 1 << 20
_HEADER_STEP = 2 << 10
_MAX_HEADER_BYTES = 16 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when a gzip member does not contain exactly one valid WARC record."""


@dataclass(frozen=True)
class Record:
    """A verified record, or the `fault` found at its offset. Header names are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_digest: str | None = None
    fault: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in the WARC header format, `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header_text.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
        compresslevel=4,
        mtime=0,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream records from a file, keeping only one in memory at a time.

    A corrupt member yields only an offset and a `fault`, and reading resumes at the next member.
    """
    reader = _GzipMemberReader(file)
    while (offset := reader.open_next()) is not None:
        try:
            yield _build_verified_record(offset, *_read_headers_and_block(reader))
        except CorruptRecordError as error:
            yield Record(offset, fault=str(error))
            reader.recover(offset)


class _GzipMemberReader:
    """Read the gzip members of a file, decompressing each one on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._unread = b""
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def open_next(self) -> int | None:
        """Open the next member and return its offset, or None at the end of the file."""
        self._unread = self._unread or self._file.read(_READ_BYTES)
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        return self._file.tell() - len(self._unread) if self._unread else None

    def read(self, size: int) -> bytes:
        """Read the next `size` decompressed bytes, or fewer if the member ends first."""
        inflater, chunks = self._inflater, []
        while size > 0 and not inflater.eof:
            compressed = self._unread or self._file.read(_READ_BYTES)
            try:
                chunks.append(
                    inflater.decompress(compressed, min(size, _INFLATE_BYTES))
                )
            except zlib.error:
                raise CorruptRecordError("bad_gzip") from None
            if not (compressed or chunks[-1] or inflater.eof):
                raise CorruptRecordError("truncated")
            self._unread = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def recover(self, offset: int) -> None:
        """Skip to the end of a corrupt member or, if that fails, to the next gzip signature."""
        try:
            while self.read(_INFLATE_BYTES):
                pass
        except CorruptRecordError:
            self._file.seek(offset + 1)
            window = b""
            while _GZIP_MAGIC not in window and (chunk := self._file.read(_READ_BYTES)):
                window = window[1 - len(_GZIP_MAGIC) :] + chunk
            self._unread = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the current member's headers and its content block of Content-Length bytes."""
    buffer = b""
    while _DOUBLE_CRLF not in buffer:
        chunk = reader.read(max(_HEADER_STEP, len(buffer)))
        if not chunk or len(buffer) > _MAX_HEADER_BYTES:
            raise CorruptRecordError("bad_header")
        buffer += chunk
    header_bytes, _, body = buffer.partition(_DOUBLE_CRLF)
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    length_header = headers.get("content-length", "")
    if not (
        length_header.isascii() and length_header.isdigit() and len(length_header) < 20
    ):
        raise CorruptRecordError("bad_header")
    length = int(length_header)
    # Request one extra byte to detect trailing data after the record.
    body += reader.read(length + len(_DOUBLE_CRLF) + 1 - len(body))
    if body[length:] != _DOUBLE_CRLF:
        raise CorruptRecordError("bad_length")
    return headers, body[:length]


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    fields = [line.partition(":") for line in lines]
    if not version.startswith("WARC/") or not all(colon for _, colon, _ in fields):
        raise CorruptRecordError("bad_header")
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    _verify_digest(headers.get("warc-block-digest"), block, "bad_block_digest")
    digest_header = headers.get("warc-payload-digest")
    if headers.get("warc-type") == "revisit":
        algorithm, digest = (
            _parse_digest(digest_header) if digest_header else (None, b"")
        )
        return Record(
            offset, headers, None, digest.hex() if algorithm == "sha1" else None
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
    _verify_digest(digest_header, payload, "bad_payload_digest")
    return Record(offset, headers, payload, hashlib.sha1(payload).hexdigest())


def _verify_digest(digest_header: str | None, content: bytes, fault: str) -> None:
    if digest_header:
        algorithm, digest = _parse_digest(digest_header)
        if hashlib.new(algorithm, content).digest() != digest:
            raise CorruptRecordError(fault)


def _parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse `algorithm:value` into an algorithm and digest bytes. The value is hex or base32."""
    label, _, value = digest_header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError("unreadable_digest")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith(
            "="
        ):
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        raise CorruptRecordError("unreadable_digest") from None
