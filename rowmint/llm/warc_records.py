"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message has invalid framing."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, allowing random access by offset. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"".join([b"WARC/1.1\r\n", header.encode(), _CRLF, block, _CRLF, _CRLF]),
        1,
        mtime=0,
    )


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the WARC format `sha1:<base32>`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def has_digest_mismatch(data: bytes, declared_digest: str | None) -> bool:
    """Return whether the data fails its declared base16, base32 or base64 digest.

    A missing digest or an unsupported algorithm does not count as a mismatch.
    """
    label, _, value = (declared_digest or "").rstrip("=").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    expected_by_encoder = {
        base64.b16encode: value.upper(),
        base64.b32encode: value.upper(),
        base64.b64encode: value,
    }
    return all(
        encode(digest).decode().rstrip("=") != expected
        for encode, expected in expected_by_encoder.items()
    )


def read_records(
    stream: BinaryIO, max_block_bytes: int
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield (fields, block) per record, with lowercase field names. The block is None if over `max_block_bytes`."""
    while version_line := stream.readline(_MAX_HEADER_BYTES):
        if not version_line.startswith(b"WARC/1."):
            raise FramingError("a record does not start with its version")
        fields = _read_fields(stream)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise FramingError("a record has no length")
        length = int(fields["content-length"])
        block = None
        if length <= max_block_bytes:
            block = stream.read(length)
        else:
            while length and (skipped := stream.read(min(length, 1 << 20))):
                length -= len(skipped)
        if stream.read(4) != _CRLF * 2:
            raise FramingError("a record does not end at its length")
        yield fields, block


def build_http_header(is_chunked: bool, content_length: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML payload."""
    framing_header = (
        "Transfer-Encoding: chunked"
        if is_chunked
        else f"Content-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{framing_header}\r\n\r\n".encode()


def encode_chunked_body(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to the payload."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the response body with chunked transfer encoding removed. Content encodings such as gzip are preserved."""
    stream = io.BytesIO(message)
    if not stream.readline().startswith(b"HTTP/"):
        raise FramingError("a response has no status line")
    fields = _read_fields(stream)
    if fields.get("transfer-encoding", "").lower().endswith("chunked"):
        return _decode_chunked_body(message, stream.tell())
    return message[stream.tell() :]


def _decode_chunked_body(message: bytes, offset: int) -> bytes:
    chunks = []
    while header_match := _CHUNK_HEADER_PATTERN.match(message, offset):
        chunk_size = int(header_match[1], 16)
        if chunk_size == 0:
            return b"".join(chunks)
        offset = header_match.end() + chunk_size + len(_CRLF)
        if message[offset - len(_CRLF) : offset] != _CRLF:
            break
        chunks.append(message[header_match.end() : header_match.end() + chunk_size])
    raise FramingError("a chunked body does not end in its last chunk")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. A line starting with whitespace continues the previous field."""
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (_CRLF, b"\n"):
        if not line.endswith(b"\n"):
            raise FramingError("a header does not end")
        remaining_bytes -= len(line)
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            key, _, value = line.partition(b":")
            name = key.strip().lower().decode(errors="replace")
            fields[name] = value.strip().decode(errors="replace")
    return fields
