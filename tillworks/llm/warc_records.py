"""Encode and decode WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_WARC_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER = re.compile(
    _WARC_MAGIC.pattern + rb"((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n){1,256})\r\n"
)
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 8 << 10
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, the conventional WARC digest format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Encode a response record, or a revisit with only the HTTP header if ``refers_to`` is set."""
    digest = payload_digest(payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    if len(fields["WARC-Target-URI"]) > _MAX_HEADER_BYTES // 2:
        fields["WARC-Target-URI"] = f"urn:sha1:{payload_digest(url.encode())}"
    return _format_header("WARC/1.1", fields) + block + _RECORD_END


def compress(record: bytes) -> bytes:
    """Compress a record into a single gzip member."""
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS)


def decode(data: bytes, compressed: bool) -> dict:
    """Decode a record's fields and payload. Raises ``ValueError`` if not exactly one record."""
    record = zlib.decompress(data, _GZIP_WBITS) if compressed else data
    header = _HEADER.match(record)
    if _record_end(header) != len(record) or not record.endswith(_RECORD_END):
        raise ValueError("The record does not end where its header says.")
    fields = _parse_header_fields(header[1])
    payload = record[header.end() : -len(_RECORD_END)]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_RECORD_END)
    metadata = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
    }
    if metadata["record_type"] == "revisit":
        return metadata | {
            "payload_bytes": _parse_int(
                _parse_header_fields(http_header).get("content-length")
            ),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None,
        }
    return metadata | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }


def find_record_candidates(
    file: pa.NativeFile, start: int, stop: int, compressed: bool
) -> Iterator[tuple[int, int]]:
    """Yield (offset, successor offset) for each candidate record that begins in [start, stop)."""
    data = file.read_at(stop - start + _MAX_HEADER_BYTES, start)
    file_size = file.size()
    for magic in (_GZIP_MAGIC if compressed else _WARC_MAGIC).finditer(data):
        if start + magic.start() >= stop:
            return
        if compressed:
            end = _find_gzip_member_end(file, start, memoryview(data), magic.start())
        else:
            end = _record_end(_HEADER.match(data, magic.start()))
        if end is not None and start + end <= file_size:
            yield start + magic.start(), start + end


def _record_end(header: re.Match | None) -> int | None:
    length = (
        _parse_int(_parse_header_fields(header[1]).get("content-length"))
        if header
        else None
    )
    return (
        None
        if length is None or length < 0
        else header.end() + length + len(_RECORD_END)
    )


def _find_gzip_member_end(
    file: pa.NativeFile, start: int, data: memoryview, offset: int
) -> int | None:
    """Decompress the member at ``data[offset]`` to find its end, reading past ``data`` if needed."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof and b"WARC/".startswith(prefix):
        chunk = data[offset : offset + _INFLATE_CHUNK_BYTES] or file.read_at(
            _INFLATE_CHUNK_BYTES, start + offset
        )
        if not chunk:
            return None
        try:
            prefix = (prefix + decompressor.decompress(chunk)[:5])[:5]
        except zlib.error:
            return None
        offset += len(chunk)
    return offset - len(decompressor.unused_data) if prefix == b"WARC/" else None


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _RECORD_END


def _parse_header_fields(lines: bytes) -> dict[str, str]:
    matches = _HEADER_FIELD_PATTERN.findall(lines.decode(errors="replace"))
    return {name.lower(): value.rstrip() for name, value in matches}


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
