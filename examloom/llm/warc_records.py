"""Serialization, parsing and validation of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from examloom.llm.zstd_frames import ArchiveError

# Versions the parser accepts, header fields required in every record, and the profile URI for digest-based revisits.
SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def format_record(
    page: Mapping, payload: bytes, original: Mapping | None, captured_at: datetime
) -> bytes:
    """Serialize a page (`page_id` and `url`) as a revisit record if `original` is given, otherwise as a response."""
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(
            page, payload_digest := _sha1_base32(payload)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, payload_digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return _format_header(SUPPORTED_VERSIONS[-1], fields) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict:
    """Parse a WARC record. Raises `ArchiveError` if its header, length or digests are invalid."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = _parse_header(header)
    block = body.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(body):
        raise ArchiveError("the record doesn't end with two line breaks")
    if not re.fullmatch(f"0*{len(block)}", fields["content-length"]):
        raise ArchiveError(
            f"content-length is {fields['content-length']}, but the block has {len(block)} bytes"
        )
    _verify_digest(fields, "warc-block-digest", block)

    if fields["warc-type"] == "revisit":
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
        digest = _sha1_base32(payload)
        if not fields.keys() & {"warc-truncated", "warc-segment-number"}:
            _verify_digest(fields, "warc-payload-digest", payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
        "payload": payload,
        "payload_digest": digest,
    }


def _parse_header(header: bytes) -> dict[str, str]:
    """Return the header fields keyed by lowercase name, unfolding continuation lines and joining repeated fields."""
    try:
        version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
    except UnicodeDecodeError:
        raise ArchiveError("the header isn't UTF-8") from None
    if version not in SUPPORTED_VERSIONS:
        raise ArchiveError("the record doesn't start with a known version")
    fields = {}
    for line in lines:
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise ArchiveError("a header line isn't a named field")
        name, value = field_match[1].lower(), field_match[2].strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise ArchiveError("warc-date isn't a UTC time")
    return fields


def _verify_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        digest = hashlib.new(algorithm, content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ArchiveError(f"{field_name} doesn't match")


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _format_target_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", _URI_SAFE_CHARS)


def _build_record_id(page: Mapping, payload_digest: str) -> str:
    """Build a deterministic record ID, so task retries reproduce it and a revisit can derive its original's ID."""
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], payload_digest))).urn}>"
