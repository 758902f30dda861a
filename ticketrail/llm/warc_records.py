"""Encode and decode WARC 1.1 records of fetched pages. Each record is an independently readable gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from urllib.parse import quote

from ticketrail.errors import InvalidInputError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


def encode_record(page: dict, date: str) -> bytes:
    """Encode a page as a gzipped WARC record.

    ``page`` holds ``page_id``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest`` and ``record_type``.
    A revisit record stores only the HTTP headers and references the response given by ``refers_to``.
    """
    digest = page["payload_digest"]
    is_revisit = page["record_type"] == "revisit"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE
        )
        + compressor.flush()
    )


def decode_record(member: bytes) -> dict:
    """Decode a gzipped WARC record, verifying a response's payload against its digest. A revisit has no payload."""
    try:
        warc_headers, body = _parse_headers(zlib.decompress(member, _GZIP_WBITS))
        length = int(warc_headers["content-length"])
        digest = base64.b32decode(
            warc_headers["warc-payload-digest"].removeprefix("sha1:")
        ).hex()
        payload = (
            None
            if warc_headers["warc-type"] == "revisit"
            else _parse_headers(body[:length])[1]
        )
    except (zlib.error, KeyError, ValueError) as exc:
        raise InvalidInputError(f"not a whole WARC record: {exc}") from exc
    if body[length:] != _BLANK_LINE or (
        payload is not None and hashlib.sha1(payload).hexdigest() != digest
    ):
        raise InvalidInputError("a WARC record does not match its own length or digest")
    return {
        "page_id": int(warc_headers["page-id"]) if "page-id" in warc_headers else None,
        "target_uri": warc_headers.get("warc-target-uri"),
        "record_type": warc_headers["warc-type"],
        "record_id": warc_headers.get("warc-record-id"),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, body = message.split(_BLANK_LINE, 1)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
