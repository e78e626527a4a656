"""Encode and decode web pages as individually gzip-compressed WARC 1.1 records."""

import base64
import hashlib
import zlib
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Punctuation that RFC 3986 allows in a URI.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def encode_record(page: dict, date: str) -> bytes:
    """Encode a response record with the page's `payload`, or a revisit record without it if `refers_to` is set."""
    is_response = page["refers_to"] is None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] if is_response else b""
    )
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _format_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _format_record_id(page["refers_to"], page["digest"]),
        }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        level=3,
        wbits=_GZIP_WBITS,
    )


def decode_record(member: bytes, digest: str) -> dict:
    """Decode a gzip member into page fields. Raise `ValueError` if it is corrupt or does not match `digest`."""
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"the WARC record with digest {digest} is damaged") from error
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    is_response = fields["WARC-Type"] == "response"
    actual_digest = (
        _format_digest(hashlib.sha1(payload).digest())
        if is_response
        else fields["WARC-Payload-Digest"]
    )
    if actual_digest != _format_digest(bytes.fromhex(digest)):
        raise ValueError(f"the index lists digest {digest} for another WARC record")
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else _parse_page_id(fields["WARC-Refers-To"]),
        "payload": payload,
    }


def _encode_headers(first_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    digits = record_id.split(":")[2]
    return int(digits) if digits else None
