"""Serialize and parse WARC 1.1 records. Each is compressed as a separate gzip member to allow range reads."""

import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"
# WARC-Target-URI for pages without a URL.
DEFAULT_TARGET_URI = "about:blank"
# The zlib wbits value that selects the gzip container.
GZIP_WBITS = 31


class Record(NamedTuple):
    """A record's WARC header fields and HTTP payload. The payload is empty for revisit records."""

    fields: dict[str, str]
    payload: bytes


def write_record(
    capture: dict, payload: bytes, digest: str, original: dict | None, level: int
) -> bytes:
    """Serialize a response, or a revisit of ``original``. Captures need ``key``, ``page_id``, ``url`` and ``date``."""
    block = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]),
        level,
        GZIP_WBITS,
    )


def read_record(member: bytes) -> Record:
    """Parse a record from one gzip member. Raises if the framing is invalid or a response's digest does not match."""
    header, _, body = zlib.decompress(member, GZIP_WBITS).partition(HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != VERSION or body[length:] != HEADER_TERMINATOR:
        raise ValueError(
            f"Record {fields.get('WARC-Record-ID')} is not framed as {VERSION}"
        )
    payload = body[:length].partition(HEADER_TERMINATOR)[2]
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    return Record(fields, payload)


def _record_id(capture: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture['key'] + digest).urn}>"


def _encode_target_uri(capture: dict) -> str:
    """Return the capture's URL, percent-encoding characters that are unsafe in a header."""
    return quote(capture["url"] or DEFAULT_TARGET_URI, safe=string.punctuation)
