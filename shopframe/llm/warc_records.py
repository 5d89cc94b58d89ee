"""WARC 1.1 records of fetched pages: building single ones and reading them from an archive."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(33, 127)))


def sha1_hex(data: bytes) -> str:
    return hashlib.sha1(data, usedforsecurity=False).hexdigest()


def _label(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def digest_hex(label: str) -> str:
    """The bare lower-case hex form of a labelled base-32 digest."""
    return base64.b32decode(label.removeprefix("sha1:")).hex()


def build_record(record_id: str, page_id, url: str | None, date: str, digest: str, n_bytes: int,
                 payload: bytes = b"", refers_to: str | None = None) -> bytes:
    """One gzip member holding a ``response`` record, or a ``revisit`` without payload if it refers to another record.

    ``digest`` and ``n_bytes`` are those of the full payload in both cases.
    """
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
             + payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_PRINTABLE),
        "WARC-Payload-Digest": _label(digest),
        "WARC-Block-Digest": _label(sha1_hex(block)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<urn:uuid:{refers_to}>", "WARC-Profile": _PROFILE}
    if page_id is not None:
        headers["Page-ID"] = page_id
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _header_block(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of every record in a gzip stream; digests are checked."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while version := archive.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = _header_block(archive)
            block = archive.read(int(headers["content-length"]))
            if archive.read(4) != b"\r\n\r\n" or _label(sha1_hex(block)) != headers["warc-block-digest"]:
                raise ValueError(f"damaged record {headers['warc-record-id']}")
            head, _, payload = block.partition(b"\r\n\r\n")
            http = dict(line.lower().split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, http, payload
