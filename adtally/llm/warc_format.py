"""The WARC 1.1 record format (ISO 28500), with one gzip member per record to allow random access."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from adtally.errors import JobError

# Constants defined by the WARC specification.
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchive(JobError):
    """Raised when an archive is truncated or does not match its digests or manifest."""


class Page(NamedTuple):
    """Input for one record. A duplicate page references the canonical page in `refers_to` and needs no `payload`."""

    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A parsed record. The size and digest describe the full payload, even for revisit records."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def encode_record(
    page: Page, occurrence: int, date: str, compression_level: int
) -> bytes:
    """Encode a page as a compressed record. Headers depend only on the arguments, so the output is deterministic.

    `occurrence` is the number of earlier records with the same page id and payload, and keeps record ids unique.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page.payload_bytes
    )
    block += _BLANK_LINE + (page.payload if page.refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if page.refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page.page_id, page.payload_digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.page_id, page.url),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page.payload_digest)),
        "Page-ID": page.page_id,
    }
    if page.refers_to is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page.refers_to, page.payload_digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(
                page.refers_to, page.refers_to_url
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page.refers_to,
        }
    headers |= {"Content-Type": _HTTP_RESPONSE, "Content-Length": len(block)}
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        _VERSION + lines.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def read_records(compressed: BinaryIO) -> Iterator[Record]:
    """Stream the response and revisit records in a file, validating the length and digests of each."""
    try:
        with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
            while version := stream.readline():
                if version != _VERSION:
                    raise CorruptArchive(f"a record begins with {version[:20]!r}")
                headers = {}
                while line := stream.readline().rstrip(b"\r\n"):
                    name, _, value = line.decode().partition(": ")
                    headers[name] = value
                block = stream.read(int(headers["Content-Length"]))
                if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                    raise CorruptArchive(
                        f"record {headers['WARC-Record-ID']} has the wrong length"
                    )
                yield _parse_and_verify_record(headers, block)
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchive(f"unreadable record: {error!r}") from error


def _parse_and_verify_record(headers: dict[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    digest_inputs = {"WARC-Block-Digest": block} | (
        {"WARC-Payload-Digest": payload} if is_response else {}
    )
    for name, content in digest_inputs.items():
        if headers[name] != _format_digest(hashlib.sha1(content).digest()):
            raise CorruptArchive(
                f"record {headers['WARC-Record-ID']} does not match its {name}"
            )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id,
        url=headers["WARC-Target-URI"],
        record_type=headers["WARC-Type"],
        record_id=headers["WARC-Record-ID"],
        payload_bytes=(
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length: ")[2])
        ),
        payload_digest=base64.b32decode(
            headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        refers_to=refers_to,
        payload=payload if is_response else None,
    )


def _record_id(page_id: int | None, payload_digest: str, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{payload_digest}:{occurrence}').urn}>"


def _target_uri(page_id: int | None, url: str | None) -> str:
    return (
        _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()
