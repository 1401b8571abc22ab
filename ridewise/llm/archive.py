"""Derived web-archive records: metadata and plain-text conversions of captured responses.

Each WARC response record gives two records.  The ``conversion`` record holds the page as plain
text; the ``metadata`` record holds the source's HTTP headers and payload digest and names the
conversion.  Both refer to the response by its record id and keep its target URI and date, so a
reader can go from any derived record to its source.  Record ids are computed from the source id
and the record type, so a retried task writes the same records.

Results: a row that is missing, not a response record, or cut off within its headers gives
nothing.  A response without a page (no body, or not HTML or text) gets a metadata record only.
Chunked, gzip and deflate bodies are undone first; a body that is not coded as its headers say, or
in another coding, is taken as it lies.  Bytes that do not decode become replacement characters.  Digests found in the source are kept
as they are; a missing payload digest is computed.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
          "content_type string, block_digest string, source_digest string, block binary, record binary")

_UNSEEN = ("script", "style", "template", "noscript", "head")
_OPENS = re.compile(rf"(?ai)<(!--|!doctype|(?:{'|'.join(_UNSEEN)})\b)")
_CLOSES = {"!--": re.compile("-->"), "!doctype": re.compile(">")} | {
    name: re.compile(rf"(?ai)</{name}\s*>") for name in _UNSEEN}
_BREAKS = re.compile(r"(?i)</?(?:p|div|br|hr|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|main|aside|"
                     r"blockquote|pre|form|dl|dt|dd|figure|figcaption)\b[^>]*>")
_TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def without_unseen(page: str) -> str:
    """The page without comments, scripts and other elements that are not shown; unclosed ones stay.

    The end of a kind that is missing once is not looked for again, so the time follows the page's length.
    """
    parts, kept, at, unclosed = [], 0, 0, set()
    while found := _OPENS.search(page, at):
        kind, at = found[1].lower(), found.end()
        end = None if kind in unclosed else _CLOSES[kind].search(page, at)
        if end:
            parts.append(page[kept:found.start()])
            kept = at = end.end()
        else:
            unclosed.add(kind)
    return " ".join([*parts, page[kept:]])


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block."""
    page = without_unseen(page).replace("\n", " ")
    last = page.rfind(">") + 1  # no tag ends after it
    page = _TAGS.sub("", _BREAKS.sub("\n", page[:last])) + page[last:]
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; a repeated field keeps all its values."""
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            found[name] = f"{found[name]}, {value}" if name in found else value
    return found


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers), f"Content-Length: {len(block)}".encode()]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body, as far as it goes."""
    parts, at = [], 0
    while (size := _CHUNK.match(body, at)) and int(size[1], 16):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end():end])
        at = end + 2
    return b"".join(parts) if parts or size else body


def inflated(body: bytes, bare: bool) -> bytes:
    """The content of a gzip or deflate body, as far as it goes; ``bare`` streams may lack a header."""
    for window in (47, -15) if bare else (47,):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(window)
                for at in range(0, len(rest), 1 << 16):
                    parts.append(stream.decompress(rest[at:at + (1 << 16)]))
                    if stream.eof:
                        break
                rest = stream.unused_data + rest[at + (1 << 16):] if stream.eof else b""
        except zlib.error:
            if window < 0:  # plain text can look like the start of a bare stream
                parts = []
        if any(parts):
            return b"".join(parts)
    return body


def content(body: bytes, http: dict[str, str]) -> bytes:
    """The body without its content and transfer codings, the last applied undone first."""
    codings = f"{http.get('content-encoding', '')},{http.get('transfer-encoding', '')}".lower().split(",")
    for coding in reversed([c.strip() for c in codings]):
        if coding == "chunked":
            body = joined_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = inflated(body, coding == "deflate")
    return body


def derived_records(record: bytes | None) -> list[tuple]:
    """Rows of ``SCHEMA`` for one response record."""
    head, gap, block = (record or b"").partition(b"\r\n\r\n")
    warc = fields(head.split(b"\r\n")[1:])
    source = warc.get("warc-record-id")
    if not gap or not head.startswith(b"WARC/") or warc.get("warc-type", "").lower() != "response" or not source:
        return []
    if warc.get("content-length", "").isdigit():
        block = block[:int(warc["content-length"])]
    http_head, _, body = block.partition(b"\r\n\r\n")
    http_lines = http_head.split(b"\r\n")
    http = fields(http_lines[1:])
    uri, date = warc.get("warc-target-uri"), warc.get("warc-date")
    source_digest = warc.get("warc-payload-digest") or digest(body)

    def row(kind: str, content_type: str, made: bytes) -> tuple:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        block_digest = digest(made)
        headers = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source)]
        headers += [(k, v) for k, v in (("WARC-Target-URI", uri), ("WARC-Date", date)) if v is not None]
        headers += [("WARC-Block-Digest", block_digest), ("Content-Type", content_type)]
        return (own, kind, source, uri, date, content_type, block_digest, source_digest, made,
                write_record(headers, made))

    rows = []
    about = [f"source-payload-digest: {source_digest}"]
    kind = http.get("content-type", "text/html").lower()
    if kind.startswith(("text/", "application/xhtml")) and (body := content(body, http)):
        charset = _CHARSET.search(kind)
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        text = page_text(page) if "html" in kind else page
        rows.append(row("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
        about.append(f"conversion: {rows[0][0]}")
    about += [f"http-status: {http_lines[0].decode('utf-8', 'replace')}"]
    about += [f"http-header-{name}: {value}" for name, value in http.items()]
    rows.append(row("metadata", "application/warc-fields", "\r\n".join(about).encode("utf-8", "replace") + b"\r\n"))
    return rows


def derive(responses: DataFrame) -> DataFrame:
    """The linked conversion and metadata records of ``responses(id, record)``, raw WARC records.

    ``id`` is the caller's own number of the response and is kept in ``source_row``.
    """
    types = [pa.int64(), *[pa.string()] * 8, *[pa.binary()] * 2]
    schema = f"source_row long, {SCHEMA}"
    names = [f.split()[0] for f in schema.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for number, record in zip(batch.column("id").to_pylist(), batch.column("record")):
                found = derived_records(record.as_py())
                rows += [(number, *row) for row in found]
                held += sum(len(row[-1]) for row in found)
                if held > 1 << 24:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)

    return responses.select(F.col("id").cast("long").alias("id"), "record").mapInArrow(derived, schema)
