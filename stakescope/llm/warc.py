"""Metadata and plain-text records derived from the responses of a web archive.

For every WARC response record the builder makes a metadata record, which
keeps the HTTP status line and headers, the title and the source's digests,
and for HTML and text payloads a conversion record with the visible text.  Both
refer to the response by its record id and keep its target URI and date; their
own ids follow from the response's, so a repeated run makes the same records.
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

RECORD_COLUMNS = (
    "record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_payload_digest string, block_digest string, content_length long, record string"
)
HIDDEN = ("script", "style", "noscript", "template", "head")
HIDDEN_START = re.compile(rf"(?i)<!--|<!doctype\b|<({'|'.join(HIDDEN)})\b")
HIDDEN_END = {name: re.compile(rf"(?i)</{name}\s{{0,9}}>") for name in HIDDEN} | {"!--": re.compile("-->"), "!doctype": re.compile(">")}
BREAKS = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|pre|blockquote)\b[^>]*>")
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE_START, TITLE_END = re.compile(r"(?i)<title(?:\s[^<>]*)?>"), re.compile(r"(?i)</title\s{0,9}>")
CHUNK = re.compile(rb"\s{0,9}([0-9a-fA-F]{1,15})[^\r\n]*\r\n")
CHARSET = re.compile(r"(?i)charset=[\"']?([\w.:-]+)")


def digest(block: bytes) -> str:
    """The usual form of digests in archives: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _shown(page: str) -> str:
    """``page`` without comments, scripts and the like, in one scan from start to end.

    The start of one that never ends stays, and no end is looked for again after it.
    """
    kept, at, look = [], 0, 0
    endless: set[str] = set()
    while start := HIDDEN_START.search(page, look):
        name = start[1].lower() if start[1] else start[0][1:].lower()
        end = None if name in endless else HIDDEN_END[name].search(page, start.end())
        if end:
            kept += [page[at : start.start()], " "]
            at = look = end.end()
        else:
            endless.add(name)
            look = start.end()
    return "".join(kept) + page[at:]


def visible_text(page: str) -> str:
    """Text of an HTML page in reading order, one line per block, without scripts and markup."""
    page = _shown(page)
    tags = page.rfind(">") + 1  # no tag ends behind it, so none is looked for there
    text = html.unescape(TAG.sub("", BREAKS.sub("\n", page[:tags])) + page[tags:])
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _title(page: str) -> str | None:
    start = TITLE_START.search(page)
    end = TITLE_END.search(page, start.end()) if start else None
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def _inflated(body: bytes, wbits: int) -> bytes | None:
    """All members of a compressed body as far as they can be read; None if nothing can."""
    parts, rest = [], body
    try:
        while rest:
            member = zlib.decompressobj(wbits=wbits)
            parts.append(member.decompress(rest))
            rest = member.unused_data
    except zlib.error:  # damaged, or padding after the last member
        pass
    return b"".join(parts) if parts or not body else None


def _head(raw: bytes) -> tuple[list[str], list[tuple[str, str]], bytes]:
    """Header lines, all header fields with lower-case names, and what follows the blank line."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = (line.partition(":") for line in lines[1:])
    return lines, [(name.strip().lower(), value.strip()) for name, _, value in fields], rest


def _payload(headers: dict[str, str], body: bytes) -> bytes | None:
    """The body without transfer and content encodings, the last one applied first.

    Damaged data is kept as far as it can be read.  None stands for a body in an
    encoding that is unknown or not what the header says.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while m := CHUNK.match(body, at):
            size = int(m[1], 16)
            if not size:
                break
            parts.append(body[m.end() : m.end() + size])
            at = m.end() + size
        body = b"".join(parts)
    payload: bytes | None = body
    for encoding in reversed([e.strip().lower() for e in headers.get("content-encoding", "").split(",")]):
        if payload is None or encoding in ("", "identity"):
            continue
        if encoding in ("gzip", "x-gzip"):
            payload = _inflated(payload, 31)
        elif encoding == "deflate":  # by the standard with a zlib header, in practice often without
            framed = _inflated(payload, 15)
            payload = _inflated(payload, -15) if framed is None else framed
        else:
            payload = None
    return payload


def _decoded(body: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(response: bytes) -> list[tuple]:
    """The derived records of one response record; none for other or unreadable records."""
    lines, warc_fields, block = _head(response)
    warc = dict(warc_fields)
    source = warc.get("warc-record-id", "")
    if not lines[0].startswith("WARC/") or warc.get("warc-type") != "response" or not source:
        return []
    if warc.get("content-length", "").isdigit():
        block = block[: int(warc["content-length"])]
    http_lines, http_fields, body = _head(block)
    http = dict(http_fields)
    payload, kind = _payload(http, body), http.get("content-type", "").lower()
    source_digest = warc.get("warc-payload-digest") or digest(body)
    is_html = "html" in kind
    page = _decoded(payload, kind) if payload is not None and (is_html or kind.startswith("text/")) else None
    ids = {t: f"<{uuid.uuid5(uuid.NAMESPACE_URL, source + ' ' + t).urn}>" for t in ("metadata", "conversion")}
    title = _title(page) if page is not None and is_html else None
    fields = [
        ("source-payload-digest", source_digest), ("source-block-digest", warc.get("warc-block-digest") or digest(block)),
        ("http-status-line", http_lines[0]), *((f"http-header-{k}", v) for k, v in http_fields),
        *([("title", title)] if title is not None else []),
        *([("unreadable-content-encoding", http["content-encoding"])] if payload is None else []),
        *([("converted-to", ids["conversion"])] if page is not None else []),
    ]
    blocks = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    if page is not None:
        blocks.append(("conversion", "text/plain;charset=utf-8", visible_text(page) if is_html else page))
    rows = []
    for record_type, content_type, text in blocks:
        own = text.encode("utf-8", "replace")
        head = {
            "WARC-Type": record_type, "WARC-Record-ID": ids[record_type], "WARC-Refers-To": source,
            "WARC-Target-URI": warc.get("warc-target-uri"), "WARC-Date": warc.get("warc-date"),
            "WARC-Block-Digest": digest(own), "Content-Type": content_type, "Content-Length": str(len(own)),
        }
        written = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
        rows.append((record_type, ids[record_type], source, warc.get("warc-target-uri"), warc.get("warc-date"), source_digest,
                     head["WARC-Block-Digest"], len(own), f"WARC/1.1\r\n{written}\r\n{own.decode()}"))
    return rows


def derive_records(responses: DataFrame, key: str | None = None) -> DataFrame:
    """Metadata and conversion records of every response in the binary column ``record``.

    The column ``key``, if named, is carried over.  Records that are null, of
    another type, or have no record id yield nothing; a response that isn't
    text, or whose encoding can't be read, yields metadata only.  Repeated responses yield repeated records.
    """
    names = ([key] if key else []) + [c.split()[0] for c in RECORD_COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [(i, *row) for i, raw in enumerate(part.column("record")) for row in derive(raw.as_py() or b"")]
                columns = list(zip(*rows)) or [[]] * 10
                types = [pa.string()] * 7 + [pa.int64(), pa.string()]
                keys = [part.column(key).take(pa.array(columns[0], pa.int64()))] if key else []
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c, t) for c, t in zip(columns[1:], types))], names)

    kept = f"{key} {responses.schema[key].dataType.simpleString()}, " if key else ""
    return responses.select(*([key] if key else []), "record").mapInArrow(run, kept + RECORD_COLUMNS)


def write_records(records: DataFrame, path: str) -> None:
    """Write the column ``record`` as WARC files, compressed, records one after another."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
