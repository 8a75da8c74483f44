"""Derived archive records, from responses made up for the test."""

from __future__ import annotations

import glob
import gzip
import time
import zlib

from stakescope.llm import warc

PAGE = "<html><head><title>A &amp; B</title></head><body><script>x()</script><p>Grüße</p><p>two  words</p></body></html>"


def response(body: bytes, http: str = "Content-Type: text/html; charset=utf-8", record_id: str = "<urn:uuid:1>") -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_records_refer_to_their_response(spark, tmp_path):
    rows = [
        (1, response(PAGE.encode())), (2, response(gzip.compress(b"plain"), "Content-Type: text/plain\r\nContent-Encoding: gzip")),
        (3, response(b"\x89PNG", "Content-Type: image/png")), (4, None), (5, b"junk"), (6, response(b"", record_id="")),
        (7, response(b"3\r\nabc\r\n0\r\n\r\n", "Content-Type: text/plain\r\nTransfer-Encoding: chunked")),
    ]
    records = warc.derive_records(spark.createDataFrame(rows, "page_id long, record binary"), "page_id")
    got = {(r.page_id, r.record_type): r for r in records.collect()}
    assert set(got) == {(1, "metadata"), (1, "conversion"), (2, "metadata"), (2, "conversion"), (3, "metadata"), (7, "metadata"), (7, "conversion")}
    text = {k[0]: r.record.partition("\r\n\r\n")[2] for k, r in got.items() if k[1] == "conversion"}
    assert text == {1: "Grüße\ntwo words", 2: "plain", 7: "abc"}
    one = got[1, "metadata"]
    assert one.refers_to == "<urn:uuid:1>" and "title: A & B\r\n" in one.record and one.target_uri == "http://a.example/"
    assert one.source_payload_digest == got[1, "conversion"].source_payload_digest == warc.digest(PAGE.encode())
    assert f"converted-to: {got[1, 'conversion'].record_id}\r\n" in one.record
    warc.write_records(records, str(tmp_path / "out"))
    written = b"".join(gzip.open(f).read() for f in glob.glob(str(tmp_path / "out" / "*.gz"))).decode()
    assert written.count("WARC/1.1\r\n") == 7 and all(r.record in written for r in got.values())


def test_repeated_headers_are_all_kept():
    http = "Content-Type: text/plain\r\nSet-Cookie: a=1\r\nVia: x\r\nset-cookie: b=2"
    metadata = warc.derive(response(b"text", http))[0][-1]
    assert [line for line in metadata.split("\r\n") if "cookie" in line] == ["http-header-set-cookie: a=1", "http-header-set-cookie: b=2"]


def test_all_members_of_a_compressed_body_are_read():
    http = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    for end in (b"", bytes(8)):
        conversion = warc.derive(response(gzip.compress(b"one ") + gzip.compress(b"two ") + gzip.compress(b"three") + end, http))[1][-1]
        assert conversion.endswith("\r\n\r\none two three")


def test_broken_pages_take_time_in_proportion():
    start = time.process_time()
    for broken in ("<script>", "<!--", "<a ", "<title>", "<!doctype ", "</div ", "<head><style>"):
        page = "<p>shown</p>" + broken * (1_000_000 // len(broken))
        assert warc.visible_text(page).startswith("shown")
        warc.derive(response(page.encode()))
    assert time.process_time() - start < 15


def test_encodings_are_undone_or_named():
    raw = zlib.compressobj(wbits=-15)
    raw_deflate = raw.compress(b"plain text") + raw.flush()
    twice = gzip.compress(gzip.compress(b"plain text"))
    for name, body in {"deflate": raw_deflate, "Deflate": zlib.compress(b"plain text"), "gzip, gzip": twice, "identity": b"plain text"}.items():
        records = warc.derive(response(body, f"Content-Type: text/plain\r\nContent-Encoding: {name}"))
        assert records[1][-1].endswith("\r\n\r\nplain text"), name
    for name, body in {"br": b"\x0b\x05\x80plain", "gzip": b"not compressed", "gzip, br": twice}.items():
        (metadata,) = warc.derive(response(body, f"Content-Type: text/html\r\nContent-Encoding: {name}"))
        assert metadata[0] == "metadata" and f"unreadable-content-encoding: {name}\r\n" in metadata[-1]


def test_hidden_parts_go_and_unclosed_ones_stay():
    assert warc.visible_text("a<!-- <p>x --><SCRIPT src=a>1<b</script >b<style>c</head>d<!doctype html>e > f < g") == "a bcd e > f < g"


def test_no_responses(spark):
    assert warc.derive_records(spark.createDataFrame([], "page_id long, record binary"), "page_id").collect() == []
