"""Web archives: exact round trips, and files laid out in other ways. All pages are made up."""

import gzip
import hashlib
from pathlib import Path

import pytest

from gradeframe.llm import warc

BODY = "<p>" + "shared payload " * 20


def capture(kind, name, content, **more):
    """One record as other tools write it."""
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in more.items())
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\n{head}"
            f"content-length: {len(content)}\r\n\r\n").encode() + content + b"\r\n\r\n"


def test_round_trip(spark, scratch_dir):
    inner = "x" * 90 + "\r\n\r\n" + capture("response", "fake", b"not a record of its own").decode()
    texts = [BODY, None, "", BODY, "short", "short", inner, "ends in line breaks\r\n\r\n", "ends in a return\r", "é東🙂" * 40,
             BODY, "\r\n", "y" * 300_000, "\n\r\n\r" * 50, "z" * 99, "z" * 99, "z" * 100, "z" * 100]
    rows = [(k, f"https://site.test/a b/{k}?q#top" if k % 4 else None, t, "clash") for k, t in enumerate(texts)]
    rows = [*rows, rows[0], (None, "odd\r\nurl", BODY, "clash")]  # a repeated row, and one without an id
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, record_id string").repartition(5)
    warc.write_archives(pages, f"{scratch_dir}/w")
    found = warc.assemble(warc.read_records(spark, f"{scratch_dir}/w")).collect()
    assert len(found) == len(texts) + 1
    originals = {BODY: 0, "z" * 100: 16}
    for r in found:
        notes, = r.metadata
        key = int(notes["page-id"]) if "page-id" in notes else None
        text = BODY if key is None else texts[key] or ""
        first = originals.get(text, key)
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        assert (r.record_type, notes.get("original-page-id")) == (("response", None) if first == key else ("revisit", str(first)))
        assert bytes(r.payload) == (text.encode() if first == key else b"")
        assert r.target_uri == r.request.target_uri and (r.target_uri is None) == (key is not None and key % 4 == 0)


@pytest.mark.parametrize("suffix", ["", ".gz"])
def test_archives_of_other_tools(spark, scratch_dir, suffix):
    http = b"HTTP/1.1 200 OK\r\nX-One: 1\r\n\r\n"
    big = b"line\r\n" * 40_000
    records = [
        capture("warcinfo", "info", b"software: other\r\n", Content_Type="application/warc-fields"),
        capture("response", "a", http + big, Content_Type="application/http; msgtype=response", WARC_Concurrent_To="<urn:ask-a>"),
        capture("request", "ask-a", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http"),
        capture("resource", "b", b"\x00\xff\r\n\xfe", Content_Type="image/png"),
        capture("metadata", "notes-b", b"via: a\r\nvia: c", WARC_Concurrent_To="<urn:b>", Content_Type="application/warc-fields"),
        capture("request", "lost", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http"),
    ]
    for name in ("one", "same"):  # the same records in two files
        data = b"".join(gzip.compress(r) for r in records) if suffix else b"".join(records)
        Path(scratch_dir, f"{name}.warc{suffix}").write_bytes(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # plain files are split
    try:
        found = {r.record_id: r for r in warc.assemble(warc.read_records(spark, scratch_dir)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found.keys() == {"urn:a", "urn:b", "urn:lost"}
    assert bytes(found["urn:a"].payload) == big and found["urn:a"].fields == {"x-one": "1"} and found["urn:a"].request is not None
    assert bytes(found["urn:b"].payload) == b"\x00\xff\r\n\xfe" and found["urn:b"].metadata == [{"via": "c"}]
    assert found["urn:lost"].record_type is None


def test_broken_off_file():
    whole = capture("response", "a", b"12345")
    lines = (b"rubbish\r\n" + whole + capture("response", "b", b"1234567890")[:-12]).split(b"\r\n")
    assert [content for _, content in warc.parse_records(iter(lines))] == [b"12345", b"12"]


def test_no_pages(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch_dir}/none")
    assert warc.assemble(warc.read_records(spark, f"{scratch_dir}/none")).count() == 0
