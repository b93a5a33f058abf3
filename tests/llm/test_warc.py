"""Archives give back what was written, and damage is noticed."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections import defaultdict

import pytest

from cellpress.llm import warc


def expected(pages):
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[html or ""].append(page_id)
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = max(p for p in groups[html or ""] if p is not None) if len(data) >= 1000 else page_id
        yield page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if page_id == first else "revisit", None if page_id == first else first


def test_round_trip(spark, tmp_path):
    long, very_long = "<p>é</p>\r\n\r\n" * 100, "x" * 3_000_000
    pages = [(1, "http://a/ b\n", long), (2, None, long), (7, "http://a/%20", long), (3, "é", ""), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (8, "u", very_long), (8, "u", very_long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", warc.F.lit(1))
    archives = warc.write_archives(df, str(tmp_path / "archives"), archive_bytes=500)
    rows = warc.read_archives(archives).collect()
    key = lambda r: (r[0], r[1])
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows], key=key) == sorted(expected(pages), key=key)
    stored = {r.page_id: r.payload for r in rows if r.record_type == "response"}
    assert stored[7] == long.encode() and stored[8] == very_long.encode() and stored[4] == b""


def test_no_pages_make_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(none, str(tmp_path / "none"))).count() == 0


def parsed(data):
    return [warc.parse(*r) for r in warc.records(io.BytesIO(data))]


def test_damage_is_noticed():
    good = warc.record(1, "u", b"abc" * 50, None, None, "2024-03-01T00:00:00Z")
    assert [r["payload"] for r in parsed(good * 3)] == [b"abc" * 50] * 3
    content = gzip.decompress(good)
    damaged = (good[:-9], content.replace(b"abcabc", b"abcabd", 1), content[:-5], content + b"x", content.replace(b"Content-Length", b"Content-Size"))
    for bad in damaged:
        with pytest.raises(warc.DamagedArchiveError):
            parsed(bad)


def made_up_archive():
    """Records as other tools write them, made up for the test: ids of their own, few digests, bodies in chunks, headers that go on."""
    def one(kind, block, *headers, mime="application/http; msgtype=response"):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 2020-02-02T02:02:02Z", f"Content-Type: {mime}",
                 f"Content-Length: {len(block)}", *headers]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    chunked = b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n4;x=y\r\nWiki\r\n5\r\npedia\r\n0\r\n\r\n"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"Wikipedia").digest()).decode()
    return [
        one("warcinfo", b"software: some crawler\r\n", mime="application/warc-fields"),
        one("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "WARC-Target-URI: <http://a/>", mime="application/http; msgtype=request"),
        one("response", chunked, "WARC-Target-URI: http://a/\r\n  b", f"WARC-Payload-Digest: {sha1}"),
        one("response", chunked, "WARC-Payload-Digest: sha256:" + hashlib.sha256(chunked.partition(b"\r\n\r\n")[2]).hexdigest()),
        one("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nno chunks"),
        one("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", "WARC-Refers-To-Target-URI: http://a/", f"WARC-Payload-Digest: {sha1}"),
        one("revisit", b"", "WARC-Payload-Digest: none:at-all"),
        one("resource", b"\x00\xff" * 700_000, "WARC-Target-URI: file:/x", mime="image/png"),
        one("metadata", b"", mime="application/warc-fields"),
        one("response", b"HTTP/1.1 200 OK\r\n\r\ncut", "WARC-Truncated: length", f"WARC-Payload-Digest: {sha1}")]


def test_archives_of_other_tools_are_read(spark, tmp_path):
    made = made_up_archive()
    files = {"members.warc.gz": b"".join(map(gzip.compress, made)), "whole.warc.gz": gzip.compress(b"".join(made)), "plain.warc": b"".join(made)}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
        rows = warc.read_archives(spark.createDataFrame([(str(tmp_path / name),)], "path string")).collect()
        assert [r.record_type for r in rows] == ["warcinfo", "request", "response", "response", "response", "revisit", "revisit", "resource", "metadata", "response"]
        assert [r.payload for r in rows[2:7]] == [b"Wikipedia", b"Wikipedia", b"no chunks", None, None]
        assert rows[5].payload_digest == rows[2].payload_digest == hashlib.sha1(b"Wikipedia").hexdigest() and rows[6].payload_digest is None
        assert (rows[1].url, rows[2].url, rows[5].refers_to_url) == ("http://a/", "http://a/  b", "http://a/") and rows[7].payload_bytes == 1_400_000
        assert len({r.record_id for r in rows}) == 10 and {r.page_id for r in rows} == {None}


def test_written_records_have_ids_of_their_own(spark, tmp_path):
    pages = [(1, "http://a", "x" * 2000)] * 3 + [(None, "http://b", "x" * 2000), (None, None, "y")] * 2 + [(0, "http://c", "x" * 2000)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    rows = warc.read_archives(archives).collect()
    assert len({r.record_id for r in rows}) == len(rows) == len(pages)
    assert {(r.page_id, r.refers_to, r.refers_to_url) for r in rows if r.record_type == "revisit"} == {(None, 1, "http://a"), (0, 1, "http://a")}


def test_pages_of_the_smallest_tables(spark, tables_root):
    pages = [tuple(r) for r in spark.read.parquet(f"{tables_root}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, warc.archived_pages(spark, tables_root).collect())) == sorted(expected(pages))
