"""Web archives: pages come back as they were written. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from logscope.llm import warc

LONG = "<p>été 日本 🎈</p>\r\n" * 20_000
PAGES = [
    (1, "http://a.example/", "x" * 1000),
    (2, "http://b.example/", "x" * 1000),
    (3, "http://c.example/", "x" * 999),
    (4, "http://d.example/", "x" * 999),
    (5, None, None),
    (6, "http://e.example/?q=a\r\nb", ""),
    (7, "http://f.example/", LONG),
    (7, "http://f.example/", LONG),
    (8, "http://g.example/", LONG + "WARC/1.1\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
    (None, "http://h.example/", "x" * 1000),
    (None, "http://i.example/", "y" * 1000),
    (9, "http://j.example/", "WARC-Segment-Number: 1"),
]


@pytest.fixture()
def archives(spark, tmp_dir):
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages.repartition(3), f"{tmp_dir}/warc")
    return f"{tmp_dir}/warc"


def test_pages_come_back(spark, archives):
    found = warc.read_archives(spark, archives).collect()
    assert all(r.intact for r in found)
    kinds = {1: ("revisit", 2), None: ("revisit", 2)}
    expected = []
    for page, url, html in PAGES:
        payload = (html or "").encode()
        kind, refers = kinds.get(page, ("response", None)) if payload[:1] != b"y" else ("response", None)
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        own = payload if kind == "response" else None
        expected.append((page, refers, url, kind, own, len(payload), hashlib.sha1(payload).hexdigest(), True))
    rows = [(*r[:4], None if r[4] is None else bytes(r[4]), *r[5:]) for r in found]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_records_are_whole_and_segmented(archives):
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(archives).glob("part-*"))
    assert data.startswith(warc.VERSION + b"WARC-Type: ") and data.endswith(b"\r\n\r\n")
    assert data.count(b"WARC-Type: continuation") > 2 * len(LONG.encode()) // warc.SEGMENT
    at = 0
    while at < len(data):
        head, _, rest = data[at:].partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert size <= warc.SEGMENT and rest[size : size + 4] == b"\r\n\r\n"
        at += len(head) + size + 8


def test_a_missing_or_damaged_segment_is_noticed():
    body = b"z" * 200_000
    records = [r.removeprefix(warc.VERSION) for r in warc.page_records("1", "u", body, hashlib.sha1(body).hexdigest(), None, "d")]
    assert len(records) == 4 and warc.reassembled(records)["payload"] == body
    for wrong in (records[:-1], [records[0], *records[2:]], [records[0][:-5], *records[1:]]):
        assert warc.reassembled(wrong)["payload"] is None and not warc.reassembled(wrong)["intact"]
    assert warc.reassembled(records[1:]) is None


def test_chunks_of_other_servers():
    assert warc.unchunked(b"3;name=x\r\nabc\r\n00A\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n") == b"abc0123456789"
    assert warc.unchunked(b"4\r\nabc\r\n0\r\n\r\n") is None and warc.unchunked(b"") is None


def test_no_pages(spark, tmp_dir):
    warc.write_archives(spark.createDataFrame([], "page_id string, url string, html string"), f"{tmp_dir}/none")
    assert warc.read_archives(spark, f"{tmp_dir}/none", "string").count() == 0
