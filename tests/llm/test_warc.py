"""Web archives: exact round trips, revisits, damaged records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import subprocess

from slicewright.llm import warc

PAGES = [
    (7, "http://a.example/ x", "<p>é</p>\r\n\r\n<p>\0</p>"), (3, None, "same"), (5, "u", "same"), (3, "u", "same"),
    (8, "u", None), (9, "u", ""), (None, "u", "same"), (10, "u", "x" * (17 << 20)), (11, "a\r\nWARC-Type: b", "last"),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark, tmp_path):
    warc.write_archives(pages(spark).coalesce(2), f"{tmp_path}/out")
    rows = warc.read_archives(spark, f"{tmp_path}/out").collect()
    assert len(rows) == len(PAGES) and all(r.valid for r in rows)
    kept = {r.record_id: bytes(r.payload).decode() for r in rows if r.record_type == "response"}
    assert kept == {"<urn:page:7>": PAGES[0][2], "<urn:page:3>": "same", "<urn:page:8>": "",
                    "<urn:page:10>": PAGES[7][2], "<urn:page:11>": "last"}
    assert sorted((r.record_id, r.refers_to, r.payload_bytes) for r in rows if r.record_type == "revisit") == [
        ("<urn:page:5>", "<urn:page:3>", 4), ("<urn:page:9>", "<urn:page:8>", 0), ("<urn:page:>", "<urn:page:3>", 4)]
    assert {r.target_uri for r in rows} == {"http://a.example/%20x", "u", None, "a%0D%0AWARC-Type:%20b"}


def test_archives_are_plain_gzip(spark, tmp_path):
    warc.write_archives(pages(spark), f"{tmp_path}/out", min_revisit_bytes=5)
    data = b"".join(gzip.decompress(open(f"{tmp_path}/out/{name}", "rb").read())
                    for name in os.listdir(f"{tmp_path}/out") if name.startswith("part"))
    assert data.count(b"WARC/1.1\r\n") == len(PAGES) and b"revisit" not in data


def test_damage_is_reported():
    whole = [gzip.compress(warc.page_record(i, "u", "text %d" % i * 50, None, "2020-01-01T00:00:00Z")) for i in range(3)]
    changed = gzip.compress(gzip.decompress(whole[1]).replace(b"text 1", b"text 2", 1))
    assert [warc.describe(r)["valid"] for r in warc.records(whole[0] + changed + whole[2])] == [True, False, True]
    assert [warc.describe(r)["valid"] for r in warc.records(whole[0] + whole[1][:-30])] == [True, False]
    assert [warc.describe(r)["valid"] for r in warc.records(whole[0] + b"no archive")] == [True, False]
    assert list(warc.records(b"")) == []
    found = [warc.describe(r) for r in warc.records(whole[0] + whole[1][:-30] + whole[2] + changed[30:] + whole[1])]
    assert [(r["record_id"], r["valid"]) for r in found if r["valid"]] == [(f"<urn:page:{i}>", True) for i in (0, 2, 1)]
    assert len(found) == 5


def test_other_tools_read_past_a_large_record(spark, tmp_path):
    """The gzip program stops at a zero byte between members."""
    warc.write_archives(pages(spark, PAGES[-2:]).coalesce(1), f"{tmp_path}/out")
    name, = (name for name in os.listdir(f"{tmp_path}/out") if name.startswith("part"))
    found = subprocess.run(["gzip", "-dc"], stdin=open(f"{tmp_path}/out/{name}", "rb"), capture_output=True, check=True)
    assert found.stdout.count(b"WARC/1.1\r\n") == 2 and not found.stderr


def test_empty_table(spark, tmp_path):
    warc.write_archives(pages(spark, []), f"{tmp_path}/out")
    assert warc.read_archives(spark, f"{tmp_path}/out").count() == 0


def test_job_equals_the_pages(spark, sf001):
    source = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    first = {}
    for r in source:
        first[r.html] = min(r.page_id, first.get(r.html, r.page_id))
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    expected = sorted((r.page_id, len((r.html or "").encode()), digest(r.html),
                       "response" if first[r.html] == r.page_id else "revisit",
                       None if first[r.html] == r.page_id else first[r.html], True) for r in source)
    assert sorted(map(tuple, warc.archive_job(spark, sf001).collect())) == expected
