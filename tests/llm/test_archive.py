"""Web archives: records read back whole, copies as revisits, captures found by URL."""

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from critiq.llm import archive

# Made-up pages, with repeated payloads, ids and URLs.
PAGES = [
    (1, "http://www.Example.org/a?b=1", "<p>same"), (2, "https://example.org/", "<p>same"), (3, None, "<p>same"),
    (4, "http://www.example.org/a?b=1", None), (5, "//user@b.org:80/x y\r\nz", ""), (6, "", "é\r\n\r\n日本" * 3000),
    (6, "", "other"), (7, "mailto", "x"), (7, "mailto", "x"), (None, "http://b.org", "x"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*page, "clash") for page in PAGES]
    return spark.createDataFrame(rows, "id long, url string, payload string, key string")


def _records(pages, folder, **options):
    archive.write_archive(pages, folder, **options)
    return archive.read_records(archive.find_captures(pages, folder), folder).collect()


@pytest.mark.parametrize("least_bytes", [0, 2, 100])
def test_archived_pages_are_read_back(pages, scratch, monkeypatch, least_bytes):
    monkeypatch.setattr(archive, "BLOCK_LINES", 2)
    found = _records(pages, f"{scratch}/warc", least_bytes=least_bytes)
    wanted = []
    for page_id, _, text in PAGES:
        data = (text or "").encode()
        last = max(i or 0 for i, _, t in PAGES if (t or "") == (text or ""))
        revisit = page_id is not None and page_id < last and len(data) >= least_bytes
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("revisit", str(last), None) if revisit else ("response", None, text or "")
        wanted.append((page_id and str(page_id), len(data), digest, *kind))
    got = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_files_are_web_archives(pages, scratch):
    archive.write_archive(pages.where("id = 5"), f"{scratch}/warc")
    name = next(n for n in os.listdir(f"{scratch}/warc") if n.startswith("pages-"))
    with gzip.open(f"{scratch}/warc/{name}") as file:
        head, http, rest = file.read().split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Target-URI: //user@b.org:80/x%20y%0D%0Az\r\n" in head
    assert http.startswith(b"HTTP/1.1 200 OK") and rest == b"\r\n\r\n"


def test_captures_are_found_by_url(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_LINES", 7)
    hosts = [f"http://h{i % 40}.org/{'same' if i % 3 else i}" for i in range(1000)]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(hosts)], "id long, url string, payload string")
    archive.write_archive(pages, f"{scratch}/warc")
    wanted = ["https://h3.org/same", "http://h3.org/same", "http://h12.org/12", "http://a.org/", "http://z.org/", None]
    urls = spark.createDataFrame([(url,) for url in wanted], "url string")
    found = archive.read_records(archive.find_captures(urls, f"{scratch}/warc"), f"{scratch}/warc").collect()
    assert sorted(int(r.record_id) for r in found) == [i for i, url in enumerate(hosts) if url in wanted]


def test_empty_tables_and_used_folders(pages, scratch):
    none = pages.where("id < 0")
    assert _records(none, f"{scratch}/warc") == []
    with pytest.raises(ValueError, match="already holds"):
        archive.write_archive(pages, f"{scratch}/warc")


def test_damaged_payloads_are_refused():
    record = archive.warc_record("1", "http://a.org", b"whole", None, "2024-01-01T00:00:00Z")
    assert archive.parse_record(record)[1] == b"whole"
    with pytest.raises(ValueError, match="damaged"):
        archive.parse_record(record.replace(b"whole", b"white"))


def test_url_keys(spark):
    urls = {"http://www.Example.org:80/Path": "org,example,www):80/Path", "a.org?x": "org,a)?x", "": "", None: ""}
    table = spark.createDataFrame([(url,) for url in urls], "url string")
    assert [r.key for r in table.select(archive.url_key(F.col("url")).alias("key")).collect()] == list(urls.values())
