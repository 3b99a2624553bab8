"""Archives of pages that are made up for these tests, read back through their index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import pathlib

import pytest

from eventide.llm import web_archive
from eventide.llm.web_archive import look_up, read_records, url_key, write_archive

PAGES = [
    (5, "http://www.Example.com/a?b=1#top", "<p>same</p>", 1),
    (2, "https://example.com/b", "<p>same</p>", 1),
    (9, "https://example.com/b", "line\r\n\r\nWARC/1.1\r\n\r\né", 1),
    (3, None, None, 1),
    (4, "", "", 1),
    (None, "not a url at all\n", "<p>same</p>", 1),
    (7, "http://[broken/ü", "x" * 300_000, 1),
    (8, "https://example.com/b", "twice", 1),
    (8, "https://example.com/b", "twice", 1),
]
SCHEMA = "page_id long, url string, html string, key int"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture()
def archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 2)
    path = f"{tmp_path}/archive"
    write_archive(spark.createDataFrame(PAGES, SCHEMA).coalesce(2), path)
    return path


def test_every_page_comes_back(spark, archive):
    got = read_records(archive, look_up(spark, archive, spark.createDataFrame(PAGES, SCHEMA).select("url"))).collect()
    smallest = {"<p>same</p>": "2", "": "3"}
    want = []
    for page_id, url, html, _ in PAGES:
        first = smallest.get(html or "")
        revisit = first is not None and first != str(page_id)
        want.append((
            None if page_id is None else str(page_id), "revisit" if revisit else "response", digest(html),
            len((html or "").encode()), first if revisit else None, None if revisit else (html or "").encode(),
        ))
    found = [(r.id, r.record_type, r.payload_digest, r.payload_bytes, r.refers_to, r.payload and bytes(r.payload)) for r in got]
    empty = [(*row[:-1], row[-1] or None) for row in want]
    assert sorted(map(str, [(*row[:-1], row[-1] or None) for row in found])) == sorted(map(str, empty))


def test_look_ups_read_only_what_they_need(spark, archive):
    def ids(*urls):
        wanted = spark.createDataFrame([(u,) for u in urls], "url string")
        return sorted(r.id for r in read_records(archive, look_up(spark, archive, wanted), payloads=False).collect())

    assert ids("http://EXAMPLE.com/b#x") == ["2", "8", "8", "9"]
    assert ids("https://example.com/c", "https://nowhere.example") == []
    assert ids("https://www.example.com/a?b=1", None) == ["3", "4", "5"]


def test_archives_are_plain_warc_files(archive):
    text = b"".join(gzip.decompress(p.read_bytes()) for p in pathlib.Path(archive, "archives").glob("*.warc.gz"))
    assert text.count(b"\r\nWARC-Type: response\r\n") + text.count(b"\r\nWARC-Type: revisit\r\n") == len(PAGES)


def test_small_payloads_are_not_revisited(spark, tmp_path):
    table = spark.createDataFrame(PAGES, SCHEMA)
    write_archive(table, f"{tmp_path}/a", least_revisit_bytes=6)
    got = read_records(f"{tmp_path}/a", look_up(spark, f"{tmp_path}/a", table.select("url"))).where("record_type = 'revisit'")
    assert sorted(str(r.id) for r in got.collect()) == ["5", "None"]


def test_empty_archive(spark, tmp_path):
    table = spark.createDataFrame([], SCHEMA)
    write_archive(table, f"{tmp_path}/a")
    assert read_records(f"{tmp_path}/a", look_up(spark, f"{tmp_path}/a", spark.createDataFrame(PAGES, SCHEMA).select("url"))).count() == 0


def test_keys_sort_by_site():
    assert url_key("https://Blog.Example.org:80/x y#f") == b"org,example,blog:80)/x%20y"
    assert url_key("http://a.example?q") == b"example,a)/?q"
    assert url_key(None) == url_key("") == b")/"
