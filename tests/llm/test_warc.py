import gzip
import hashlib
import os

from clickweave.llm import warc
from clickweave.llm.queries import archived_pages


def by_hand(pages):
    """What the archives must say about each page."""
    payloads = {i: (h or "").encode() for i, _, h in pages}
    out = {}
    for i, p in payloads.items():
        last = max((j for j, q in payloads.items() if q == p), default=i) if len(p) >= 1000 else i
        kind = "response" if last == i else "revisit"
        out[i] = (len(p), hashlib.sha1(p).hexdigest(), kind, None if last == i else last)
    return out


def facts(rows):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}


def test_every_page_comes_back(spark, sf0001):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html").collect()]
    rows = archived_pages(spark, sf0001).collect()
    assert len(rows) == len(pages)
    assert facts(rows) == by_hand(pages)


def test_odd_pages_small_blocks_and_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    same = "é" * 600
    pages = [(i, f"http://www.Site{i % 3}.example.com:80/a?b={i % 2}", same if i % 4 else f"<p>{i}") for i in range(40)]
    pages += [(50, None, None), (51, "", ""), (52, "not an address", "x" * 999), (53, "http://[bad", "x" * 999)]
    pages += [(54, "https://example.org", "long " * 400_000), (60, "http://a.example/\r\nX: y", "twice"), (60, "http://a.example/\r\nX: y", "twice")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = warc.write_archives(table, scratch_dir)
    index = warc.write_index(captures, scratch_dir)
    rows = warc.read_records(warc.look_up(table, scratch_dir, index), scratch_dir).collect()
    assert len(rows) == len(pages)
    assert facts(rows) == by_hand(pages)
    html = {i: h for i, _, h in pages}
    assert all(bytes(r.payload).decode() == (html[r.page_id] or "") for r in rows if r.record_type == "response")
    other = spark.createDataFrame([(7, "http://elsewhere.example/")], "page_id long, url string")
    assert warc.look_up(other, scratch_dir, index).count() == 0
    for name in os.listdir(scratch_dir):
        if name.endswith(".warc.gz"):
            with gzip.open(f"{scratch_dir}/{name}") as f:
                assert f.read().startswith(b"WARC/1.1\r\n")


def test_pages_without_ids_and_an_empty_table(spark, scratch_dir):
    rows = [(None, "http://a.example/", "x" * 2000), (None, "http://a.example/", "y"), (3, "http://b.example/", "x" * 2000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for pages, n in ((table, 3), (table.limit(0), 0)):
        index = warc.write_index(warc.write_archives(pages, scratch_dir), scratch_dir)
        found = warc.read_records(warc.look_up(pages, scratch_dir, index), scratch_dir).collect()
        assert len(found) == n
    assert warc.capture_key("http://www.example.com/a?b", 1).startswith(b"com,example)/a?b\0")


def test_keys_sort_by_site():
    urls = ["http://b.example.com/", "https://example.com/z", "http://example.com/a", "http://example.org/"]
    assert sorted(urls, key=lambda u: warc.capture_key(u, 1)) == [urls[2], urls[1], urls[0], urls[3]]
