"""Web archives: every page comes back by its address, whatever it holds."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from barsmith.llm.jobs import archive_pages
from barsmith.llm.web_archive import CaptureIndex, address_key, find_captures, parse_record, read_captures, write_archive
from barsmith.sources.tables import work_folder

SCHEMA = "page_id bigint, url string, html string, key string, id int, file string"
LONG = "<p>ü</p>" * 20
PAGES = [
    (7, "http://www.example.com/a?b=1#top", LONG), (3, "https://EXAMPLE.com/b", LONG), (9, None, LONG),
    (4, "http://other.example.org/", "short"), (5, "http://other.example.org/", "short"), (6, "not an address\n", None),
    (8, "http://x.example.com/\twith tab", ""), (None, "http://example.com/a?b=1", "null id " * 20),
    (10, "http://example.com/a?b=1", "null id " * 20), (11, "http://example.com/é", "\r\n\r\n" * 50),
    (12, "http://example.com/twice", "same row " * 20), (12, "http://example.com/twice", "same row " * 20),
    *[(100 + i, "http://hot.example.net/", f"{i % 3} " * 90) for i in range(60)],
]


def expected(pages):
    first = {}
    for page, _, html in pages:
        if len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, (2, 0)), (page is not None, page or 0))
    out = []
    for page, _, html in pages:
        data = (html or "").encode()
        kept = first.get(html, (page is not None, page or 0))
        revisit = kept != (page is not None, page or 0)
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                    kept[1] if revisit and kept[0] else None))
    return sorted(out, key=repr)


def test_pages_come_back_whole(spark):
    pages = spark.createDataFrame([(*p, "k", 1, "f") for p in PAGES], SCHEMA).repartition(5)
    folder = work_folder(spark, "archive_test")
    write_archive(pages, folder, block_lines=4)
    captures = find_captures(pages, folder)
    rows = read_captures(captures, folder).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr) == expected(PAGES)
    assert {r.page_id: r.payload.decode() for r in rows if r.page_id in (3, 11)} == {3: LONG, 11: "\r\n\r\n" * 50}
    wanted = spark.createDataFrame([(105, "http://hot.example.net/#x"), (105, "http://example.com/"), (1, "zz")], "page_id long, url string")
    assert [r.page_id for r in read_captures(find_captures(wanted, folder), folder, with_payload=False).collect()] == [105]


def test_archive_files_are_plain_warc(spark):
    folder = work_folder(spark, "archive_test")
    write_archive(spark.createDataFrame([(1, "http://a.example.com/x", LONG)], "page_id int, url string, html string"), folder)
    (name,) = os.listdir(os.path.join(folder, "pages"))
    record = gzip.open(os.path.join(folder, "pages", name)).read()
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\n")
    assert parse_record(record)["payload"].decode() == LONG
    assert len([*CaptureIndex(folder).find("com,example,a)/x", 1)]) == 1


def test_address_keys(spark):
    urls = ["HTTP://user@www.Example.com:80/A?b#c", "https://b.example.com", "plain text", None, "//x.org/y"]
    keys = spark.createDataFrame([(u,) for u in urls], "u string").select(address_key(F.col("u"))).collect()
    assert [k[0] for k in keys] == ["com:80,example)/A?b", "com,example,b)", "plaintext", "", "org,x)/y"]


def test_empty_table_gives_an_archive_without_records(spark):
    pages, folder = spark.createDataFrame([], "page_id bigint, url string, html string"), work_folder(spark, "archive_test")
    write_archive(pages, folder)
    asked = spark.createDataFrame([(1, "http://example.com/")], "page_id bigint, url string")
    assert read_captures(find_captures(asked, folder), folder).count() == 0


def test_page_job(spark, sf001_dir):
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(os.path.join(sf001_dir, "pages.parquet")).collect()]
    rows = archive_pages(spark, sf001_dir).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr) == expected(pages)
