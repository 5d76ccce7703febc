import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from deedframe.llm.warc import RECORD_START, read_records, read_warc, write_warc
from deedframe.session import new_output_dir

PAGES = [
    (5, "http://a/1", "<p>one</p>"),
    (2, "http://a/2 x", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (3, "http://b/", None),
    (4, "http://b/", ""),
    (7, "http://c/", "\u00e9t\u00e9 " * 40),
    # Made up to imitate a record start and record ends inside a payload.
    (8, "http://d/", f"x\r\n\r\ny{RECORD_START}WARC-Type: response\r\n\r\n{RECORD_START}\r\n\r\n"),
    # Made up to give a record start together with the line ends before or after the payload.
    (10, "http://e/", "WARC/1.1\r\nbegins"),
    (11, "http://e/", "\r\nWARC/1.1\r\nbegins"),
    (12, "http://e/", "ends\r\n\r\nWARC/1.1"),
    (13, "http://e/", "WARC/1.1"),
]


def expected(smallest):
    rows, first = {}, {}
    for page_id, url, html in sorted(PAGES, key=lambda p: p[0]):
        data = (html or "").encode()
        origin = first.setdefault(data, page_id) if len(data) >= smallest else page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = "response" if origin == page_id else "revisit"
        rows[page_id] = (len(data), digest, kind, None if origin == page_id else origin)
    return rows


@pytest.mark.parametrize("chunk_bytes,smallest", [(1 << 20, 0), (7, 0), (7, 5)])
def test_archives_read_back(spark, chunk_bytes, smallest):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    path = new_output_dir(spark, "warc-test")
    write_warc(pages, path, chunk_bytes=chunk_bytes, smallest_revisit=smallest)
    assert read_warc(spark, path).where("not intact").isEmpty()
    got = {
        r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_records(spark, path).collect()
    }
    assert got == expected(smallest)
    # Only payloads in several chunks are written as segments; here some are in either case.
    chunks = read_warc(spark, path).groupBy("record_id").agg(F.count("*").alias("n"), F.max("segmented").alias("segmented"))
    assert chunks.where("segmented <> (n > 1)").isEmpty() and chunks.select("segmented").distinct().count() == 2


def test_damaged_archives_fail(spark, tmp_path):
    write_warc(spark.createDataFrame([(1, "http://a/", "<p>one</p>")], "page_id long, url string, html string"), str(tmp_path / "whole"))
    (tmp_path / "damaged").mkdir()
    for part in (tmp_path / "whole").glob("part-*"):
        # Damaged on purpose for this test.
        (tmp_path / "damaged" / part.name).write_bytes(part.read_bytes().replace(b"<p>one", b"<p>two"))
    assert read_records(spark, str(tmp_path / "whole")).count() == 1
    with pytest.raises(Exception, match="damaged WARC record of page 1"):
        read_records(spark, str(tmp_path / "damaged")).collect()


def test_no_pages(spark):
    path = new_output_dir(spark, "warc-test")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_records(spark, path).count() == 0
