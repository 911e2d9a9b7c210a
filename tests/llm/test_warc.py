"""Archives must give back exactly the pages written, however they are cut into blocks."""

import hashlib

import pytest

from ecoledger.llm.warc import archived_pages, read_archives, write_archives
from ecoledger.session import scratch_path

SCHEMA = "page_id long, url string, html string, header string"
# Made up for the test: contents that look like records or end in line breaks.
FAKE = "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nmore"
SHARED = "same page " * 20


def pages():
    html = [None, "", "short", "short", FAKE, FAKE * 3, "ends\r\n", "ends\r\n\r\n", "ends\r\n\r\n\r\n", "\r\n\r\nstarts", "é" * 60,
            SHARED, SHARED, SHARED, "x" * 5000, "a\r\n\r\n" * 700]
    return [(i, None if i == 2 else f"http://example.com/{i}\r\nx", text, "extra") for i, text in enumerate(html)]


def expected(rows):
    first, want = {}, {}
    for page, _, html, _ in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        source = first.setdefault(data, page) if len(data) >= 100 else page
        revisit = source != page
        want[page] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                      source if revisit else None)
    return want


@pytest.mark.parametrize("block_bytes", ["211", "3000", "128m"])
def test_round_trip_for_any_block_size(spark, block_bytes):
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(pages(), SCHEMA).coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = archived_pages(read_archives(spark, path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == len(pages())
    assert {r["page_id"]: tuple(r)[1:5] for r in got} == expected(pages())


def test_rows_without_id_and_empty_table(spark):
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([(None, None, SHARED, ""), (5, None, SHARED, "")], SCHEMA), path)
    got = archived_pages(read_archives(spark, path)).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["payload_bytes"]) for r in got) == [
        (0, "response", 200), (5, "response", 200)]
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert archived_pages(read_archives(spark, path)).count() == 0
