"""Web archive: exact round trip, and record types against plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from mercato.llm import warc_archive

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_and_record_types(spark, tmp_path):
    long_page, other = "<p>é</p>" * 300, "x" * 1000
    rows = [(1, "http://a/", long_page, "q"), (2, "http://b/\r\nWARC-Type: x", long_page, "q"), (9, None, long_page, "q"), (9, None, long_page, "q")]
    rows += [(3, "http://c/", "short", "q"), (4, "http://d/", "short", "q"), (5, "http://e/", None, "q"), (6, "", other, "q"), (None, "http://n/", other, "q")]
    folder = str(tmp_path / "archive")
    warc_archive.write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    index = defaultdict(list)
    for r in warc_archive.read_index(spark, folder).collect():
        index[r["page_id"]].append(r)
    for page_id, _, html, _ in rows:
        body = (html or "").encode()
        for r in index[page_id]:
            assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
    kinds = {k: sorted((r["record_type"], r["refers_to"]) for r in v) for k, v in index.items()}
    assert kinds[1] == kinds[2] == [("revisit", 9)]
    assert kinds[9] == [("response", None), ("revisit", 9)]
    assert kinds[3] == kinds[4] == kinds[5] == kinds[6] == [("response", None)]
    assert kinds[None] == [("revisit", 6)]
    records = warc_archive.read_records(spark, folder).collect()
    assert sorted((str(r["page_id"]), r["html"]) for r in records) == sorted((str(p), h or "") for p, _, h, _ in rows)
    for r in records:
        header, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        assert len(block) == length + 4


def test_damaged_payload_is_refused(spark, tmp_path):
    folder = str(tmp_path / "archive")
    warc_archive.write_archive(spark.createDataFrame([(1, "u", "page", "q")], SCHEMA), folder)
    good = spark.read.parquet(f"{folder}/payloads").collect()
    spark.createDataFrame([(r["digest"], bytearray(b"other")) for r in good], "digest string, payload binary").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.read_index(spark, folder).collect()


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "archive")
    warc_archive.write_archive(spark.createDataFrame([], SCHEMA), folder)
    assert warc_archive.read_index(spark, folder).count() == 0
