"""Web archives read back what was written, and damaged ones say what is wrong. Pages are made up for the tests."""

import base64
import hashlib
import os
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from intentarena.llm import jobs, warc

SCHEMA = "page_id long, url string, html string, payload string, content string, size int"


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def _expected(pages, least=0):
    largest = {}
    for key, text in pages:
        if key is not None and len((text or "").encode()) >= least:
            largest[text or ""] = max(key, largest.get(text or "", key))
    out = []
    for key, text in pages:
        at = largest.get(text or "", key)
        out.append((key, len((text or "").encode()), _digest(text), "response" if at == key else "revisit", None if at == key else at))
    return sorted(out, key=str)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pages_of_a_folder(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    rows = jobs.archived_pages(spark, folder).collect()
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    assert all(r.problem is None for r in rows)
    assert sorted((tuple(r)[:5] for r in rows), key=str) == _expected(pages)


@pytest.mark.parametrize("least", [0, 5])
def test_odd_pages(spark, scratch, least):
    """Null and empty payloads, repeated rows, a long text, odd URLs, a missing key and clashing columns."""
    long = "é<p>" * 500_000
    rows = [(1, "http://a/", "same text"), (2, "http://b/ c\r\nX: y", "same text"), (3, None, None), (4, "", ""), (5, "u", long), (5, "u", long), (6, "u", "\r\n\r\n"), (None, "u", "same text"), (7, "u", "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    warc.write_archives(pages, f"{scratch}/a", least_bytes=least)
    back = warc.read_archives(spark, f"{scratch}/a").collect()
    assert all(r.problem is None for r in back)
    found = sorted(((int(r.record_id) if r.record_id else None, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to)) for r in back), key=str)
    assert found == _expected([(r[0], r[2]) for r in rows], least)
    texts = {r.payload_digest: r.payload for r in back if r.record_type == "response"}
    assert all(texts[_digest(text)] == (text or "").encode() for _, _, text in rows)
    assert {r.target_uri for r in back if r.record_id == "2"} == {"http://b/%20c%0D%0AX:%20y"}
    warc.write_archives(pages.where("false"), f"{scratch}/b")
    assert warc.read_archives(spark, f"{scratch}/b").count() == 0


def test_archives_hold_a_dictionary_and_a_frame_for_each_record(spark, scratch):
    """Any Zstandard tool can read them: one leading dictionary frame, then records."""
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"), F.concat(F.lit("<html><body>a page like others, number "), "id").alias("html"))
    warc.write_archives(pages.coalesce(1), f"{scratch}/a")
    for name in filter(lambda n: n.startswith("part-"), os.listdir(f"{scratch}/a")):
        with open(f"{scratch}/a/{name}", "rb") as archive:
            data = archive.read()
        magic, size = struct.unpack_from("<II", data)
        assert magic == warc.DICTIONARY_MAGIC
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        assert reader.decompressobj().decompress(data[8 + size + 8 :]).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_damaged_records(spark, scratch):
    record = warc._record("1", "http://a/", b"text", 4, _digest("text"), None, "2026-01-01T00:00:00Z")
    cases = {
        record: None,
        record.replace(b"WARC/1.1", b"HTTP/1.1"): "no WARC version line",
        record.replace(b"WARC-Date", b"Date"): "no warc-date",
        record[:-1]: "the block isn't as long as stated",
        record.replace(b"Content-Length: 4", b"Content-Length: 5"): "the payload isn't as long as stated",
        record.replace(b"\r\n\r\ntext", b"\r\n\r\ntest"): "the payload has another digest",
    }
    os.mkdir(f"{scratch}/a")
    frame = zstandard.ZstdCompressor().compress
    with open(f"{scratch}/a/x.warc.zst", "wb") as archive:
        archive.write(b"".join(map(frame, cases)) + frame(record)[:-9])
    found = [r.problem for r in warc.read_archives(spark, f"{scratch}/a").orderBy("offset").collect()]
    assert found == [*cases.values(), "the frame is damaged or cut off"]
