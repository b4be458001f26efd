"""Archives are read back exactly, by our reader and by plain Zstandard tools."""

import hashlib
from base64 import b32encode

import pytest
import zstandard
from pyspark.sql import functions as F

from relform.llm import warc


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 4000)
    html = [None, "", "<p>é</p>", "same", "WARC/1.1\r\n\r\nnot a record\r\n\r\n", "x" * 50_000]
    html += [f"<html>{k}</html>" * (k % 40) for k in range(100)] + ["same"] * 30
    rows = [(k, None if k == 3 else f"http://site.example/{k} a", h, "x") for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    return rows, warc.write_bundles(pages, str(tmp_path)), tmp_path


def test_round_trip(archive):
    rows, index, folder = archive
    content = {k: (h or "").encode() for k, _, h, _ in rows}
    first = {}
    for k in sorted(content):
        first.setdefault(content[k], k)
    got = {r.page_id: r for r in warc.read_records(index, str(folder)).collect()}
    assert got.keys() == content.keys()
    for k, r in got.items():
        original = first[content[k]]
        assert r.payload_bytes == len(content[k])
        assert r.payload_digest == b32encode(hashlib.sha1(content[k]).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if original == k else ("revisit", original))
        assert r.payload == (content[k] if original == k else None)


def test_many_tasks_read(archive):
    _, index, folder = archive
    tasks = warc.read_records(index, str(folder)).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_single_records_and_other_tools(archive):
    rows, index, folder = archive
    row = warc.read_records(index.where("page_id = 2"), str(folder)).collect()
    assert [bytes(r.payload).decode() for r in row] == ["<p>é</p>"]
    bundles = list(folder.glob("*.warc.zst"))
    assert len(bundles) > 1
    records = 0
    for bundle in bundles:
        with bundle.open("rb") as file, zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as reader:
            records += reader.read().count(b"WARC-Record-ID: ")
    assert records == len(rows)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_bundles(pages, str(tmp_path)), str(tmp_path)).count() == 0
