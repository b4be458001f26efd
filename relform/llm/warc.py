"""Web pages in seekable WARC bundles.

A bundle is a ``.warc.zst`` file of independent Zstandard frames, each with some whole
records, followed by a seek table in a skippable frame. Usual tools read it from front to
back; with the table, one record costs reading one frame. The index that writing returns
maps record ids to a bundle, a frame and the place in the frame's content.

Pages with equal content are stored once: the page with the smallest id is a ``response``
record, and the others are ``revisit`` records that refer to it.

Bundles are written by the tasks, under names that no other attempt uses, so a repeated task
never touches a finished file; the index only lists files of attempts that succeeded.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.session import checkpoint_dir, materialize

#: Uncompressed bytes of records in a frame, and compressed bytes in a bundle.
FRAME_BYTES, BUNDLE_BYTES = 1_000_000, 256_000_000
#: Magic numbers of the seekable format: skippable frame and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_ID = "urn:page:"
INDEX = "page_id long, bundle string, frame int, start int, length int"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def record(page: dict, captured: str) -> bytes:
    """A WARC record; a revisit keeps the HTTP headers, with the length of the full payload."""
    payload, revisit = page["payload"], page["first_id"] != page["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    number = "" if page["page_id"] is None else page["page_id"]
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{number}>",
        "WARC-Date": captured,
        "WARC-Target-URI": "".join((page["url"] or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}",
        **({"WARC-Refers-To": f"<{RECORD_ID}{page['first_id']}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) to bundles in a shared folder and return their index.

    A null html is an empty page, and null urls become about:blank. Equal ids with equal
    content are all responses. The index is checkpointed, so the pages are written once.
    """
    captured = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        "page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        pages = (page for batch in batches for row in range(batch.num_rows) for page in batch.slice(row, 1).to_pylist())
        page = next(pages, None)
        while page:
            name, sizes, places, held = f"{uuid.uuid4().hex}.warc.zst", [], [], []
            with system.open_output_stream(f"{path}/{name}", compression=None) as file:
                while page:
                    held.append(record(page, captured))
                    start = sum(map(len, held[:-1])) if len(held) < 2 else places[-1][2] + places[-1][3]
                    places.append((page["page_id"], len(sizes), start, len(held[-1])))
                    page = next(pages, None)
                    if not page or start + len(held[-1]) >= FRAME_BYTES:
                        content = b"".join(held)
                        frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(content)
                        file.write(frame)
                        sizes.append((len(frame), len(content)))
                        held = []
                        if sum(size for size, _ in sizes) >= BUNDLE_BYTES:
                            break
                table = b"".join(struct.pack("<II", *size) for size in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
                file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            ids, frames, starts, lengths = zip(*places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), *(pa.array(x, pa.int32()) for x in (frames, starts, lengths))],
                ["page_id", "bundle", "frame", "start", "length"],
            )

    return materialize(rows.join(first, "digest").drop("digest").mapInArrow(write, INDEX))


class Bundle:
    """A bundle opened for reading single frames."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.file = system.open_input_file(path)
        end = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * frames, end - 9 - 8 * frames)))
        self.starts = [0]
        for compressed, _ in self.sizes:
            self.starts.append(self.starts[-1] + compressed)

    def frame(self, number: int) -> bytes:
        """Uncompressed records of one frame."""
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(self.sizes[number][0], self.starts[number]))


def parse(content: bytes) -> Iterator[dict]:
    """The records of a frame."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(headers["Content-Length"]) + 4
        http, _, payload = content[end + 4 : at - 4].partition(b"\r\n\r\n")
        number = headers["WARC-Record-ID"].strip("<>").removeprefix(RECORD_ID)
        kind = headers["WARC-Type"]
        refers_to = headers.get("WARC-Refers-To", "").strip("<>").removeprefix(RECORD_ID)
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {number} doesn't have the content that was stored")
        yield {
            "page_id": int(number) if number else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest,
            "record_type": kind,
            "refers_to": int(refers_to) if refers_to else None,
            "payload": payload if kind == "response" else None,
        }


RECORD = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
RECORD_SQL = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, frame by frame; content is checked against its digest.

    Pass the whole index to read everything, or some of its rows to fetch single records: only
    their frames are read. ``payload`` is null for revisits.
    """
    # The index is small but its frames are not: a given number of partitions keeps Spark from merging them.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = (
        index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame")
        .agg(F.collect_list(F.struct("start", "length")).alias("places"))
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, bundle = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, bundle = row["bundle"], Bundle(system, f"{path}/{row['bundle']}")
                content = bundle.frame(row["frame"])
                wanted = (content[p["start"] : p["start"] + p["length"]] for p in row["places"])
                yield pa.RecordBatch.from_pylist([r for part in wanted for r in parse(part)], RECORD)

    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(read, RECORD_SQL)


def page_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and report the records read back from the archives."""
    folder = folder or f"{checkpoint_dir(spark)}/pages-{uuid.uuid4().hex}"
    system, path = open_folder(folder)
    system.create_dir(path)
    index = write_bundles(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_records(index, folder).drop("payload")
