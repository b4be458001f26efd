"""Lines that many documents share, kept in one document only.

Licence notes, menus and signatures recur across a corpus. Only short records of the lines
are moved, never their text:

1. Every document gives one record for each of its distinct lines: a 128-bit hash of the
   line's key and the places where it stands.
2. The records are range-partitioned by hash, document and place and sorted within each
   partition, the largest document first. Bounds may fall inside the records of one hash,
   so a line that a third of all documents hold is spread over many tasks.
3. A task streams through its records: the first document of a hash keeps its lines, later
   ones lose them. Hashes at the edge of a partition, or with too many records to wait for,
   may go on elsewhere; they are counted over all tasks and decided afterwards.
4. The places that a document loses become one compressed bitmap, which is then applied to
   its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.session import materialize

#: Shorter keys are never dropped.
MIN_CHARS = 20
#: Keys in fewer documents are never dropped.
MIN_DOCUMENTS = 3
#: Records of one hash that a task holds back until it knows how many documents they come from.
HELD_RECORDS = 50_000
#: Stripped at both ends of a line to form its key.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

RECORD = "high long, low long, doc long, version long, places array<int>, lines int"


def line_records(doc: int | None, version: int, text: bytes | None, min_chars: int) -> Iterator[tuple]:
    """(high, low, doc, version, places, lines) for each distinct key of one document."""
    lines = (text or b"").split(b"\n")
    places: dict[bytes, list[int]] = {}
    for place, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(WHITE_SPACE).lower()  # bytes: only A-Z change
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                places.setdefault(xxhash.xxh3_128_digest(key), []).append(place)
    for digest, found in places.items():
        high, low = np.frombuffer(digest, np.int64).tolist()
        yield high, low, doc, version, found, len(lines)


def first_documents(min_documents: int, held_records: int = HELD_RECORDS):
    """Function that streams one partition of sorted records to those that lose their lines.

    Records of hashes that may go on in another partition come out with ``open`` set,
    whether or not they lose anything.
    """

    def decided(rows: pa.Table) -> pa.Table:
        """Records of complete hashes that lose their lines."""
        high, low = rows.column("high").to_numpy(), rows.column("low").to_numpy()
        doc, nameless = rows.column("doc").fill_null(0).to_numpy(), rows.column("doc").is_null().to_numpy()
        new_hash = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        new_doc = new_hash | np.r_[True, (doc[1:] != doc[:-1]) | (nameless[1:] != nameless[:-1])]
        hashes = np.cumsum(new_hash) - 1
        before = np.cumsum(new_doc)
        rank = before - before[new_hash][hashes]
        documents = np.maximum.reduceat(rank, np.flatnonzero(new_hash))[hashes] + 1
        return rows.filter(pa.array((rank > 0) & (documents >= min_documents)))

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: pa.Table, is_open: bool) -> Iterator[pa.RecordBatch]:
            yield from rows.append_column("open", pa.array(np.full(len(rows), is_open))).to_batches()

        held, passed = None, None  # records waiting for their hash to end; a hash handed on undecided
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            rows = rows.combine_chunks()
            high, low = rows.column("high").to_numpy(), rows.column("low").to_numpy()
            passed = passed or (high[0], low[0])
            start = int(np.argmin(np.r_[(high == passed[0]) & (low == passed[1]), False]))
            last = int(np.argmax((high == high[-1]) & (low == low[-1])))
            yield from out(rows.slice(0, start), True)
            if start < last:
                yield from out(decided(rows.slice(start, last - start)), False)
            held = rows.slice(max(start, last))
            if len(held) > held_records:
                passed = (high[-1], low[-1])
                yield from out(held, True)
                held = None
        if held is not None:
            yield from out(held, True)

    return stream


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Which lines each document keeps: (id, version, n_dropped, keep) for documents that lose any.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    Keys of ``min_chars`` characters or more that stand in ``min_documents`` documents or more
    stay only in the document with the largest id, there at every place. ``keep`` is a
    zlib-compressed bitmap with one bit for each line, in order, high bits first.

    ids are integers. Rows that share an id are one document, and a missing id is the smallest;
    ``version`` (the text's hash) tells the rows of one id apart. A null or empty text is one
    empty line. Other columns are not read.
    """

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [pa.int64()] * 4 + [pa.list_(pa.int32()), pa.int32()]
        for batch in batches:
            found: list[tuple] = []
            for doc, version, text in zip(*(batch.column(k) for k in range(3))):
                found += line_records(doc.as_py(), version.as_py(), text.as_py(), min_chars)
            if found:
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).cast("binary").alias("text"))
    order = [F.col("high"), F.col("low"), F.col("doc").desc(), F.col("version"), F.col("places")[0]]
    streamed = materialize(
        texts.mapInArrow(records, RECORD).repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(first_documents(min_documents), f"{RECORD}, open boolean")
    )
    undecided = streamed.where("open")
    shared = (
        undecided.select("high", "low", "doc").distinct()
        .groupBy("high", "low").agg(F.count(F.lit(1)).alias("documents"), F.max("doc").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    lost = streamed.where("not open").unionByName(
        undecided.join(shared, ["high", "low"]).where(~F.col("doc").eqNullSafe(F.col("keeper")))
        .drop("documents", "keeper"))

    @F.arrow_udf("binary")
    def bitmap(places: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for lost, count in zip(places, lines):
            keep = np.ones(count.as_py(), bool)
            keep[lost.values.to_numpy()] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return lost.groupBy("doc", "version").agg(
        F.flatten(F.collect_set("places")).alias("places"), F.first("lines").alias("lines")
    ).select(F.col("doc").alias("id"), "version", F.size("places").cast("long").alias("n_dropped"),
             bitmap("places", "lines").alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bits are set in ``keep``, joined again; null without a text."""

    @F.arrow_udf("string")
    def apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for text, packed in zip(texts, bitmaps):
            if text.is_valid:
                lines = text.as_py().split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8), count=len(lines))
                out.append("\n".join(lines[k] for k in np.flatnonzero(bits)))
            else:
                out.append(None)
        return pa.array(out, pa.string())

    # Texts that keep every line need not pass through Python.
    return F.coalesce(apply(F.when(keep.isNotNull(), text), keep), text)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """(``id_col``, n_lines, n_dropped, ``text_col``) with each text's remaining lines.

    One row per row of ``docs``; which lines go is told at :func:`repeated_lines`.
    """
    maps = repeated_lines(docs, id_col, text_col, min_chars, min_documents)
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.xxhash64(text_col).alias("text_version"))
    same = F.col("doc").cast("long").eqNullSafe(F.col("id")) & (F.col("text_version") == F.col("version"))
    text = F.col("text")
    return rows.join(maps, same, "left").select(
        F.col("doc").alias(id_col),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        kept_lines(text, F.col("keep")).alias(text_col),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document of ``documents``, and the SHA-256 of what stays."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: Reference SQL (DuckDB) for :func:`document_lines`, used by the tests.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE keeper IS NULL OR doc_id = keeper), ''))
         AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""
