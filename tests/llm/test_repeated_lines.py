"""Lines shared by several documents, against plain Python and reference SQL. All texts are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa

from relform.llm import repeated_lines
from tests.conftest import rows_of_duckdb, rows_of_spark


def plainly(docs, min_chars=20, min_documents=3):
    """(id, lines, dropped lines, remaining text) per row, by looking at all lines at once."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        stay = [
            line for line in lines
            if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
            or max(holders[key(line)]) == (-1 if doc is None else doc)
        ]
        out.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


def test_against_plain_python(spark):
    rng = random.Random(4)
    notes = [f"Licence note number {k} of this made-up corpus" for k in range(40)] + [
        "é" * 19, "é" * 20, "short", " \t padded line that many documents hold \x0b", "PADDED line that many documents hold"]
    docs = [(k, "\n".join(rng.choices(notes, k=rng.randint(1, 6)) + [f"line of document {k} only"])) for k in range(120)]
    docs += [(500 + k, notes[0]) for k in range(400)]  # one line in most documents
    docs += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, (notes[1] + "\n") * 5000), (None, notes[2]), (None, notes[3])]
    docs += [docs[5], docs[5], (7, notes[4])]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, version int, keep string")
    got = repeated_lines.drop_repeated_lines(frame)
    assert sorted(map(tuple, got.collect()), key=str) == plainly(docs)
    assert repeated_lines.drop_repeated_lines(frame.limit(0)).count() == 0


def test_hashes_that_outlast_batches_and_partitions():
    """However records fall into batches, those of one hash are all decided, or all left open."""
    rng = random.Random(5)
    rows = sorted((h, 0, -doc) for h in range(60) for doc in rng.sample(range(500), rng.choice([1, 2, 3, 4, 90])))
    for size, held in [(1, 5), (7, 50), (64, 1), (10_000, 10_000)]:
        batches = [
            pa.RecordBatch.from_pylist([{"high": h, "low": low, "doc": -d} for h, low, d in rows[k : k + size]])
            for k in range(0, len(rows), size)
        ]
        out = [r for b in repeated_lines.first_documents(3, held)(batches) for r in b.to_pylist()]
        left_open = {r["high"] for r in out if r["open"]}
        assert {0, 59} <= left_open and len(out) == len({(r["high"], r["doc"]) for r in out})
        for h in range(60):
            docs = sorted((-d for high, _, d in rows if high == h), reverse=True)
            want = docs if h in left_open else docs[1:] if len(docs) >= 3 else []
            assert [r["doc"] for r in out if r["high"] == h] == want


def test_against_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        con_sql = repeated_lines.DOCUMENT_LINES_SQL.replace("FROM documents", f"FROM '{folder}/documents.parquet'")
        got = rows_of_spark(repeated_lines.document_lines(spark, folder))
        assert got == rows_of_duckdb(con_sql, folder)
        assert sum(r[2] for r in got) > 0


def test_bitmaps(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(k, f"{k}\n{line}\n{hashlib.md5(bytes(k)).hexdigest()}") for k in range(3)], "doc_id long, text string")
    maps = {r.id: (r.n_dropped, r.keep) for r in repeated_lines.repeated_lines(docs).collect()}
    assert maps.keys() == {0, 1} and maps[0][0] == 1
    assert repeated_lines.zlib.decompress(maps[0][1]) == bytes([0b10100000])
