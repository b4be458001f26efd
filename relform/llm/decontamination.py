"""Benchmark passages inside training documents, found with a positional inverted index.

:func:`build_index` turns documents into postings: for every block of documents, the
words that occur in it and the places where each one stands. A document lives in one
block, so postings never need to be gathered across the cluster, however common a word.
The index does not depend on any benchmark; write it once and search it often.

:func:`search` takes every run of ``window`` words of the benchmark. In each block it
starts from the run's rarest word, shifts that word's postings to where the others must
stand, and keeps the places that the next rarer words confirm. With ``slack`` 0 this finds
exact phrases; with a larger value each other word may stand that many places off, which
finds passages with words inserted, dropped or swapped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.session import materialize

WINDOW = 10
#: Words of documents in an index block; a longer document has a block of its own. Building a block
#: takes some 200 bytes of memory a word.
BLOCK_WORDS = 250_000
#: Words of benchmark text held by the driver and each task; more text takes more passes.
PASS_WORDS = 1_000_000

#: Digits, letters and all non-ASCII bytes belong to words; A-Z become lower case.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for null."""
    return (text or b"").translate(WORD_BYTES).split()


def index_block(block: int, ids: list[pa.Array], texts: list[list[bytes]]) -> pa.RecordBatch:
    """One row of the index: the documents, the words and their places, word by word."""
    words = pa.array([w for text in texts for w in text], pa.binary()).dictionary_encode()
    term = words.indices.to_numpy().astype(np.int64)
    by_term = np.sort(term << 32 | np.arange(len(term)))
    columns = {
        "ids": pa.concat_arrays(ids),
        "lengths": pa.array([len(text) for text in texts], pa.int32()),
        "counts": pa.array(np.bincount(term, minlength=len(words.dictionary)), pa.int32()),
        "places": pa.array((by_term & 0xFFFFFFFF).astype(np.int32)),
    }
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
    vocabulary = b" ".join(words.dictionary.to_pylist())
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([vocabulary]), *lists], ["block", "vocabulary", *columns]
    )


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional index of whole documents, one row per block.

    ``ids`` and ``lengths`` (in words) list the documents in order; places count the words
    of the block from 0. ``vocabulary`` holds the block's words, separated by spaces, and
    ``places`` their positions, ``counts`` of them for each word. Null and empty texts have
    no words but keep their place; repeated rows are separate documents.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ids, texts = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            start = 0
            for end, text in enumerate(batch.column(1), 1):
                texts.append(words_of(text.as_py()))
                held += len(texts[-1])
                if held >= BLOCK_WORDS:
                    yield index_block(block, [*ids, batch.column(0).slice(start, end - start)], texts)
                    block, held, ids, texts, start = block + 1, 0, [], [], end
            ids.append(batch.column(0).slice(start))
        if texts:
            yield index_block(block, ids, texts)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(
        index,
        f"block long, vocabulary binary, ids array<{kind}>, lengths array<int>, counts array<int>, places array<int>",
    )


class Windows:
    """All word runs of some benchmark items, grouped by length."""

    def __init__(self, texts: list[bytes], window: int):
        words = [words_of(text) for text in texts]
        self.term: dict[bytes, int] = {}
        by_width: dict[int, list] = {}
        for item, text in enumerate(words):
            if text:
                terms = np.array([self.term.setdefault(w, len(self.term)) for w in text])
                runs = np.lib.stride_tricks.sliding_window_view(terms, min(window, len(text)))
                by_width.setdefault(runs.shape[1], []).append((np.full(len(runs), item), runs))
        self.runs = [tuple(map(np.concatenate, zip(*parts))) for parts in by_width.values()]

    def found_in(
        self, vocabulary: bytes, counts: np.ndarray, places: np.ndarray, lengths: np.ndarray, slack: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """(document, item, first word, width) of the runs that occur in a block."""
        ends = np.cumsum(lengths, dtype=np.int64)
        terms = np.array([self.term.get(w, -1) for w in vocabulary.split()], np.int64)
        asked = np.repeat(terms >= 0, counts)
        postings = np.sort(np.repeat(terms, counts)[asked] << 32 | places[asked])
        first = np.searchsorted(postings, np.arange(len(self.term) + 1) << 32)
        frequency = np.diff(first)
        for items, runs in self.runs:
            here = np.flatnonzero((frequency[runs] > 0).all(axis=1))
            # Anchor each run at its rarest word; the others follow from rare to common.
            order = np.argsort(frequency[runs[here]], axis=1, kind="stable")
            rarest = runs[here, order[:, 0]]
            times = frequency[rarest]
            run = np.repeat(np.arange(len(here)), times)
            step = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
            start = (postings[first[rarest][run] + step] & 0xFFFFFFFF) - order[run, 0]
            doc = np.searchsorted(ends, start + order[run, 0], side="right")
            low, high = ends[doc] - lengths[doc], ends[doc] - 1
            for k in range(1, runs.shape[1]):
                offset = order[run, k]
                term = runs[here[run], offset] << 32
                at = np.searchsorted(postings, term | np.clip(start + offset - slack, low, high + 1))
                found = postings[np.minimum(at, len(postings) - 1)]
                kept = (at < len(postings)) & (found <= (term | np.maximum(np.minimum(start + offset + slack, high), 0)))
                kept &= (start + offset + slack >= low) & (found >= term)
                run, start, doc, low, high = (x[kept] for x in (run, start, doc, low, high))
            first_word = np.maximum(start, low) - low
            yield doc, items[here[run]], first_word, np.minimum(start + runs.shape[1], high + 1) - low - first_word


def merged(doc: np.ndarray, item: np.ndarray, first: np.ndarray, width: np.ndarray) -> Iterator[np.ndarray]:
    """Join overlapping finds of an item in a document: (document, item, first, last word)."""
    order = np.lexsort((first, item, doc))
    doc, item, first, last = doc[order], item[order], first[order], (first + width - 1)[order]
    if len(doc):
        # Finds of one item and document have one width, so ends are sorted like starts.
        new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1] + 1)]
        starts = np.flatnonzero(new)
        yield from (doc[starts], item[starts], first[starts], np.maximum.reduceat(last, starts))


def search(
    index: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
    window: int = WINDOW, slack: int = 0,
) -> DataFrame:
    """Stretches of documents that hold runs of ``window`` benchmark words.

    An item with fewer words is one run; an item without words matches nothing. Returns
    (block, place, item_id, first_word, last_word): the document's block and place in it,
    and the stretch in words of the document, counted from 0. The benchmark is taken in
    passes of about ``PASS_WORDS`` words, so its size is no limit.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + words // (5 * PASS_WORDS)
    kind = items.schema["item_id"].dataType.simpleString()

    def one_pass(k: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        ids = pa.array([row.item_id for row in rows], pa_type)
        runs = Windows([bytes(row.text or b"") for row in rows], window)

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    vocabulary = batch.column("vocabulary")[row].as_py()
                    counts, places, lengths = (
                        batch.column(c)[row].values.to_numpy() for c in ("counts", "places", "lengths")
                    )
                    for found in runs.found_in(vocabulary, counts, places, lengths, slack) if vocabulary else ():
                        if stretches := list(merged(*found)):
                            doc, item, first, last = stretches
                            block = pa.array(np.full(len(doc), batch.column("block")[row].as_py()))
                            yield pa.RecordBatch.from_arrays(
                                [block, pa.array(doc), ids.take(pa.array(item)), pa.array(first), pa.array(last)],
                                ["block", "place", "item_id", "first_word", "last_word"],
                            )

        return index.select("block", "vocabulary", "counts", "places", "lengths").mapInArrow(
            find, f"block long, place long, item_id {kind}, first_word long, last_word long"
        )

    pa_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    found = one_pass(0)
    for k in range(1, passes):
        found = found.union(one_pass(k))
    return found


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    Returns (``id_col``, n_words, n_hit, n_items, items_sha256, contaminated): words of the
    document, words inside any occurrence of a run of ``window`` benchmark words, the items
    with such runs, and the SHA-256 of their ids, sorted as strings and joined by commas.
    Null texts have no words. Items with a null id count in ``n_hit`` only.
    """
    index = materialize(build_index(docs, id_col, text_col))
    earlier = Window.partitionBy("block", "place").orderBy("first_word", "last_word").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = F.greatest("first_word", F.coalesce(F.max("last_word").over(earlier) + 1, F.lit(0)))
    hits = (
        search(index, benchmark, window=window)
        .withColumn("fresh", F.greatest(F.lit(0), F.col("last_word") + 1 - covered))
        .groupBy("block", "place")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    rows = index.select("block", F.posexplode(F.arrays_zip("ids", "lengths")).alias("place", "doc"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, ["block", "place"], "left").select(
        F.col("doc.ids").alias(id_col),
        F.col("doc.lengths").cast("long").alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document of ``documents`` shares with ``benchmark``."""
    return contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
