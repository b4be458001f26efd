"""Near-duplicate documents: SimHash fingerprints linked through a Gray-order index.

A fingerprint sums up a text's word shingles in 64 bits, so texts that share most
shingles differ in few bits. Finding all fingerprints within a few bits of each other
takes three steps, none of which compares everything with everything:

1. **Masked patterns.** The 64 bits are cut into ``max_bits + 4`` bands. Two
   fingerprints within ``max_bits`` agree on at least four whole bands, so they meet
   under at least one pattern that keeps four bands and masks the rest. A pattern leaves
   about 22 bits free, which bounds the distinct fingerprints below it.
2. **Gray order.** Below a pattern, fingerprints are sorted by Gray rank, which puts
   similar bit strings side by side. Runs of neighbours form nodes; a node knows the bits
   that all its members share, and nodes form larger nodes in turn.
3. **Pruning.** Two nodes are compared on the bits that each of them fixes. If these
   already differ in more than ``max_bits`` places, no member pair can be close and both
   groups are skipped whole.

Equal fingerprints are collapsed first, so thousands of copies cost one entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.graph import connected_components
from relform.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Seed of the shingle hash, the one that Spark's own xxhash64 uses.
SEED = 42
AGREEING_BANDS = 4
FAN_OUT = 8
#: Shingles hashed, and node pairs compared, at a time.
BLOCK = 50_000


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    shingles = max(len(words) - shingle_words + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, BLOCK):
        part = words[start : min(start + BLOCK, shingles) + shingle_words - 1]
        runs = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > shingles, bitorder="little").tobytes(), "little")


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text column, as a signed long.

    Letters A-Z are lower-cased, words are split at ASCII white space, and every run of
    ``shingle_words`` words counts as often as it occurs. A shorter text is one shingle;
    a null text or one without words gets 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        codes = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(codes, np.uint64).view(np.int64))

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def gray_rank(code: Column) -> Column:
    """Place of a bit string in the reflected Gray sequence (as a signed long)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def band_masks(max_bits: int) -> list[int]:
    """Masks of four bands each; fingerprints within ``max_bits`` agree under one of them."""
    bands = max_bits + AGREEING_BANDS
    edges = [64 * k // bands for k in range(bands + 1)]
    band = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(band, AGREEING_BANDS)]


def close_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within ``max_bits`` among unsigned codes in Gray order."""
    levels = [(codes, codes)]  # per node: bits set in every member, bits set in any member
    while len(levels[-1][0]) > FAN_OUT:
        starts = np.arange(0, len(levels[-1][0]), FAN_OUT)
        every, some = levels[-1]
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)))
    steps = np.arange(FAN_OUT)
    left, right = np.triu_indices(len(levels[-1][0]))
    todo = [(len(levels) - 1, left, right)]
    while todo:
        level, left, right = todo.pop()
        if len(left) > BLOCK:
            half = len(left) // 2
            todo += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        every, some = levels[level]
        differ = (every[left] & ~some[right]) | (every[right] & ~some[left])
        near = np.bitwise_count(differ) <= max_bits
        left, right = left[near], right[near]
        if level == 0:
            apart = left < right
            yield left[apart], right[apart]
        elif len(left):
            below = len(levels[level - 1][0])
            left, right = np.broadcast_arrays(
                (left[:, None] * FAN_OUT + steps)[:, :, None], (right[:, None] * FAN_OUT + steps)[:, None, :]
            )
            left, right = left.ravel(), right.ravel()
            real = (left <= right) & (right < below)
            todo.append((level - 1, left[real], right[real]))


def linked_groups(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the place of the first code that a chain of close pairs leads to."""
    first = np.arange(len(codes))
    for left, right in close_pairs(codes, max_bits):
        while True:
            a, b = first[left], first[right]
            open_ = a != b
            if not open_.any():
                break
            np.minimum.at(first, np.maximum(a, b)[open_], np.minimum(a, b)[open_])
            while not np.array_equal(first, first[first]):
                first = first[first]
    return first


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Connect fingerprints that differ in at most ``max_bits`` bits.

    ``codes`` has one distinct long column, ``code``. Returns (code, component), with the
    smallest code of the component, for every code that has a neighbour.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in band_masks(max_bits)]
    entries = (
        codes.select("code", gray_rank(F.col("code")).alias("rank"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern", "rank")
        .select("mask", "pattern", "code")
    )

    def members(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """Codes with a neighbour, under the smallest place their chain leads to."""
        mask, pattern, code = (group.column(k).to_numpy() for k in ("mask", "pattern", "code"))
        new = np.flatnonzero((mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])) + 1
        starts, ends = np.r_[0, new], np.r_[new, len(code)]
        several = ends - starts > 1
        for start, end in zip(starts[several], ends[several]):
            first = linked_groups(code[start:end].view(np.uint64), max_bits)
            linked = np.bincount(first, minlength=len(first))[first] > 1
            if linked.any():
                own = code[start:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[linked]), pa.array(own[first[linked]]), pa.array(mask[start:end][linked])],
                    ["code", "first", "mask"],
                )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last pattern may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held else table
            mask, pattern = table.column("mask").to_numpy(), table.column("pattern").to_numpy()
            other = np.flatnonzero((mask != mask[-1]) | (pattern != pattern[-1]))
            cut = int(other[-1]) + 1 if len(other) else 0
            if cut:
                yield from members(table.slice(0, cut))
            held = table.slice(cut)
        if held:
            yield from members(held)

    linked = entries.mapInArrow(search, "code long, first long, mask long")
    groups = linked.select("code", F.struct("first", "mask").alias("near"))
    return connected_components(groups, "code", "near").select("code", F.col("component_id").alias("component"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: (``id_col``, fingerprint, component_id).

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits, the document's own included. Texts without words share fingerprint 0
    and are linked like others. Repeated rows stay repeated; a null id keeps its row and
    never names a component that has another id. Other columns are not read.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("code")))
    codes = materialize(prints.groupBy("code").agg(F.min("id").alias("least")))
    linked = codes.join(link_fingerprints(codes.select("code"), max_bits), "code", "left").select(
        "code", "least", F.coalesce("component", "code").alias("component")
    )
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(names, "component").select("code", "component_id")
    return prints.join(named, "code").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
