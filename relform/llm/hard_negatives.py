"""Hard negatives: rows of another label that look nearly as close to an anchor as its positives.

Scores are exact inner products of integer components. All anchors are compared with all
rows, block against block, and several candidates share each multiplication:

* Components are shifted to be non-negative and several candidates' components are packed
  into separate fields of one wide integer. Multiplying it by an anchor's component
  multiplies every field, and the sums over all components never reach the next field.
* A wide integer has up to 53 bits, which double precision holds exactly, so the sums are
  matrix products. Components too large for that are multiplied as Python integers.

The first pass finds each anchor's positives among rows of its label. The second looks for
rows of other labels whose scores lie in a window below each positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relform.session import materialize

POSITIVES = 5
NEGATIVES = 3
#: A hard negative scores between these percentages of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Bits of an integer that double precision holds exactly.
WIDE_BITS = 53
#: Rows, and anchors, of a block; a task compares one block of each at a time.
BLOCK_ROWS = 20_000
#: Anchors whose scores a task holds at a time.
SLICE = 128
LONG = np.iinfo(np.int64)


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, an anchor to a line.

    ``anchors`` and ``rows`` are two-dimensional. Results beyond 64 bits, which only
    components of over 2**28 can give, are cut to the ends of that range.
    """
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    top = (int(anchors.max()) - low_a) * (int(rows.max()) - low_r) * rows.shape[1]
    field = max(top.bit_length(), 1)
    shift = max(abs(low_a), 1) * max(abs(low_r), 1) * rows.shape[1]
    if field > WIDE_BITS or shift.bit_length() > WIDE_BITS:
        exact = anchors.astype(object) @ rows.astype(object).T
        return np.clip(exact, -LONG.max, LONG.max).astype(np.int64)
    a, r = anchors - low_a, rows - low_r
    fields = WIDE_BITS // field
    padded = np.zeros((-(-len(r) // fields), fields, r.shape[1]), np.int64)
    padded.reshape(-1, r.shape[1])[: len(r)] = r
    shifts = field * np.arange(fields)
    wide = (padded << shifts[None, :, None]).sum(axis=1)
    sums = (a.astype(np.float64) @ wide.astype(np.float64).T).astype(np.int64)
    shifted = (sums[:, :, None] >> shifts & ((1 << field) - 1)).reshape(len(a), -1)[:, : len(r)]
    # (a + p)(r + q) = ar + qa + pr + pq, so take the shifts out again.
    return shifted + low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1)[None, :] + low_a * low_r * r.shape[1]


def first_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, earlier places first on ties."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:count]


def integers(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """A column of equally long vectors as a matrix of ``floor(scale * x)``."""
    rows = column.combine_chunks()
    whole = np.floor(rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    # The largest double below 2**63.
    return np.clip(whole, -(2.0**63), 2.0**63 - 1024).astype(np.int64).reshape(len(rows), -1)


def positives_in_block(anchors: pa.Table, rows: pa.Table, count: int, scale: int) -> pa.Table:
    """The ``count`` nearest other rows of each anchor's label within one block."""
    rows = rows.sort_by("id")
    ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), integers(rows.column("vector"), scale)
    asked, of, queries = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), integers(anchors.column("vector"), scale)
    found = []
    for label in set(of):
        same, mine = np.flatnonzero(labels == label), np.flatnonzero(of == label)
        for start in range(0, len(mine), SLICE):
            part = mine[start : start + SLICE]
            for anchor, scores in zip(asked[part], products(queries[part], vectors[same])):
                others = np.flatnonzero(ids[same] != anchor)
                near = others[first_places(scores[others], count)]
                found.append((np.full(len(near), anchor), ids[same][near], scores[near]))
    return columns(found, ["anchor_id", "positive_id", "score"])


def negatives_in_block(
    anchors: pa.Table, rows: pa.Table, count: int, lowest: int, highest: int, scale: int
) -> pa.Table:
    """The ``count`` best rows of other labels inside each positive's window, within one block."""
    rows = rows.sort_by("id")
    ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), integers(rows.column("vector"), scale)
    asked, of, queries = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), integers(anchors.column("vector"), scale)
    positives, found = anchors.column("positives").to_pylist(), []
    for start in range(0, len(asked), SLICE):
        for k, scores in enumerate(products(queries[start : start + SLICE], vectors), start):
            others = np.flatnonzero(labels != of[k])
            for positive in positives[k]:
                # Whole scores within the window, so its ends are rounded inwards.
                low, high = -(-lowest * positive["score"] // 100), highest * positive["score"] // 100
                inside = others[(scores[others] >= low) & (scores[others] <= high)]
                near = inside[first_places(scores[inside], count)]
                same = [np.full(len(near), x) for x in (asked[k], positive["positive_id"], positive["score"])]
                found.append((*same, ids[near], scores[near]))
    return columns(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "score"])


def columns(found: list[tuple], names: list[str]) -> pa.Table:
    """Arrays of equal kinds, one tuple per find, as one table of longs."""
    joined = map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * len(names)
    return pa.table([pa.array(column.astype(np.int64)) for column in joined], names)


def compared(anchors: DataFrame, rows: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to each block of anchors with each block of rows."""
    blocks = {}
    for name, side in (("anchor_block", anchors), ("row_block", rows)):
        blocks[name] = 1 + side.count() // BLOCK_ROWS
    every = {name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for name, count in blocks.items()}
    own = {name: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int") for name, count in blocks.items()}
    keys = list(blocks)
    left = anchors.withColumn("anchor_block", own["anchor_block"]).withColumn("row_block", every["row_block"])
    right = rows.withColumn("row_block", own["row_block"]).withColumn("anchor_block", every["anchor_block"])
    # A block without anchors or without rows has nothing to compare.
    either = lambda a, r: function(a, r) if a.num_rows and r.num_rows else columns([], [f.split()[0] for f in schema.split(", ")])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(either, schema)


def best(rows: DataFrame, keys: list[str], count: int, other: str) -> DataFrame:
    """The ``count`` rows with the highest score per key, ranked; ties by smaller ``other``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Hard negatives for every row for which ``anchors`` holds.

    Components become ``floor(scale * x)``; a score is the integer inner product with the
    anchor. Higher scores come first, ties by smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. For each, the result has the first
    ``negatives`` rows of other labels that score between ``lowest`` and ``highest`` per cent
    of the positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part; all other vectors need the same length. Of rows that share an id one counts, that
    with the smallest label and vector. No usable rows or anchors give an empty result.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    data = F.struct(F.col(label_col).alias("label"), vector.alias("vector"), anchors.alias("is_anchor"))
    rows = materialize(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
        .select(F.col(id_col).cast("long").alias("id"), data.alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    )
    asked = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def same_label(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        return positives_in_block(anchors, rows, positives, scale)

    def other_labels(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        return negatives_in_block(anchors, rows, negatives, lowest, highest, scale)

    near = best(compared(asked, rows, same_label, "anchor_id long, positive_id long, score long"),
                ["anchor_id"], positives, "positive_id")
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    found = compared(
        materialize(asked.join(chosen, "id")), rows, other_labels,
        "anchor_id long, positive_id long, positive_score long, negative_id long, score long",
    )
    return best(found, ["anchor_id", "positive_id"], negatives, "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
