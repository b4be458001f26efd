"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half gets its own codebook of centroids. A pair
of centroids, one for each half, names a cell, so two small codebooks give a fine grid. A
query reaches cells in the order of the summed nearness of their two centroids, taken from
a heap, until they hold enough entries; these are then compared exactly.

The grid gets finer as the table grows. How many entries are enough depends on the data:
clustered vectors need few, vectors without structure many. The share is therefore measured
on a bounded sample, as the smallest one whose recall against brute force reaches the target.

Entries lie in blocks of about equal size: small cells share one, and large cells are spread
over several. A query is sent to each block once, with the cells that it wants there. Where
many queries want one block, they are dealt out too, and each part gets a copy of the block.

Nearness is the inner product. Equal vectors are indexed once, with their smallest ids, so
a vector that occurs in a third of all rows fills no cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.session import materialize

NEIGHBOURS = 20
#: The grid is made so fine that a cell holds about this many entries, as far as the sample
#: has enough vectors for each centroid.
CELL_ENTRIES, CENTROID_ROWS = 350, 40
#: Codebooks and the searched share are fitted on at most so many vectors and queries.
SAMPLE_ROWS, SAMPLE_QUERIES = 10_000, 200
TARGET_RECALL = 0.96
#: Entries of a block, and queries that one task compares with it: all, and at a time.
BLOCK_ENTRIES, BLOCK_QUERIES, QUERY_SLICE = 5_000, 10_000, 500


def centroids_of(rows: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """k-means codebook."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(15):
        nearest = nearest_centroid(rows, centres)
        for k in np.unique(nearest):
            centres[k] = rows[nearest == k].mean(axis=0)
    return centres


def nearest_centroid(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of entries in each cell."""

    first: np.ndarray
    second: np.ndarray
    entries: np.ndarray

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last block of each cell, with all entries in a row and cut at equal distances."""
        end = np.cumsum(self.entries)
        first = (end - self.entries) // BLOCK_ENTRIES
        return first, np.maximum(first, (end - 1) // BLOCK_ENTRIES)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each vector: its centroid pair as one number."""
        half = self.first.shape[1]
        return nearest_centroid(rows[:, :half], self.first) * len(self.second) + nearest_centroid(
            rows[:, half:], self.second
        )

    def route(self, query: np.ndarray, wanted: float) -> list[int]:
        """Cells for a query, nearest centroid pair first, until they hold ``wanted`` entries."""
        half = self.first.shape[1]
        near = -self.first @ query[:half], -self.second @ query[half:]
        order = [np.argsort(n, kind="stable") for n in near]
        cost = [n[o] for n, o in zip(near, order)]
        heap, chosen, held = [(cost[0][0] + cost[1][0], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heappop(heap)
            cell = int(order[0][i] * len(self.second) + order[1][j])
            if self.entries[cell]:
                chosen.append(cell)
                held += self.entries[cell]
            # Each pair is entered once: along its row, and from the row's start to the next row.
            if j + 1 < len(cost[1]):
                heappush(heap, (cost[0][i] + cost[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(cost[0]):
                heappush(heap, (cost[0][i + 1] + cost[1][0], i + 1, 0))
        return chosen


def fit(sample: np.ndarray, total: int, neighbours: int, target: float = TARGET_RECALL) -> tuple[MultiIndex, float]:
    """Codebooks for ``total`` vectors like the sample, and the share to search for the target recall."""
    half = sample.shape[1] // 2
    count = max(4, min(isqrt(total // CELL_ENTRIES), len(sample) // CENTROID_ROWS))
    index = MultiIndex(centroids_of(sample[:, :half], count), centroids_of(sample[:, half:], count), np.zeros(0))
    cells = index.cells(sample)
    index.entries = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for k, query in enumerate(sample[:SAMPLE_QUERIES]):
        nearness = sample @ query
        nearness[k] = -np.inf
        best = np.argsort(-nearness)[:neighbours]
        route = index.route(query, np.inf)
        reached = np.zeros(len(index.entries))
        reached[route] = np.cumsum(index.entries[route])
        needed.append(reached[cells[best]] / len(sample))
    return index, float(np.quantile(np.concatenate(needed), target))


def usable(vector: Column) -> Column:
    """Vectors that take part: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(rows: pa.Array) -> np.ndarray:
    """A column of equally long vectors, in double precision."""
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, neighbours: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The nearest other vectors of every row for which ``queries`` holds.

    Returns (query_id, rank, vec_id, score), nearest first, ties by smaller id; ``score`` is
    the inner product in double precision. Vectors that are null, zero or hold null or
    non-finite components take no part. All vectors need the same length. Rows that repeat
    both id and vector count once; an id with several vectors is listed for each of them.
    """
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    kept = vectors.where(usable(F.col(vector_col)))
    rows = kept.select(F.col(id_col).alias("id"), vector)
    sampled = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    if not sampled.num_rows:
        return no_neighbours(vectors.sparkSession)
    index, share = fit(matrix(sampled.column("vector").combine_chunks()), rows.count(), neighbours)

    @F.arrow_udf("int")
    def cell(column: pa.Array) -> pa.Array:
        return pa.array(index.cells(matrix(column)), pa.int32())

    # No result needs more copies of one vector than its neighbours and the query itself.
    copies = Window.partitionBy("vector").orderBy("id")
    entries = materialize(
        rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select("vector", "ids", cell("vector").alias("cell"))
    )
    index.entries = np.zeros(len(index.first) * len(index.second), np.int64)
    for number, count in entries.groupBy("cell").count().collect():
        index.entries[number] = count
    first, last = index.blocks()
    wanted = max(share * index.entries.sum(), 2 * neighbours)

    @F.arrow_udf("long")
    def block(cells: pa.Array, spread: pa.Array) -> pa.Array:
        at = cells.to_numpy()
        return pa.array(first[at] + spread.to_numpy() % (last - first + 1)[at])

    @F.arrow_udf("array<struct<block: long, cells: array<int>>>")
    def route(column: pa.Array) -> pa.Array:
        routes = []
        for query in matrix(column):
            cells_in = {}
            for number in index.route(query, wanted):
                for place in range(first[number], last[number] + 1):
                    cells_in.setdefault(place, []).append(number)
            routes.append([{"block": place, "cells": cells} for place, cells in cells_in.items()])
        return pa.array(routes, pa.list_(pa.struct([("block", pa.int64()), ("cells", pa.list_(pa.int32()))])))

    asked = materialize(
        kept.where(queries).select(F.col(id_col).alias("id"), vector).distinct().withColumn("route", route("vector"))
    )
    # One row for each block, so at most one for BLOCK_ENTRIES vectors.
    parts = F.broadcast(
        asked.select(F.explode("route.block").alias("block")).groupBy("block")
        .agg((1 + F.floor(F.count("*") / BLOCK_QUERIES)).alias("parts"))
    )
    sent = asked.select("id", "vector", F.inline("route")).join(parts, "block").withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts")
    )
    stored = entries.withColumn("block", block("cell", F.xxhash64("vector"))).join(parts, "block").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )

    def nearest(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return nearest_in_block(queries, entries, neighbours)

    found = (
        sent.drop("parts").groupBy("block", "part").cogroup(stored.drop("parts").groupBy("block", "part"))
        .applyInArrow(nearest, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_in_block(queries: pa.Table, entries: pa.Table, neighbours: int) -> pa.Table:
    """The nearest entries of each query in the cells that it wants, copies listed one by one."""
    query_ids, vec_ids, scores = [], [], []
    if queries.num_rows and entries.num_rows:
        entries = entries.sort_by("cell")
        stored, ids = matrix(entries.column("vector").combine_chunks()), entries.column("ids").to_pylist()
        cells, starts = np.unique(entries.column("cell").to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(stored))
        # One more than asked for, as the query's own vector is among them; ties at the end stay in.
        place = min(neighbours + 1, len(stored))
        for offset in range(0, queries.num_rows, QUERY_SLICE):
            part = queries.slice(offset, QUERY_SLICE)
            asked, wanted = matrix(part.column("vector").combine_chunks()), part.column("cells").combine_chunks()
            who, which = np.repeat(np.arange(len(asked)), wanted.value_lengths().to_numpy()), wanted.flatten().to_numpy()
            nearness = np.full((len(asked), len(stored)), -np.inf)
            for cell, start, end in zip(cells, starts, ends):
                rows = who[which == cell]
                nearness[rows, start:end] = asked[rows] @ stored[start:end].T
            least = -np.partition(-nearness, place - 1, axis=1)[:, place - 1]
            for row, query in enumerate(part.column("id").to_pylist()):
                near = np.flatnonzero((nearness[row] >= least[row]) & (nearness[row] > -np.inf))
                exact = [float(np.dot(asked[row], stored[k])) for k in near]
                best = sorted((-score, i) for score, k in zip(exact, near) for i in ids[k] if i != query)[:neighbours]
                query_ids += [query] * len(best)
                vec_ids += [i for _, i in best]
                scores += [-score for score, _ in best]
    return pa.table({
        "query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, pa.float64()),
    })


def no_neighbours(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
