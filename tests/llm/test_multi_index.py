"""Recall and exact scores of the multi-index against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from relform.llm import multi_index


def brute_force(rows, neighbours):
    """{query: [(vec_id, score), ...]} over the usable rows."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    return {
        q: sorted(((i, float(good[q] @ v)) for i, v in good.items() if i != q), key=lambda x: (-x[1], x[0]))[:neighbours]
        for q in good if q % 20 == 0
    }


@pytest.mark.parametrize("clusters", [1, 30])
def test_recall_and_scores(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 16)) * (clusters > 1) * 3
    vectors = (centres[rng.integers(0, clusters, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    expected = brute_force(rows, 20)
    got = {}
    for r in multi_index.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert got.keys() == expected.keys()
    assert all(sorted(found) == list(range(1, 21)) for found in got.values())
    recall = np.mean([len({i for i, _ in found.values()} & {i for i, _ in expected[q]}) / 20 for q, found in got.items()])
    assert recall >= 0.9
    for query, found in list(got.items())[:30]:
        for vec_id, score in found.values():
            assert score == pytest.approx(float(vectors[query].astype(float) @ vectors[vec_id].astype(float)), abs=1e-12)


def test_copies_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK_ENTRIES", 5)
    rows = [(k, [1.0, 0.0, 0.0, 0.0]) for k in range(40)]  # one vector many times
    rows += [(40, None), (60, [0.0] * 4), (80, [1.0, None, 0.0, 0.0]), (81, [float("nan"), 0.0, 0.0, 0.0])]
    rows += [(100 + k, [0.5, 0.1 * k, 0.0, 1.0]) for k in range(3)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = multi_index.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    by_query = {q: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in got}}
    expected = brute_force(rows, 20)
    assert by_query[0] == expected[0] and by_query[20] == expected[20]
    assert by_query.keys() == {0, 20, 100}


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (0, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = multi_index.nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 1.0)]


def test_full_cells_and_busy_blocks_are_spread(spark, monkeypatch):
    """Nearly all vectors lie in one cell, and all queries want it."""
    tasks = spark.sparkContext.accumulator(0)
    compare = multi_index.nearest_in_block

    def counted(queries, entries, neighbours):
        tasks.add(1)
        assert entries.num_rows < 350 and queries.num_rows < 60
        return compare(queries, entries, neighbours)

    monkeypatch.setattr(multi_index, "nearest_in_block", counted)
    monkeypatch.setattr(multi_index, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(4)
    rows = [(k, (rng.normal(size=8) * 0.01 + (1 if k < 1900 else -9)).tolist()) for k in range(2000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = brute_force(rows, 20)
    got = {}
    for r in multi_index.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert np.mean([len(got[q] & {i for i, _ in best}) / 20 for q, best in expected.items()]) >= 0.9
    assert tasks.value > 20


def test_larger_tables_of_clustered_vectors_search_a_smaller_share():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(400, 16)) * 4
    sample = centres[rng.integers(0, 400, 6000)] + rng.normal(size=(6000, 16)) * 0.2
    shares = [multi_index.fit(sample, total, 10)[1] for total in (10_000, 200_000, 5_000_000)]
    assert shares[0] > 1.5 * shares[1] > 1.5 * shares[2]


def test_fewer_candidates_and_empty(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in multi_index.nearest_neighbours(df, F.lit(True)).orderBy("query_id").collect()] == [
        (0, 1, 1, 4.0), (1, 1, 0, 4.0)
    ]
    assert multi_index.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
