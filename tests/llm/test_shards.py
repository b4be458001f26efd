"""Exact shard sizes, gapless slots, and the distributions of a uniform shuffle."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relform.llm import shards


def test_matrix_has_exact_row_and_column_sums():
    sources = [0, 5, 1000, 37, 1, 0, 411]
    sent = shards.communication_matrix(sources, 24, seed=1)
    assert sent.min() >= 0 and sent.sum(axis=1).tolist() == sources
    assert set(sent.sum(axis=0).tolist()) <= {1454 // 24, 1454 // 24 + 1}


def test_matrix_entries_are_hypergeometric():
    entries = np.array([shards.communication_matrix([300, 500, 400], 4, seed=s)[0, 1] for s in range(3000)])
    rows, good, bad = 300, 300, 900
    variance = rows * (good / 1200) * (bad / 1200) * (1200 - rows) / 1199
    assert abs(entries.mean() - 75) < 4 * (variance / 3000) ** 0.5
    assert abs(entries.var() / variance - 1) < 0.12


def test_draws_from_huge_populations():
    rng = np.random.default_rng(2)
    got = np.array([shards.hypergeometric(rng, 10**9, 23 * 10**9, 40_000) for _ in range(2000)])
    variance = 40_000 * 23 / 24**2
    assert abs(got.mean() - 40_000 / 24) < 4 * (variance / 2000) ** 0.5
    assert abs(got.var() / variance - 1) < 0.15
    assert shards.hypergeometric(rng, 2 * 10**9, 0, 77) == 77
    assert shards.hypergeometric(rng, 0, 2 * 10**9, 77) == 0


@pytest.mark.parametrize("slice_rows", [2_000_000, 9])
def test_places_are_exact_and_rows_whole(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(shards, "SLICE_ROWS", slice_rows)
    df = spark.range(1000, numPartitions=7).select(
        F.when(F.col("id") % 9 > 0, F.col("id") % 50).alias("v"), F.lit("old").alias("slot")
    )
    got = shards.shuffle_into_shards(df, shards=6).collect()
    assert Counter(r.v for r in got) == Counter(r.v for r in df.collect())
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(6)}
    assert sorted(map(len, slots.values())) == [166, 166, 167, 167, 167, 167]
    assert all(found == list(range(len(found))) for found in slots.values())


def test_any_row_can_land_anywhere(spark):
    """Over several seeds, the first and the last rows spread evenly over shards and slots."""
    places = []
    for seed in range(12):
        rows = shards.shuffle_into_shards(spark.range(400, numPartitions=4), shards=4, seed=100 * seed).collect()
        places += [(r.shard, r.slot) for r in rows if r.id < 50]
    assert all(110 <= n <= 190 for n in Counter(s for s, _ in places).values())
    assert 44 < np.mean([slot for _, slot in places]) < 55


def test_fewer_rows_than_shards_and_empty(spark):
    assert {r.slot for r in shards.shuffle_into_shards(spark.range(3)).collect()} == {0}
    assert shards.shuffle_into_shards(spark.range(0)).collect() == []


def test_main_path_has_no_python_nodes(spark):
    plan = shards.shuffle_into_shards(spark.range(100))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
