"""Hard negatives against plain Python over all pairs. All vectors are made up."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from relform.llm import hard_negatives as module

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int"


def plainly(rows, every, positives=5, negatives=3):
    usable = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = []
    for a, (av, al) in usable.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(av, v)), i) for i, (v, _) in usable.items() if i != a)
        for p, i in [(s, i) for s, i in ranked if usable[i][1] == al][:positives]:
            hard = [(s, j) for s, j in ranked if usable[j][1] != al and -50 * p <= -100 * s <= -95 * p]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def run(spark, rows, every):
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, module.hard_negatives(frame, F.col("vec_id") % every == 0).collect()))


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 150)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.2) for _ in range(16)] for _ in range(6)]
    rows = [(k, [x + rng.gauss(0, 0.1) for x in centres[k % 6]], rng.choice([k % 6, k % 3])) for k in range(400)]
    copied = rows[3][1]
    rows += [(1000 + k, copied, k % 2) for k in range(120)]  # many ties
    rows += [(2000, None, 1), (2010, [0.1] * 15 + [None], 1), (2020, [float("nan")] * 16, 2), (2030, [0.0] * 16, 1),
             (2040, copied, None), (2050, [float("inf")] * 16, 0), (None, copied, 1)]
    want = plainly(rows, 10)
    assert len(want) > 300 and run(spark, rows, 10) == want
    assert run(spark, rows + rows[:50], 10) == want  # repeated rows count once


def test_wide_values_and_empty_tables(spark):
    rng = random.Random(9)
    rows = [(k, [rng.uniform(-3e5, 3e5) for _ in range(4)], k % 2) for k in range(60)]
    assert run(spark, rows, 5) == plainly(rows, 5)
    assert run(spark, [], 5) == run(spark, [(1, [1.0], 0)], 5) == run(spark, [(5, [1.0], 0)], 5) == []
    assert run(spark, [(5, [3e38], 0), (6, [3e38], 0), (7, [-3e38], 1)], 5) == []


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for bound in (1, 3, 100, 10_000, 2**20, 2**27):
        a, r = rng.integers(-bound, bound, (7, 64)), rng.integers(-bound, bound, (11, 64))
        assert (module.products(a, r) == (a.astype(object) @ r.astype(object).T)).all()
