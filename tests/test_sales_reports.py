"""Sales reports against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest


def test_prefix_scan_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from relform.operators.scan import prefix_scan

    # Made-up values with repeated segments; the scan must not depend on partitioning.
    rows = [(i, i % 3, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "o long, seg long, v long")
    for how in ("max", "sum"):
        for inclusive in (False, True):
            got = {
                (r.o): r.out
                for r in prefix_scan(df, ["o"], "v", "out", how=how, inclusive=inclusive,
                                     segment_cols=["seg"], num_partitions=7)
                .select("o", "out").collect()
            }
            for o, seg, _ in rows:
                prev = [v for (o2, s2, v) in rows if s2 == seg and (o2 < o or (inclusive and o2 == o))]
                want = (max(prev) if prev else None) if how == "max" else sum(prev)
                assert got[o] == want, (how, inclusive, o)
    assert df.select(F.count("*")).first()[0] == 200
