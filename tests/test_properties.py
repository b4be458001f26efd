"""Properties of the core operators on generated rows, against plain Python models."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relform.operators.catalog import list_catalog, list_items
from relform.operators.dedup import consolidate_lines, first_per_key, last_distinct_per_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Generated list cells: items drawn from a small alphabet with odd spacing, so
# repeats, empty items, tabs and no-break spaces all occur.
item = st.sampled_from(["Ana", "ana", "Zoe", "Émile", "", " Bo", "Bo\t", " Cy", "A,B", "N/A", "x  y"])
cell = st.one_of(st.none(), st.just("N/A"), st.lists(item, min_size=1, max_size=4).map(", ".join))


def _py_items(rows):
    out = []
    for key, value in rows:
        if value is None or value == "N/A":
            continue
        out.extend((key, piece.strip()) for piece in str(value).split(", "))
    return out


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2", None]), cell), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=5))
def test_items_and_ids(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v string")
    items = list_items(df, "k", "v")
    assert sorted(map(tuple, items.collect()), key=repr) == sorted(_py_items(rows), key=repr)
    cat = sorted(tuple(r) for r in list_catalog(items, "id", num_partitions=parts).collect())
    names = sorted({n for _, n in _py_items(rows)}, key=lambda s: s.encode("utf-8"))
    assert cat == [(i + 1, n) for i, n in enumerate(names)]


keyed_row = st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["A", "B", None]),
                      st.sampled_from(["x", "y"]))


@SETTINGS
@given(st.lists(keyed_row, min_size=1, max_size=15))
def test_first_and_last_distinct(spark, rows):
    data = [(i, k, a, b) for i, (k, a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "o long, k long, a string, b string")
    first = {r.k: (r.a, r.b) for r in first_per_key(df, ["k"], ["a", "b"], "o").collect()}
    want_first = {}
    for _, k, a, b in data:
        want_first.setdefault(k, (a, b))
    assert first == want_first
    last = {r.k: (r.a, r.b) for r in last_distinct_per_key(df, ["k"], ["a", "b"], "o").collect()}
    seen, want_last = set(), {}
    for _, k, a, b in data:
        if (k, a, b) not in seen:
            seen.add((k, a, b))
            want_last[k] = (a, b)
    assert last == want_last


line = st.tuples(st.sampled_from(["1", "2", None]), st.sampled_from(["P", None]),
                 st.one_of(st.none(), st.integers(-3, 5)),
                 st.one_of(st.none(), st.just(float("nan")), st.floats(0, 10, allow_nan=False)))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=15))
def test_consolidate(spark, rows):
    df = spark.createDataFrame(rows, "inv string, code string, q long, p double")
    got = {(r.inv, r.code): (r.q, r.p) for r in consolidate_lines(df, ["inv", "code"], "q", "p").collect()}
    groups = {}
    for inv, code, q, p in rows:
        if inv is None or code is None:
            continue
        groups.setdefault((inv, code), []).append((q, p))
    assert set(got) == set(groups)
    for key, members in groups.items():
        qs = [q for q, _ in members if q is not None]
        ps = [p for _, p in members if p is not None and not math.isnan(p)]
        assert got[key][0] == sum(qs)
        if ps:
            assert math.isclose(got[key][1], sum(ps) / len(ps))
        else:
            assert got[key][1] is None


membership = st.tuples(st.integers(0, 6), st.sampled_from(list("abcdefg")))


def test_jobs_do_not_depend_on_partition_count(spark, odd):
    from relform.plans import clinical, media, sales
    from tests.conftest import rows_of_spark

    def all_tables():
        out = {}
        out.update(media.media_tables(spark.read.parquet(f"{odd}/titles.parquet")))
        out.update(sales.sales_tables(spark.read.parquet(f"{odd}/invoice_lines.parquet")))
        out.update(clinical.clinical_tables(spark.read.parquet(f"{odd}/encounters.parquet")))
        return {k: rows_of_spark(v) for k, v in out.items()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = all_tables()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = all_tables()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
