"""Load checks and validations: reference SQL, brute force and hand-worked cases."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relform.operators.conform import (
    ForeignKey, Rule, TableSpec, foreign_key_orphans, insert_if_absent, key_violations, money,
    type_rejects,
)
from relform.plans import checks
from tests.conftest import assert_same_rows

CASES = [
    (checks.titles_validation, checks.TITLES_VALIDATION_SQL),
    (checks.invoice_line_validation, checks.INVOICE_LINE_VALIDATION_SQL),
    (checks.dependency_violations, checks.DEPENDENCY_VIOLATIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (2.6749999999999998,), (None,), (1.005,)], "p double")
    got = [r[0] for r in df.select(money("p")).collect()]
    assert got == [Decimal("2.68"), Decimal("-2.68"), Decimal("2.68"), None, Decimal("1.01")]


def test_type_rejects_and_keys(spark):
    spec = TableSpec("shows", ("show_id",), (Rule("show_id", "not_null"), Rule("show_id", "max_len", 20),
                                              Rule("title", "max_len", 5)))
    df = spark.createDataFrame([("s" * 21, "ok"), (None, "toolong"), ("s1", "ok"), ("s1", "x")],
                               "show_id string, title string")
    got = sorted(tuple(r) for r in type_rejects(df, spec).collect())
    assert got == [("shows", "\\N", "show_id", "null"), ("shows", "\\N", "title", "too_long"),
                   ("shows", "s" * 21, "show_id", "too_long")]
    kv = sorted(tuple(r) for r in key_violations(df, "shows", ["show_id"]).collect())
    assert kv == [("shows", "\\N", "null", 1), ("shows", "s1", "duplicate", 2)]


def test_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    batch = spark.createDataFrame([(1, "b", 1), (2, "c", 2), (2, "d", 3), (None, "e", 4)],
                                  "k long, v string, o long")
    merged, rejects = insert_if_absent(target, batch, ["k"], order_col="o")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "c")]
    assert [r.v for r in rejects.collect()] == ["e"]
    again, _ = insert_if_absent(merged, batch, ["k"], order_col="o")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "c")]


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "p long")
    parent = spark.createDataFrame([(1,)], "p long")
    got = [tuple(r) for r in foreign_key_orphans(child, "c", ForeignKey("p", "par", "p"), parent).collect()]
    assert got == [("c", "p", "2", 2)]


def test_key_violations_brute_force(spark, odd):
    got = Counter(tuple(r) for r in checks.normalized_key_violations(spark, odd).collect())
    tables = checks._all_tables(spark, odd)
    specs = {**checks.MEDIA_SPECS, **checks.SALES_SPECS, **checks.CLINICAL_SPECS}
    want = Counter()
    for name, spec in specs.items():
        if not spec.key:
            continue
        counts = Counter(tuple(r[k] for k in spec.key) for r in tables[name].select(*spec.key).collect())
        for key, n in counts.items():
            if any(k is None for k in key) or n > 1:
                text = "|".join("\\N" if k is None else str(k) for k in key)
                want[(name, text, "null" if any(k is None for k in key) else "duplicate", n)] += 1
    assert got == want


def test_type_rejects_queries_run(spark, odd):
    media_rejects = checks.media_type_rejects(spark, odd)
    assert media_rejects.where(F.col("reason") == "too_long").count() > 0
    sales_rejects = checks.sales_type_rejects(spark, odd)
    assert set(sales_rejects.columns) == {"table_name", "key_text", "column_name", "reason"}
    conformed = checks.sales_conform_order_details(spark, odd)
    assert dict(conformed.dtypes)["UnitPrice"] == "decimal(10,2)"
    rejected_keys = {r.key_text for r in sales_rejects.where("table_name = 'Order_Details'").collect()}
    kept = {f"{r.InvoiceNo}|{r.StockCode}" for r in conformed.collect()}
    assert not (kept & rejected_keys)
