"""Approximate queries checked against exact answers with the allowed error."""

from __future__ import annotations

import math

import duckdb

from relform.plans import approx, media


def _duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in ("titles", "invoice_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_customers_by_country(spark, sf001):
    exact = dict(_duck("SELECT coalesce(Country, 'Unknown'), count(DISTINCT CustomerID) FROM invoice_lines "
                       "GROUP BY 1", sf001))
    got = {r.country: r.customers for r in approx.approx_distinct_customers_by_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), k


def test_unit_price_quantiles(spark, sf001):
    rows = _duck("SELECT StockCode, list(UnitPrice ORDER BY UnitPrice) FROM invoice_lines WHERE StockCode "
                 "IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) GROUP BY 1", sf001)
    exact = dict(rows)
    got = {r.StockCode: r for r in approx.approx_unit_price_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, values in exact.items():
        n = len(values)
        assert got[code].prices == n
        tol = max(1, int(0.01 * n))
        for q, est in ((0.5, got[code].p50), (0.9, got[code].p90)):
            pos = math.ceil(q * n)
            assert est in values[max(0, pos - 1 - tol): pos + tol], (code, q)


def test_heavy_products(spark, odd):
    total = _duck("SELECT count(*) FROM invoice_lines", odd)[0][0]
    exact = dict(_duck("SELECT StockCode, count(*) FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY 1",
                       odd))
    got = {r.StockCode: r.lines for r in approx.approx_heavy_products(spark, odd).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.01 * exact[code]


def test_catalog_cardinality(spark, sf001):
    titles = spark.read.parquet(f"{sf001}/titles.parquet")
    got = {r.catalog: r.names for r in approx.approx_catalog_cardinality(spark, sf001).collect()}
    for name in media.LIST_COLUMNS:
        exact = media.catalog_table(titles, name).count()
        assert abs(got[name] - exact) <= 0.02 * exact, name
