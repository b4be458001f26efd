"""What the target refuses: queries against rows worked out from reference tables in plain Python."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from relform.plans import checks, clinical, media, sales

LIMITS = {
    "shows": {"show_id": 20, "type": 50, "title": 500, "date_added": 100, "rating": 50, "duration": 100},
    "actors": {"name": 500}, "directors": {"name": 255}, "countries": {"name": 100}, "genres": {"name": 100},
    **{f"shows_{name}": {"show_id": 20} for name in ("actors", "directors", "countries", "genres")},
}
NEVER_NULL = {("shows", "show_id"), *((t, "show_id") for t in LIMITS if t.startswith("shows_")),
              *((t, "name") for t in ("directors", "countries", "genres"))}


def tables_of(tables_dir: str, module, names) -> dict[str, list[dict]]:
    con = duckdb.connect()
    for name in ("titles", "invoice_lines", "encounters"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    found = {}
    for name in names:
        result = con.execute(getattr(module, f"{name.upper()}_SQL"))
        columns = [c[0] for c in result.description]
        found[name] = [dict(zip(columns, row)) for row in result.fetchall()]
    return found


def key_of(row: dict, size: int) -> str:
    return "|".join("\\N" if v is None else str(v) for v in list(row.values())[:size])


def media_faults(table: str, row: dict) -> list[tuple[str, str]]:
    nulls = [(c, "null") for t, c in NEVER_NULL if t == table and row[c] is None]
    return nulls + [(c, "too_long") for c, n in LIMITS[table].items() if row[c] is not None and len(row[c]) > n]


def sales_faults(table: str, row: dict) -> list[tuple[str, str]]:
    found = []
    for column, size in (("Country", 100), ("StockCode", 50), ("InvoiceNo", 50)):
        if column in row and row[column] is None and table in ("Products", "Invoices"):
            found.append((column, "null"))
        elif len(row.get(column) or "") > size:
            found.append((column, "too_long"))
    for column in ("CustomerID", "Quantity"):
        if not -(2**31) <= (row.get(column) or 0) < 2**31:
            found.append((column, "out_of_range"))
    if row.get("UnitPrice") is not None and abs(stored_price(row["UnitPrice"])) >= 10**8:
        found.append(("UnitPrice", "out_of_range"))
    return found


def stored_price(price: float | None) -> Decimal | None:
    if price is None:
        return None
    return Decimal(f"{price:.14e}").quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, odd, sf0001):
    return {"odd": odd, "sf0.001": sf0001}[request.param]


def sales_rows(folder: str) -> dict[str, list[dict]]:
    found = tables_of(folder, sales, ["customers", "products", "invoices", "order_details"])
    return dict(zip(("Customers", "Products", "Invoices", "Order_Details"), found.values()))


def test_media_type_rejects(spark, folder):
    want = {
        (table, key_of(row, 2 if table.startswith("shows_") else 1), *fault)
        for table, rows in tables_of(folder, media, LIMITS).items() for row in rows for fault in media_faults(table, row)
    }
    assert Counter(map(tuple, checks.media_type_rejects(spark, folder).collect())) == Counter(want)


def test_sales_type_rejects(spark, folder):
    want = {
        (table, key_of(row, 2 if table == "Order_Details" else 1), *fault)
        for table, rows in sales_rows(folder).items() for row in rows for fault in sales_faults(table, row)
    }
    assert Counter(map(tuple, checks.sales_type_rejects(spark, folder).collect())) == Counter(want)


def test_order_details_as_stored(spark, folder):
    want = Counter(
        (row["InvoiceNo"], row["StockCode"], row["Quantity"], stored_price(row["UnitPrice"]))
        for row in sales_rows(folder)["Order_Details"] if not sales_faults("Order_Details", row)
    )
    assert Counter(map(tuple, checks.sales_conform_order_details(spark, folder).collect())) == want


def test_foreign_key_orphans(spark, folder):
    tables = {
        name: [row for row in rows if not media_faults(name, row)]
        for name, rows in tables_of(folder, media, LIMITS).items()
    } | tables_of(folder, clinical, ["patients", "units", "encounters", "measurements"])
    item = {"directors": "director_id", "countries": "country_id", "genres": "genre_id"}
    links = [
        *((f"shows_{t}", "show_id", "shows") for t in item), *((f"shows_{t}", key, t) for t, key in item.items()),
        ("encounters", "patient_id", "patients"), ("encounters", "icu_id", "units"),
        ("measurements", "encounter_id", "encounters"),
    ]
    stored = {"encounters": "encuentros", "measurements": "mediciones"}
    want = set()
    for child, column, parent in links:
        known = {row[column] for row in tables[parent]}
        orphans = Counter(row[column] for row in tables[child] if row[column] is not None and row[column] not in known)
        want |= {(stored.get(child, child), column, str(key), n) for key, n in orphans.items()}
    got = checks.normalized_foreign_key_orphans(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(want)
