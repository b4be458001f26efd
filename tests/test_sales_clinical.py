"""Sales and clinical jobs against reference SQL, plus the hand-worked samples."""

from __future__ import annotations

import datetime as dt

import pytest

from relform.plans import clinical, sales
from tests.conftest import assert_same_rows

CASES = [
    (sales.customers, sales.CUSTOMERS_SQL),
    (sales.products, sales.PRODUCTS_SQL),
    (sales.invoices, sales.INVOICES_SQL),
    (sales.order_details, sales.ORDER_DETAILS_SQL),
    (sales.bad_date_lines, sales.BAD_DATE_LINES_SQL),
    (clinical.patients, clinical.PATIENTS_SQL),
    (clinical.units, clinical.UNITS_SQL),
    (clinical.diagnoses, clinical.DIAGNOSES_SQL),
    (clinical.encounters, clinical.ENCOUNTERS_SQL),
    (clinical.measurements, clinical.MEASUREMENTS_SQL),
    (clinical.keyed_measurements, clinical.KEYED_MEASUREMENTS_SQL),
]
IDS = [f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_sales_sample(spark):
    # Invented invoice lines: an exact copy, conflicting attributes, a bad date,
    # anonymous buyers, a return, an all-null group and a null key.
    rows = [
        (1, "1001", "A1", None, 6, "12/1/2010 8:26", 2.50, 17850, "France"),
        (2, "1001", "A1", None, 6, "12/1/2010 8:26", 2.50, 17850, "France"),
        (3, "1001", "A1", "Baker's tin", 2, "12/1/2010 8:27", 3.50, 17850, "Spain"),
        (4, "1002", "B2", "Café mug", 1, "not a date", 4.00, None, None),
        (5, "C1003", "B2", "Mug", -1, "12/2/2010 14:05", 4.00, None, "Peru"),
        (6, "1004", "B2", "Mug", None, "12/3/2010 9:00", None, 12000, "Chile"),
        (7, "1004", None, "Loose item", 3, "12/3/2010 9:00", 1.00, 12000, "Chile"),
    ]
    schema = ("line_no long, InvoiceNo string, StockCode string, Description string, Quantity long, "
              "InvoiceDate string, UnitPrice double, CustomerID long, Country string")
    t = sales.sales_tables(spark.createDataFrame(rows, schema))
    got = {k: sorted((tuple(r) for r in v.collect()), key=repr) for k, v in t.items()}
    assert sorted(got["Customers"]) == [(0, "Unknown"), (12000, "Chile"), (17850, "France")]
    assert sorted(got["Products"], key=repr) == sorted(
        [("A1", "N/A"), ("B2", "Café mug"), (None, "Loose item")], key=repr)
    assert sorted(got["Invoices"], key=repr) == sorted([
        ("1001", 17850, dt.date(2010, 12, 1), "08:26:00"), ("1002", 0, None, None),
        ("C1003", 0, dt.date(2010, 12, 2), "14:05:00"), ("1004", 12000, dt.date(2010, 12, 3), "09:00:00"),
    ], key=repr)
    assert sorted(got["Order_Details"]) == [
        ("1001", "A1", 8, 3.0), ("1002", "B2", 1, 4.0), ("1004", "B2", 0, None), ("C1003", "B2", -1, 4.0)]


def test_patient_keeps_last_distinct(spark):
    # Invented rows: patient 10 reads A, B, A and must keep B.
    rows = [(1, 1, 10, "F", "Asian"), (2, 2, 10, "M", "Asian"), (3, 3, 10, "F", "Asian"),
            (4, 4, 11, None, "Hispanic")]
    df = spark.createDataFrame(rows, "line_no long, encounter_id long, patient_id long, gender string, "
                                     "ethnicity string")
    got = sorted(tuple(r) for r in clinical.patients_table(clinical.clean_encounters(df)).collect())
    assert got == [(10, "M", "Asian"), (11, "N/A", "Hispanic")]


def test_lone_diagnosis_column_is_not_renamed(spark):
    # Invented rows with a diagnosis code but no body-system column.
    df = spark.createDataFrame([(1, 1, 501.05), (2, 2, 501.05), (3, 3, None)],
                               "line_no long, encounter_id long, apache_3j_diagnosis double")
    got = clinical.diagnoses_table(clinical.clean_encounters(df))
    assert got.columns == ["apache_3j_diagnosis"]
    assert sorted(r[0] for r in got.collect()) == [0.0, 501.05]
