"""Loads of delivered files and tables, against Python's csv module and the jobs' SQL."""

import csv
import io
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from relform.operators.load import accepted, check_tables, load_counts, quarantine, write_load
from relform.operators.tableset import committed_tables, table_set_history, write_table_set
from relform.plans import loads, media, sales, sales_audit
from relform.plans.checks import MEDIA_LOAD_SPECS
from relform.sources.delimited import INVOICE_COLUMNS, NA_TOKENS

from tests.conftest import _norm, assert_same_rows, rows_of_spark


def delivered(tables_dir, table, columns, out):
    """The readable records of delivered files, parsed without Spark, as a Parquet table."""
    lines = pd.read_parquet(f"{tables_dir}/{table}.parquet").sort_values(["file_name", "file_line"])
    rows = []
    for _, file in lines.groupby("file_name"):
        raw = b"\n".join(p.removesuffix(b"\r") for p in file.payload)
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        rows += [r for r in list(csv.reader(io.StringIO(text, newline="")))[1:] if len(r) == len(columns)]
    df = pd.DataFrame(rows, columns=[c for c, _ in columns])
    df = df.mask(df.isin(NA_TOKENS))
    for name, dtype in columns:
        if dtype != "string":
            numbers = pd.to_numeric(df[name], errors="coerce")
            df = df[numbers.notna() | df[name].isna()]
            df[name] = numbers[df.index].astype("Int64" if dtype == "bigint" else "float64")
        else:
            df[name] = df[name].astype("string")
    df.insert(0, "line_no", range(len(df)))
    df.to_parquet(out)


def sql_rows(sql, **tables):
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def test_sales_files_to_tables(spark, sf0001, tmp_path):
    delivered(sf0001, "landing_lines", INVOICE_COLUMNS, tmp_path / "lines.parquet")
    want = sql_rows(f"""
        SELECT d.InvoiceNo, d.StockCode, d.Quantity, p.Description, i.CustomerID, i.Date, i.Time, c.Country
        FROM ({sales.ORDER_DETAILS_SQL}) d JOIN ({sales.PRODUCTS_SQL}) p USING (StockCode)
        JOIN ({sales.INVOICES_SQL}) i USING (InvoiceNo) JOIN ({sales.CUSTOMERS_SQL}) c USING (CustomerID)
        WHERE length(d.StockCode) <= 50 AND d.Quantity BETWEEN -2147483648 AND 2147483647
        """, invoice_lines=tmp_path / "lines.parquet")
    assert rows_of_spark(loads.sales_delivery_load(spark, sf0001).drop("UnitPrice")) == want


def test_title_files_to_tables(spark, sf0001, tmp_path):
    delivered(sf0001, "title_file_lines", loads.TITLE_COLUMNS, tmp_path / "titles.parquet")
    lists = ", ".join(
        f"""coalesce((SELECT list(name ORDER BY name) FROM ({getattr(media, f'SHOWS_{n.upper()}_SQL')}) b
             JOIN ({getattr(media, f'{n.upper()}_SQL')}) c USING ({spec.id_col}) WHERE b.show_id = s.show_id
             AND length(name) <= {dict(actors=500, directors=255).get(n, 100)}), [])"""
        for n, spec in media.LIST_COLUMNS.items())
    want = sql_rows(f"""SELECT show_id, type, title, release_year, rating, {lists} FROM ({media.SHOWS_SQL}) s
                        WHERE length(show_id) <= 20 AND length(title) <= 500""", titles=tmp_path / "titles.parquet")
    assert rows_of_spark(loads.media_delivery_load(spark, sf0001)) == want


def test_encounter_files_to_tables(spark, sf0001, tmp_path):
    delivered(sf0001, "encounter_file_lines", loads.ENCOUNTER_COLUMNS, tmp_path / "encounters.parquet")
    records = pd.read_parquet(tmp_path / "encounters.parquet")
    metrics = [c for c in records if c[:3] in ("d1_", "h1_")]
    totals = records.fillna({m: 0 for m in metrics}).groupby("encounter_id")[metrics].sum().sum(axis=1)
    firsts = records.groupby("encounter_id").head(1).set_index("encounter_id")
    units = records.groupby("icu_id").head(1).set_index("icu_id").icu_type.fillna("N/A")
    got = loads.clinical_delivery_load(spark, sf0001).toPandas().set_index("encounter_id").sort_index()
    assert got.patient_id.to_dict() == firsts.patient_id.to_dict()
    assert got.measurements.to_dict() == (18 * records.groupby("encounter_id").size()).to_dict()
    assert got.metric_total.to_dict() == pytest.approx(totals.to_dict())
    assert got.icu_type.to_dict() == got.icu_id.map(units.to_dict()).to_dict()


def test_refused_and_orphaned_rows_go_to_quarantine(spark, tmp_path):
    titles = spark.createDataFrame(
        [(1, "s1", "Ann, Bo", "x" * 101 + ", Peru", 2000), (2, "s" * 21, "Ann", "Peru", 2001),
         (3, "s3", "Cy", "Peru", 99999999999), (4, None, None, None, None)],
        "line_no long, show_id string, cast string, country string, release_year long",
    ).withColumns({c: F.lit(None).cast("string") for c in (
        "type", "title", "director", "date_added", "rating", "duration", "listed_in", "description")})
    checked = check_tables(media.media_tables(titles), MEDIA_LOAD_SPECS)
    counts = {r["table_name"]: tuple(r)[1:] for r in load_counts(checked).collect()}
    assert counts["shows"] == (4, 3, 0, 1)
    assert counts["countries"] == (2, 1, 0, 1)
    assert counts["shows_countries"] == (4, 1, 2, 1)  # one name too long, one show refused for its year
    assert counts["shows_actors"] == (4, 1, 0, 3)  # declares no parents
    faults = Counter((r["table_name"], r["column_name"], r["reason"]) for r in quarantine(checked, MEDIA_LOAD_SPECS).collect())
    assert faults["shows", "release_year", "out_of_range"] == 1 and faults["shows", "show_id", "null"] == 1
    assert faults["shows_countries", "country_id", "no_parent"] == 1
    folders = [write_load(checked, MEDIA_LOAD_SPECS, str(tmp_path / "out")) for _ in range(2)]
    first, again = (rows_of_spark(spark.read.parquet(f"{f}/quarantine")) for f in folders)
    assert first == again and sum(first.values()) == sum(faults.values())
    assert accepted(checked["shows"]).first()["show_id"] == "s1"


def test_table_counts_add_up(spark, odd):
    for row in loads.load_with_quarantine(spark, odd).collect():
        assert row["built"] == row["refused"] + row["orphaned"] + row["loaded"], row


def test_catalog_update_keeps_ids(spark, sf0001):
    got = loads.media_catalog_update(spark, sf0001).toPandas()
    for name, spec in media.LIST_COLUMNS.items():
        rows = got[got.catalog == name].sort_values("id")
        old = {r[1]: r[0] for r in getattr(media, name)(spark, sf0001).collect()}
        assert dict(rows[~rows.is_new][["name", "id"]].values) == old
        assert list(rows.id) == list(range(1, len(rows) + 1))
        new = list(rows[rows.is_new].name)
        assert new == sorted(new) and not set(new) & set(old)


def test_column_types_of_delivered_lines(spark, tmp_path):
    # Made-up file: the types must follow all records, and the short record does not count.
    text = ',n,big,d,b,s,none\n0,1,9223372036854775808,.5,True,5f,\n1,-2,1,1e3,false, 7,NA\n2,,2,3,TRUE,x,\nshort,1\n'
    lines = spark.createDataFrame(
        [(i, "f.csv", i, bytearray(line, "utf-8")) for i, line in enumerate(text.splitlines(), 1)],
        "line_no long, file_name string, file_line long, payload binary")
    for table in ("title_file_lines", "encounter_file_lines", "landing_lines"):
        (lines if table == "landing_lines" else lines.limit(0)).write.parquet(f"{tmp_path}/{table}.parquet")
    got = {r["column_name"]: tuple(r)[2:] for r in loads.delivered_column_types(spark, str(tmp_path)).collect()}
    assert got == {
        "Unnamed: 0": ("integer", 0, 3), "n": ("integer", 1, 2), "big": ("double", 0, 3), "d": ("double", 0, 3),
        "b": ("boolean", 0, 3), "s": ("string", 0, 3), "none": ("double", 3, 0)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_line_outcomes_and_country_periods(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(sales_audit.sales_line_accounting(spark, tables_dir), sales_audit.SALES_LINE_ACCOUNTING_SQL,
                     tables_dir)
    assert_same_rows(sales_audit.customer_country_history(spark, tables_dir),
                     sales_audit.CUSTOMER_COUNTRY_HISTORY_SQL, tables_dir)


def test_history_shows_an_interrupted_run(spark, tmp_path):
    out = str(tmp_path / "sets")
    rows = spark.range(3)
    for _ in range(2):
        write_table_set({"a": rows, "b": rows}, out)
    failing = rows.select(F.raise_error(F.lit("stopped on purpose")).cast("string").alias("x"))
    with pytest.raises(PySparkException):
        write_table_set({"a": rows, "b": failing}, out)
    got = {tuple(r) for r in table_set_history(spark, out).collect()}
    assert got == {(1, "a", 3, "superseded"), (1, "b", 3, "superseded"), (2, "a", 3, "current"),
                   (2, "b", 3, "current"), (3, "a", 3, "interrupted")}
    assert committed_tables(spark, out).count() == 2
