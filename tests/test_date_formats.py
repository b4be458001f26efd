"""Dates in several formats, and sales deliveries whose format nobody states. All rows are made up."""

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F

from relform import __main__ as command
from relform.functions.dates import INVOICE_FORMATS, parse_ts
from relform.plans.date_formats import date_formats, with_dates


def plainly(text, fmt):
    parts = re.findall(r"yyyy|yy|M+|d+|H+|m+", fmt)
    shape = fmt
    for part in parts:
        shape = shape.replace(part, {1: "([0-9]{1,2})", 2: "([0-9]{2})", 4: "([0-9]{4})"}[len(part)].replace("d", "D"), 1)
    found = re.fullmatch(shape, text or "")
    if not found:
        return None
    v = {part: int(n) for part, n in zip((p if p == "yyyy" else p[0] for p in parts), found.groups())}
    try:
        return dt.datetime(v["yyyy"] if "yyyy" in v else 2000 + v["y"], v["M"], v["d"], v["H"], v["m"])
    except ValueError:
        return None


def test_formats_read_whole_real_dates(spark):
    dates = [f"{a}{s}{b}{s}{c} {t}" for (a, b, c), s, t in itertools.product(
        [(1, 2, 2020), (13, 2, 2020), (2, 30, 2019), (2, 29, 20), (29, 2, 20), (20, 12, 31), ("2020", "02", "29"), ("2019", "02", "29"), (1, 2, 3)],
        "/-", ["8:26", "08:26", "24:00", "9:60", "8:2", "8:26 "])] + [None, "", "??"]
    texts = spark.createDataFrame([(d,) for d in dates], "d string")
    rows = texts.select("d", *[parse_ts("d", fmt).alias(f"f{k}") for k, fmt in enumerate(INVOICE_FORMATS)]).collect()
    for row in rows:
        assert list(row[1:]) == [plainly(row.d, fmt) for fmt in INVOICE_FORMATS], row.d


def test_one_date_settles_day_against_month(spark):
    rows = [("a", "1/2/2020 8:26"), ("a", "13/2/2020 8:26"), ("a", "lost"), ("b", "1/2/2020 8:26"), ("b", None), ("c", "??"), (None, "20/1/2 1:00")]
    lines = spark.createDataFrame(rows, "delivery string, InvoiceDate string")
    formats = date_formats(lines, "delivery")
    found = {(r.delivery, r.format): (r.present, r.readable) for r in formats.collect()}
    assert len(found) == 24 and found["a", "M/d/yyyy H:mm"] == (3, 1) and found["a", "d/M/yyyy H:mm"] == (3, 2)
    assert {r.delivery: r.format for r in formats.where("chosen").collect()} == {
        "a": "d/M/yyyy H:mm", "b": "M/d/yyyy H:mm", None: "yy/M/d H:mm"}
    read = {(r.delivery, r.InvoiceDate) for r in with_dates(lines, formats, "delivery").collect()}
    assert ("a", dt.datetime(2020, 2, 1, 8, 26)) in read and ("c", None) in read


def test_command_line_loads_iso_dates_and_keeps_what_it_refuses(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        'N1001,A1,BOX 12" WIDE,6,2020-02-13 08:26,2.50,17850.0,France\n'
        "1002,A1,short record\n"
        f"{'N' * 60},B2,Number too long,1,2020-02-14 08:26,1.00,,Spain\n")
    command.main(["sales", "--input", f"{tmp_path}/in.csv", "--out", f"{tmp_path}/out"])
    table = lambda name: spark.read.parquet(f"{tmp_path}/out/set-*/{name}")
    assert [(r.InvoiceNo, str(r.Date), r.Time) for r in table("Invoices").collect()] == [("N1001", "2020-02-13", "08:26:00")]
    assert [(r.reason, r.record_no) for r in table("unreadable_records").collect()] == [("field_count", 2)]
    assert table("quarantine").where(F.col("table_name") == "Invoices").count() == 1


def test_lines_do_not_meet_by_delivery(spark, capsys):
    # Made-up lines of one large delivery.
    lines = spark.range(50).select(F.lit(1).alias("delivery"), F.lit("13/2/2019 8:05").alias("InvoiceDate"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with_dates(lines, date_formats(lines, "delivery"), "delivery").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_dates_are_read_in_generated_code(spark, capsys):
    lines = spark.range(1).select(F.col("id").cast("string").alias("d")).select(parse_ts("d", "M/d/yyyy H:mm"))
    lines.explain()
    assert "lambda" not in capsys.readouterr().out
