"""Values at the edge of a rule: exact matches, single rounding, long and oddly named input. All made up."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from relform.functions.dates import parse_invoice_ts
from relform.operators.fill import fill_zero_int
from relform.operators.conform import key_text, money
from relform.plans import approx, clinical, media, sales
from relform.sources.csv import read_csv
from relform.sources.delimited import read_delivered_lines
from relform.streaming import jobs

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def test_nothing_may_follow_a_date(spark):
    df = spark.createDataFrame([("1/2/2020 3:04",), ("1/2/2020 3:04\n",)], "d string")
    assert [r.t is None for r in df.select(parse_invoice_ts("d").alias("t")).collect()] == [False, True]


def test_money_is_rounded_once(spark):
    df = spark.createDataFrame([(0.0049999999999999,), (2.6749999999999998,), (-0.005,)], "v double")
    assert [r.m for r in df.select(money("v").alias("m")).collect()] == [Decimal("0.00"), Decimal("2.68"), Decimal("-0.01")]


def test_huge_key_values_have_a_text(spark):
    df = spark.createDataFrame([(1e25,), (501.05,)], "k double")
    assert [r.t for r in df.select(key_text(df, ["k"]).alias("t")).collect()] == ["1.0E25", "501.05"]


def test_long_fields_numbers_and_ids(spark, tmp_path):
    long_field, many_lines = "x" * 100_000, "line\n" * 1500
    body = f'1,A,"{long_field}",5,,1,9007199254740993,\n2,B,"{many_lines}",12,,2.5,,\n3,C,c,5f,,1,,\n4,D,d,5,,12d,,\n5,E,"open,1,,1,,\n'
    text = (HEADER + body).removesuffix("\n").split("\n")
    lines = spark.createDataFrame([("a.csv", n, t.encode()) for n, t in enumerate(text, 1)],
                                  "file_name string, file_line long, payload binary")
    rows, quarantine = read_delivered_lines(lines)
    got = {r.InvoiceNo: r for r in rows.collect()}
    assert got["1"].Description == long_field and got["1"].CustomerID == 9007199254740993
    assert got["2"].Description == many_lines and got.keys() == {"1", "2"}
    assert {(r.record_no, r.reason) for r in quarantine.collect()} == {
        (3, "non_integer_Quantity"), (4, "non_numeric_UnitPrice"), (5, "unterminated_quote")
    }


def test_files_of_one_name_stay_apart(spark, tmp_path):
    for folder, value in (("x", "5f"), ("y", "7")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "data.csv").write_text(f"id,v\n{folder}1,{value}\n{folder}2,8\n")
    rows, quarantine = read_csv(spark, f"{tmp_path}/*")
    assert {(r.id, r.v) for r in rows.collect()} == {("x1", "5f"), ("x2", "8"), ("y1", "7"), ("y2", "8")}
    assert quarantine.count() == 0


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    got = jobs.stream_first_customers(spark, str(tmp_path), f"{tmp_path}/out")
    expected = sales.customers(spark, sf0001)
    assert got.select("CustomerID").exceptAll(expected.select("CustomerID")).count() == 0
    assert got.count() == expected.count()


def test_catalog_estimates_are_close(spark, sf001):
    got = {r.catalog: r.names for r in approx.approx_catalog_cardinality(spark, sf001).collect()}
    exact = media.actors(spark, sf001).agg(F.count(F.lit(1))).first()[0]
    name = next(k for k in got if k in ("cast", "actors"))
    assert abs(got[name] / exact - 1) < 0.02


def test_large_whole_numbers_stay_exact(spark):
    years = spark.createDataFrame([(9007199254740993, 1.9, "17850.0"), (None, float("nan"), None)], "a long, b double, c string")
    assert [tuple(r) for r in fill_zero_int(years, ["a", "b", "c", "absent"]).collect()] == [(9007199254740993, 1, 17850), (0, 0, 0)]


def test_missing_keyed_measurements_are_zero(spark, tmp_path):
    rows = [(1, 7, float("nan"), 2.5), (2, 7, 9.0, 9.0), (3, 8, None, 1.0)]
    spark.createDataFrame(rows, "line_no long, encounter_id long, d1_x double, h1_x double").write.parquet(f"{tmp_path}/encounters.parquet")
    got = {tuple(r) for r in clinical.keyed_measurements(spark, str(tmp_path)).collect()}
    assert got == {(7, "d1_x", 0.0), (7, "h1_x", 2.5), (8, "d1_x", 0.0), (8, "h1_x", 1.0)}


def test_money_of_any_size_and_either_side_of_half(spark):
    values = [k * 5 / 1000 for k in range(-300, 300)] + [0.004999999, -0.005000001, 99999999.994, 99999999.995, 1e9 + 0.125, 3e12]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", money("v").alias("m")).collect()
    for row in rows:
        assert row.m == Decimal(f"{row.v:.15g}").quantize(Decimal("0.01"), ROUND_HALF_UP), row.v


def test_digits_are_written_out_only_for_amounts_near_half(spark, capsys):
    spark.range(1).select(F.col("id").cast("double").alias("v")).select(money("v")).explain(True)
    plan = capsys.readouterr().out
    assert plan.index("0.001") < plan.index("format_string")
