"""The three jobs run from raw CSV deliveries, checked against hand-worked results."""

from __future__ import annotations

import datetime as dt

from relform.plans import clinical, media, sales
from relform.sources.csv import header_names, read_csv

# Invented sample deliveries (names, titles and values are made up for the tests).
MEDIA_CSV = """show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description
s1,Movie,Night's End,Ana Ruiz,"Zoe Park, abe Lin, Zoe Park","Spain, Mexico","May 1, 2020",2019,PG,90 min,"Dramas, Comedies","A ""quiet"" story"
s2,TV Show,Harbor,,"Émile Roy,  Zoe Park",", France",,,,2 Seasons,Dramas,
s3,Movie,Dust,"Ana Ruiz, Bo Chen",N/A,"Peru,","June 2, 2021",2021,R,101 min,,Desert trip
s1,Movie,Night's End (recut),Cy Diaz,,Spain,"May 9, 2020",2020,PG,95 min,Dramas,Second copy
"""

SALES_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,,6,12/1/2010 8:26,2.50,17850.0,France
1001,A1,,6,12/1/2010 8:26,2.50,17850.0,France
1001,A1,Baker's tin,2,12/1/2010 8:27,3.50,17850.0,Spain
1002,B2,Café mug,1,not a date,4.00,,
C1003,B2,Mug,-1,12/2/2010 14:05,4.00,,Peru
1004,B2,Mug,,12/3/2010 9:00,,12000,Chile
1004,,Loose item,3,12/3/2010 9:00,1.00,12000,Chile
"""

CLINICAL_CSV = """encounter_id,patient_id,hospital_id,gender,ethnicity,bmi,icu_id,icu_type,icu_admit_source,apache_3j_diagnosis,apache_3j_bodysystem,Weight (kg),d1_hr_max,,h1_hr_max
1,10,7,F,Asian,22.5,90,MICU,Floor,501.05,Sepsis,60.5,110,,95
2,10,7,F,,23.0,90,MICU,Theatre,501.05,Other,,,,88
3,10,8,F,Asian,,91,SICU,,,,61.0,120,,
4,11,8,,Hispanic,30.1,91,SICU,Floor,113.01,Cardio,82.0,99.5,,101
"""


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_header_names():
    assert header_names("a,,b,a,a") == ["a", "Unnamed: 1", "b", "a.1", "a.2"]


def test_media_from_csv(spark, tmp_path):
    (tmp_path / "titles.csv").write_text(MEDIA_CSV, encoding="utf-8")
    titles, bad = read_csv(spark, str(tmp_path))
    assert bad.count() == 0
    t = media.media_tables(titles)
    assert _rows(t["countries"]) == [(1, ""), (2, "France"), (3, "Mexico"), (4, "Peru,"), (5, "Spain")]
    assert _rows(t["shows_actors"]) == [("s1", 1), ("s1", 2), ("s2", 1), ("s2", 3)]
    assert _rows(t["shows"]) == _rows(spark.createDataFrame([
        ("s1", "Movie", "Night's End", "May 1, 2020", 2019, "PG", "90 min", 'A "quiet" story'),
        ("s2", "TV Show", "Harbor", "N/A", 0, "N/A", "2 Seasons", None),
        ("s3", "Movie", "Dust", "June 2, 2021", 2021, "R", "101 min", "Desert trip")],
        t["shows"].schema))


def test_sales_from_latin1_csv(spark, tmp_path):
    (tmp_path / "data.csv").write_bytes(SALES_CSV.encode("latin-1"))
    lines, bad = read_csv(spark, str(tmp_path))
    assert bad.count() == 0
    t = sales.sales_tables(lines)
    assert _rows(t["Customers"]) == [(0, "Unknown"), (12000, "Chile"), (17850, "France")]
    assert ("B2", "Café mug") in _rows(t["Products"])
    assert ("1002", 0, None, None) in _rows(t["Invoices"])
    assert ("1001", 17850, dt.date(2010, 12, 1), "08:26:00") in _rows(t["Invoices"])
    assert _rows(t["Order_Details"]) == [
        ("1001", "A1", 8, 3.0), ("1002", "B2", 1, 4.0), ("1004", "B2", 0, None), ("C1003", "B2", -1, 4.0)]


def test_clinical_from_csv(spark, tmp_path):
    (tmp_path / "dataset.csv").write_text(CLINICAL_CSV, encoding="utf-8")
    rows, bad = read_csv(spark, str(tmp_path))
    assert bad.count() == 0
    assert "Unnamed: 13" in rows.columns
    t = clinical.clinical_tables(rows)
    assert _rows(t["pacientes"]) == [(10, "F", "N/A"), (11, "N/A", "Hispanic")]
    assert _rows(t["unidades_uci"]) == [(90, "MICU", 7, "Floor"), (91, "SICU", 8, "N/A")]
    assert _rows(t["diagnosticos"]) == sorted([(501.05, "Sepsis"), (0.0, "N/A"), (113.01, "Cardio")], key=repr)
    assert t["encuentros"].columns == ["encounter_id", "patient_id", "icu_id", "apache_3j_diagnosis",
                                       "Weight (kg)"]
    assert _rows(t["encuentros"]) == sorted([(1, 10, 90, 501.05, 60.5), (2, 10, 90, 501.05, 0.0),
                                             (3, 10, 91, 0.0, 61.0), (4, 11, 91, 113.01, 82.0)], key=repr)
    assert _rows(t["mediciones"]) == sorted([
        (1, "d1_hr_max", 110.0), (2, "d1_hr_max", 0.0), (3, "d1_hr_max", 120.0), (4, "d1_hr_max", 99.5),
        (1, "h1_hr_max", 95.0), (2, "h1_hr_max", 88.0), (3, "h1_hr_max", 0.0), (4, "h1_hr_max", 101.0)],
        key=repr)
