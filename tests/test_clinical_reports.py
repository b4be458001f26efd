"""Clinical reports against reference SQL, brute force and the allowed rank error."""

from __future__ import annotations

import math

import duckdb
import pytest

from relform.plans import clinical_reports as r
from tests.conftest import assert_same_rows

CASES = [
    (r.icu_mortality, r.ICU_MORTALITY_SQL),
    (r.body_system_outcomes, r.BODY_SYSTEM_OUTCOMES_SQL),
    (r.patient_readmissions, r.PATIENT_READMISSIONS_SQL),
    (r.metric_range_anomalies, r.METRIC_RANGE_ANOMALIES_SQL),
    (r.metric_summary, r.METRIC_SUMMARY_SQL),
    (r.encounter_measurements_wide, r.ENCOUNTER_MEASUREMENTS_WIDE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_fill_rates_brute_force(spark, odd):
    import pandas as pd

    pdf = pd.read_parquet(f"{odd}/encounters.parquet")
    got = {row.column_name: row for row in r.encounter_fill_rates(spark, odd).collect()}
    assert set(got) == set(pdf.columns) - {"line_no"}
    for c in got:
        s = pdf[c]
        nulls = int(s.isna().sum())
        assert got[c].rows == len(pdf) and got[c].nulls == nulls
        if pd.api.types.is_numeric_dtype(s):
            assert got[c].zeros == int((s == 0).sum())
        else:
            assert got[c].zeros is None
        assert math.isclose(got[c].null_share, nulls / len(pdf))


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = r.approx_metric_quantiles(spark, sf001).collect()
    assert len(got) == 18
    con = duckdb.connect()
    first = con.execute(
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id "
        f"ORDER BY line_no) rn FROM read_parquet('{sf001}/encounters.parquet')) WHERE rn = 1"
    ).df()
    for row in got:
        values = sorted(v for v in first[row.metric_name] if v == v and v is not None)
        n = len(values)
        assert row.measured == n
        for q, est in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if n == 0:
                assert est is None
                continue
            exact = math.ceil(q * n)
            tol = max(1, int(0.005 * n))
            window = values[max(0, exact - 1 - tol): exact + tol]
            assert est in window, (row.metric_name, q)


def test_column_names_and_clashes():
    rows = r.column_roles(["Total (kg)", "Unnamed: 83", "Año-2", "a__b", "d1_x", "D1_z"])
    assert [x[2] for x in rows] == ["total_kg", "unnamed_83", "año_2", "a__b", "d1_x", "d1_z"]
    assert [x[3] for x in rows] == ["base", "dropped", "base", "base", "metric", "base"]
    with pytest.raises(ValueError):
        r.column_roles(["Weight (kg)", "weight_kg"])
    with pytest.raises(ValueError):
        r.column_roles(["(?)"])


def test_encounter_column_names(spark, sf001):
    got = {row.source_name: row for row in r.encounter_column_names(spark, sf001).collect()}
    assert got["unnamed_16"].role == "dropped"
    assert got["d1_pulse_max"].role == "metric" and got["encounter_id"].position == 1
