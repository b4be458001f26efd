"""Clinical job: wide ICU encounter rows to five related tables.

Steps, as the job defines them:

1. drop junk columns (name contains ``unnamed`` in any case);
2. fill: a null number becomes 0, a null text ``'N/A'`` — keys included, so a
   missing diagnosis becomes code 0.0 and a missing measurement a real-looking 0;
3. split the repeating group: ``d1_*``/``h1_*`` columns go to the long table
   ``mediciones`` (one row per encounter row and metric, nothing de-duplicated);
4. extract entities from the remaining columns:

   * ``pacientes``     per patient the *last distinct* (gender, ethnicity): distinct
     triples keep their first position, then the latest first position wins
     (rows A, B, A give B);
   * ``unidades_uci``  per unit the first row's type, hospital and admit source;
   * ``diagnosticos``  per diagnosis code the first row's body system;
   * ``encuentros``    per encounter the first row's remaining columns.

``bmi`` is stored in no table, and ``icu_admit_source`` keeps one value per unit:
both are losses the job accepts. All extraction is aggregation with map-side
combining, so a unit or patient holding a large share of rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.dedup import first_per_key, last_distinct_per_key
from relform.operators.fill import drop_named_like, fill_by_type
from relform.operators.reshape import metric_columns, unpivot_metrics
from relform.sources.tables import read_table

ORDER_COL = "line_no"

PATIENT_COLUMNS = ["patient_id", "gender", "ethnicity"]
UNIT_COLUMNS = ["icu_id", "icu_type", "hospital_id", "icu_admit_source"]
DIAGNOSIS_SOURCE = ["apache_3j_diagnosis", "apache_3j_bodysystem"]
DIAGNOSIS_COLUMNS = ["diagnosis_code", "body_system"]
# Columns that move to other tables or are discarded, leaving the encounter table.
MOVED_OUT = ["gender", "ethnicity", "icu_type", "hospital_id", "icu_admit_source",
             "apache_3j_bodysystem", "bmi"]

TABLE_ORDER = ["pacientes", "unidades_uci", "diagnosticos", "encuentros", "mediciones"]


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """Drop junk columns and fill nulls by type (the order column is left alone)."""
    return fill_by_type(drop_named_like(encounters, "unnamed"), exclude=[ORDER_COL])


def encounter_columns(clean: DataFrame) -> list[str]:
    """Columns of ``encuentros``, in delivered order."""
    metrics = set(metric_columns(clean))
    return [c for c in clean.columns if c not in metrics and c not in MOVED_OUT and c != ORDER_COL]


def patients_table(clean: DataFrame) -> DataFrame:
    return last_distinct_per_key(clean, ["patient_id"], PATIENT_COLUMNS, ORDER_COL)


def units_table(clean: DataFrame) -> DataFrame:
    cols = [c for c in UNIT_COLUMNS if c in clean.columns]
    return first_per_key(clean, ["icu_id"], cols, ORDER_COL)


def diagnoses_table(clean: DataFrame) -> DataFrame:
    """Per diagnosis code the first row's body system. The pair is renamed only when
    both columns are delivered; a lone diagnosis column is just made distinct."""
    present = [c for c in DIAGNOSIS_SOURCE if c in clean.columns]
    if len(present) < len(DIAGNOSIS_SOURCE):
        return clean.select(*present).distinct()
    renamed = clean.select(
        ORDER_COL,
        F.col(DIAGNOSIS_SOURCE[0]).alias(DIAGNOSIS_COLUMNS[0]),
        F.col(DIAGNOSIS_SOURCE[1]).alias(DIAGNOSIS_COLUMNS[1]),
    )
    return first_per_key(renamed, ["diagnosis_code"], DIAGNOSIS_COLUMNS, ORDER_COL)


def encounters_table(clean: DataFrame) -> DataFrame:
    return first_per_key(clean, ["encounter_id"], encounter_columns(clean), ORDER_COL)


def measurements_table(clean: DataFrame) -> DataFrame:
    """Long table (encounter_id, metric_name, metric_value) over all rows."""
    return unpivot_metrics(clean, ["encounter_id"], metric_columns(clean), fill=0.0)


def clinical_tables(encounters: DataFrame) -> dict[str, DataFrame]:
    clean = clean_encounters(encounters)
    return {
        "pacientes": patients_table(clean),
        "unidades_uci": units_table(clean),
        "diagnosticos": diagnoses_table(clean),
        "encuentros": encounters_table(clean),
        "mediciones": measurements_table(clean),
    }


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_encounters(read_table(spark, tables_dir, "encounters"))


def patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pacientes (patient_id, gender, ethnicity)."""
    return patients_table(_clean(spark, tables_dir))


def units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """unidades_uci (icu_id, icu_type, hospital_id, icu_admit_source)."""
    return units_table(_clean(spark, tables_dir))


def diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """diagnosticos (diagnosis_code, body_system)."""
    return diagnoses_table(_clean(spark, tables_dir))


def encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """encuentros: one row per encounter_id with its remaining attributes."""
    return encounters_table(_clean(spark, tables_dir))


def measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mediciones: one row per encounter row and metric column."""
    return measurements_table(_clean(spark, tables_dir))


def keyed_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements keyed by (encounter_id, metric_name), from each encounter's first row.

    With a key, reloading after a stop replaces rows instead of doubling them.
    """
    clean = _clean(spark, tables_dir)
    metrics = metric_columns(clean)
    first = first_per_key(clean, ["encounter_id"], metrics, ORDER_COL)
    return unpivot_metrics(first, ["encounter_id"], metrics, fill=0.0)


def write_keyed_measurements(spark: SparkSession, encounters_path: str, out_path: str) -> None:
    """Write the keyed measurement table partitioned by metric_name.

    Partitions are replaced (dynamic partition overwrite), so loading again after
    a stop replaces each metric's rows instead of adding a second copy; within a
    partition encounter_id is unique.
    """
    clean = clean_encounters(spark.read.parquet(encounters_path))
    metrics = metric_columns(clean)
    first = first_per_key(clean, ["encounter_id"], metrics, ORDER_COL)
    keyed = unpivot_metrics(first, ["encounter_id"], metrics, fill=0.0)
    (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric_name").parquet(out_path))


def run_clinical_job(spark: SparkSession, encounters_path: str, out_dir: str) -> str:
    """Run the whole clinical job and write the five tables as one committed set."""
    from relform.operators.tableset import write_table_set

    return write_table_set(clinical_tables(spark.read.parquet(encounters_path)), out_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each table holds, used by the tests.
# ---------------------------------------------------------------------------

_METRICS = [
    "d1_pulse_max", "d1_pulse_min", "d1_bp_sys_max", "d1_bp_sys_min", "d1_breaths_max",
    "d1_o2sat_min", "d1_temp_max", "d1_temp_min", "d1_sugar_max", "d1_creat_max", "d1_lact_max",
    "h1_pulse_max", "h1_pulse_min", "h1_bp_sys_max", "h1_bp_sys_min", "h1_o2sat_min",
    "h1_breaths_max", "h1_temp_max",
]

_FILLED_SQL = """
filled AS (
  SELECT line_no, encounter_id, patient_id, coalesce(hospital_id, 0) AS hospital_id, died_in_hospital,
         coalesce(age, 0) AS age, coalesce(planned_surgery, 0) AS planned_surgery,
         coalesce(ethnicity, 'N/A') AS ethnicity, coalesce(gender, 'N/A') AS gender,
         coalesce(height_cm, 0) AS height_cm, coalesce(icu_admit_source, 'N/A') AS icu_admit_source,
         icu_id, coalesce(stay_kind, 'N/A') AS stay_kind, coalesce(icu_type, 'N/A') AS icu_type,
         coalesce(weight_kg, 0) AS weight_kg,
         coalesce(apache_3j_diagnosis, 0) AS apache_3j_diagnosis,
         coalesce(apache_3j_bodysystem, 'N/A') AS apache_3j_bodysystem,
         coalesce(vitals_source, 'N/A') AS vitals_source
  FROM encounters)
"""

PATIENTS_SQL = f"""
WITH {_FILLED_SQL},
triples AS (SELECT patient_id, gender, ethnicity, min(line_no) AS first_pos
            FROM filled GROUP BY ALL)
SELECT patient_id, arg_max(gender, first_pos) AS gender, arg_max(ethnicity, first_pos) AS ethnicity
FROM triples GROUP BY patient_id
"""

UNITS_SQL = f"""
WITH {_FILLED_SQL}
SELECT icu_id, first(icu_type ORDER BY line_no) AS icu_type, first(hospital_id ORDER BY line_no) AS hospital_id,
       first(icu_admit_source ORDER BY line_no) AS icu_admit_source
FROM filled GROUP BY icu_id
"""

DIAGNOSES_SQL = f"""
WITH {_FILLED_SQL}
SELECT apache_3j_diagnosis AS diagnosis_code, first(apache_3j_bodysystem ORDER BY line_no) AS body_system
FROM filled GROUP BY apache_3j_diagnosis
"""

ENCOUNTERS_SQL = f"""
WITH {_FILLED_SQL}
SELECT encounter_id, patient_id, died_in_hospital, age, planned_surgery, height_cm, icu_id,
       stay_kind, weight_kg, apache_3j_diagnosis, vitals_source
FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY line_no) AS rn FROM filled)
WHERE rn = 1
"""

_FILLED_METRICS = ", ".join(f"coalesce({m}, 0.0) AS {m}" for m in _METRICS)

MEASUREMENTS_SQL = (
    "SELECT encounter_id, metric_name, metric_value FROM "
    "(UNPIVOT (SELECT encounter_id, " + _FILLED_METRICS + " FROM encounters) "
    "ON " + ", ".join(_METRICS) + " INTO NAME metric_name VALUE metric_value)"
)

KEYED_MEASUREMENTS_SQL = (
    "SELECT encounter_id, metric_name, metric_value FROM "
    "(UNPIVOT (SELECT encounter_id, " + _FILLED_METRICS + " FROM "
    "(SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY line_no) AS rn FROM encounters) "
    "WHERE rn = 1) ON " + ", ".join(_METRICS) + " INTO NAME metric_name VALUE metric_value)"
)
