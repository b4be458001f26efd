"""Reports over ICU encounters: outcomes per unit and body system, readmissions,
metric quality, and the schema step of the clinical job.

Unless stated otherwise a report reads each encounter's first delivered row
(smallest ``line_no``) with values as delivered, i.e. before the job's
zero-filling, so missing measurements are not mistaken for real zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType, IntegerType

from relform.functions.text import sql_safe_name
from relform.operators.dedup import first_per_key
from relform.operators.reshape import METRIC_PATTERN, metric_columns, unpivot_metrics
from relform.plans.clinical import ORDER_COL, clean_encounters
from relform.sources.tables import read_table

import re


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encounters")


def first_rows(encounters: DataFrame, columns: list[str]) -> DataFrame:
    """``encounter_id`` and ``columns`` of each encounter's first delivered row."""
    return first_per_key(encounters, ["encounter_id"], columns, ORDER_COL)


def _died():
    return (F.col("died_in_hospital") == 1).cast("int")


def icu_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters, deaths and death rate per ICU unit."""
    f = first_rows(_raw(spark, tables_dir), ["icu_id", "died_in_hospital"])
    agg = f.groupBy("icu_id").agg(
        F.count(F.lit(1)).alias("encounters"), F.sum(_died()).cast("long").alias("deaths")
    )
    return agg.withColumn("death_rate", F.col("deaths") / F.col("encounters"))


def body_system_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters, death rate and mean age per diagnosis body system (null is a group)."""
    f = first_rows(_raw(spark, tables_dir), ["apache_3j_bodysystem", "died_in_hospital", "age"])
    agg = f.groupBy(F.col("apache_3j_bodysystem").alias("body_system")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(_died()).cast("long").alias("deaths"),
        F.avg("age").alias("mean_age"),
    )
    return agg.select(
        "body_system", "encounters", "deaths",
        (F.col("deaths") / F.col("encounters")).alias("death_rate"), "mean_age",
    )


def patient_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with two or more encounters: encounters, deaths, distinct units."""
    f = first_rows(_raw(spark, tables_dir), ["patient_id", "died_in_hospital", "icu_id"])
    agg = f.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(_died()).cast("long").alias("deaths"),
        F.countDistinct("icu_id").alias("units"),
    )
    return agg.where(F.col("encounters") >= 2)


def range_pairs(columns: list[str]) -> list[str]:
    """Prefixes ``p`` of metric columns with both ``p_min`` and ``p_max``."""
    names = set(columns)
    return [c[: -len("_min")] for c in columns if c.endswith("_min") and c[:-4] + "_max" in names]


def metric_range_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters whose recorded minimum of a vital sign exceeds its recorded maximum."""
    raw = _raw(spark, tables_dir)
    pairs = range_pairs(metric_columns(raw))
    f = first_rows(raw, [p + end for p in pairs for end in ("_min", "_max")])
    stacked = f.select(
        "encounter_id",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("metric"), F.col(p + "_min").cast("double").alias("min_value"),
                     F.col(p + "_max").cast("double").alias("max_value"))
            for p in pairs
        ])).alias("_p"),
    ).select("encounter_id", "_p.*")
    return stacked.where(F.col("min_value") > F.col("max_value"))


def _long_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    metrics = metric_columns(raw)
    return unpivot_metrics(first_rows(raw, metrics), ["encounter_id"], metrics)


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: measured and missing counts and the distribution of real values."""
    long = _long_raw(spark, tables_dir)
    v = F.col("metric_value")
    return long.groupBy("metric_name").agg(
        F.count(v).alias("measured"),
        (F.count(F.lit(1)) - F.count(v)).alias("missing"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def approx_metric_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every metric over measured values.

    ``percentile_approx`` keeps a mergeable sketch per metric, so the work is one
    partial aggregation per task; rank error is at most ``1/accuracy`` of the count.
    """
    q = _long_raw(spark, tables_dir).groupBy("metric_name").agg(
        F.count("metric_value").alias("measured"),
        F.percentile_approx("metric_value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "metric_name", "measured",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def encounter_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered column: rows, missing values (NaN included), zeros, missing share."""
    raw = _raw(spark, tables_dir)
    entries = []
    for field in raw.schema.fields:
        if field.name == ORDER_COL:
            continue
        c = F.col(field.name)
        missing = c.isNull()
        zeros = F.lit(None).cast("long")
        if isinstance(field.dataType, NumericType):
            if field.dataType.typeName() in ("double", "float"):
                missing = missing | F.isnan(c)
            zeros = F.count(F.when(c == 0, 1))
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(F.when(missing, 1)).alias("nulls"),
            zeros.alias("zeros"),
        ))
    one_row = raw.agg(F.count(F.lit(1)).alias("rows"), F.array(*entries).alias("_cols"))
    return one_row.select("rows", F.explode("_cols").alias("_c")).select(
        "_c.column_name", "rows", "_c.nulls", "_c.zeros",
        (F.col("_c.nulls") / F.col("rows")).alias("null_share"),
    )


def encounter_measurements_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild one wide row per encounter from the long measurement table.

    The long rows carry the delivery position of the row they came from; per
    encounter and metric the value from the first row wins.
    """
    clean = clean_encounters(_raw(spark, tables_dir))
    metrics = metric_columns(clean)
    long = unpivot_metrics(clean, ["encounter_id", ORDER_COL], metrics, fill=0.0)
    return long.groupBy("encounter_id").agg(*[
        F.min_by("metric_value", F.when(F.col("metric_name") == m, F.col(ORDER_COL))).alias(m) for m in metrics
    ])


def column_roles(columns: list[str], pattern: str = METRIC_PATTERN) -> list[tuple[str, int, str, str]]:
    """(source_name, position, sql_name, role) for delivered columns; raises on clashes."""
    rx = re.compile(pattern)
    rows = []
    for pos, name in enumerate(columns, start=1):
        if "unnamed" in name.lower():
            role = "dropped"
        elif rx.match(name):
            role = "metric"
        else:
            role = "base"
        rows.append((name, pos, sql_safe_name(name), role))
    kept = [r for r in rows if r[3] != "dropped"]
    empty = [r[0] for r in kept if not r[2]]
    if empty:
        raise ValueError(f"columns with an empty SQL name: {empty}")
    seen: dict[str, str] = {}
    for name, _, sql, _ in kept:
        if sql in seen:
            raise ValueError(f"columns {seen[sql]!r} and {name!r} both become {sql!r}")
        seen[sql] = name
    return rows


def encounter_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL-safe name and role (base, metric, dropped) of every delivered encounter column."""
    raw = _raw(spark, tables_dir)
    columns = [c for c in raw.columns if c != ORDER_COL]
    schema = StructType([
        StructField("source_name", StringType()), StructField("position", IntegerType()),
        StructField("sql_name", StringType()), StructField("role", StringType()),
    ])
    return spark.createDataFrame(column_roles(columns), schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

_FIRST_SQL = ("first_rows AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
              "(PARTITION BY encounter_id ORDER BY line_no) AS rn FROM encounters) WHERE rn = 1)")

ICU_MORTALITY_SQL = f"""
WITH {_FIRST_SQL}
SELECT icu_id, count(*) AS encounters,
       CAST(sum(CASE WHEN died_in_hospital = 1 THEN 1 ELSE 0 END) AS BIGINT) AS deaths,
       sum(CASE WHEN died_in_hospital = 1 THEN 1 ELSE 0 END) / count(*) AS death_rate
FROM first_rows GROUP BY icu_id
"""

BODY_SYSTEM_OUTCOMES_SQL = f"""
WITH {_FIRST_SQL}
SELECT apache_3j_bodysystem AS body_system, count(*) AS encounters,
       CAST(sum(CASE WHEN died_in_hospital = 1 THEN 1 ELSE 0 END) AS BIGINT) AS deaths,
       sum(CASE WHEN died_in_hospital = 1 THEN 1 ELSE 0 END) / count(*) AS death_rate, avg(age) AS mean_age
FROM first_rows GROUP BY apache_3j_bodysystem
"""

PATIENT_READMISSIONS_SQL = f"""
WITH {_FIRST_SQL}
SELECT patient_id, count(*) AS encounters,
       CAST(sum(CASE WHEN died_in_hospital = 1 THEN 1 ELSE 0 END) AS BIGINT) AS deaths,
       count(DISTINCT icu_id) AS units
FROM first_rows GROUP BY patient_id HAVING count(*) >= 2
"""

METRIC_RANGE_ANOMALIES_SQL = f"""
WITH {_FIRST_SQL}
SELECT * FROM (
  {" UNION ALL ".join(
      f"SELECT encounter_id, '{p}' AS metric, {p}_min AS min_value, {p}_max AS max_value FROM first_rows"
      for p in ["d1_pulse", "d1_bp_sys", "d1_temp", "h1_pulse", "h1_bp_sys"])})
WHERE min_value > max_value
"""

_METRIC_NAMES = [
    "d1_pulse_max", "d1_pulse_min", "d1_bp_sys_max", "d1_bp_sys_min", "d1_breaths_max",
    "d1_o2sat_min", "d1_temp_max", "d1_temp_min", "d1_sugar_max", "d1_creat_max", "d1_lact_max",
    "h1_pulse_max", "h1_pulse_min", "h1_bp_sys_max", "h1_bp_sys_min", "h1_o2sat_min",
    "h1_breaths_max", "h1_temp_max",
]

METRIC_SUMMARY_SQL = f"""
WITH {_FIRST_SQL},
m AS (SELECT encounter_id, {", ".join(_METRIC_NAMES)} FROM first_rows),
long AS (SELECT * FROM m UNPIVOT INCLUDE NULLS (v FOR metric_name IN ({", ".join(_METRIC_NAMES)})))
SELECT metric_name, count(v) AS measured, count(*) - count(v) AS missing, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM long GROUP BY metric_name
"""

ENCOUNTER_MEASUREMENTS_WIDE_SQL = f"""
WITH {_FIRST_SQL}
SELECT encounter_id, {", ".join(f"coalesce({m}, 0.0) AS {m}" for m in _METRIC_NAMES)} FROM first_rows
"""
