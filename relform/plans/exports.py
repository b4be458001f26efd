"""Exports of the normalized tables: the clinical SQL script and CSV folders.

Export folders go where the session says: ``relform.export.dir`` if set, else a
fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.conform import TableSpec
from relform.operators.export import (
    create_table_sql, declared_table_sql, script_rows, write_csv_tables, write_script,
)
from relform.operators.reshape import metric_columns, unpivot_metrics
from relform.plans import clinical, media, sales
from relform.plans.checks import MEDIA_LOAD_SPECS, SALES_SPECS, conform_order_details, loadable_tables
from relform.session import checkpoint_dir
from relform.sources.tables import read_table

CLINICAL_KEYS = {
    "pacientes": "patient_id", "unidades_uci": "icu_id", "diagnosticos": "diagnosis_code",
    "encuentros": "encounter_id", "mediciones": None,
}
CLINICAL_FOREIGN_KEYS = {
    "encuentros": [("patient_id", "pacientes", "patient_id"), ("icu_id", "unidades_uci", "icu_id")],
    "mediciones": [("encounter_id", "encuentros", "encounter_id")],
}


def export_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one export run."""
    base = spark.conf.get("relform.export.dir", None) or os.path.join(
        checkpoint_dir(spark), "relform-export"
    )
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


#: Export order of measurements: position of the metric's column, then delivery order.
MEASUREMENT_ORDER = ("metric_position", clinical.ORDER_COL)


def measurements_for_export(encounters: DataFrame, limit: int | None = None) -> DataFrame:
    """Measurement rows with the columns that give their export order.

    They are sorted when the script is written. With ``limit`` only the first rows are
    kept; Spark plans the sort and limit as a per-partition top-k.
    """
    clean = clinical.clean_encounters(encounters)
    metrics = metric_columns(clean)
    position = {m: i for i, m in enumerate(clean.columns)}
    long = unpivot_metrics(clean, ["encounter_id", clinical.ORDER_COL], metrics, fill=0.0)
    pos = F.element_at(
        F.create_map(*[x for m in metrics for x in (F.lit(m), F.lit(position[m]))]), F.col("metric_name")
    )
    placed = long.withColumn("metric_position", pos)
    if limit is not None:
        placed = placed.orderBy(*MEASUREMENT_ORDER).limit(limit)
    return placed.select(*MEASUREMENT_ORDER, "encounter_id", "metric_name", "metric_value")


def clinical_export_tables(encounters: DataFrame, limit: int | None = None):
    tables = clinical.clinical_tables(encounters)
    tables["mediciones"] = measurements_for_export(encounters, limit)
    return tables


def clinical_script_rows(encounters: DataFrame, limit: int | None = None) -> DataFrame:
    """Every statement of the clinical script, DDL inferred from the table schemas."""
    tables = clinical_export_tables(encounters, limit)
    ddl = {
        name: create_table_sql(df.drop(*MEASUREMENT_ORDER), name, CLINICAL_KEYS[name], CLINICAL_FOREIGN_KEYS.get(name, ()))
        for name, df in tables.items()
    }
    return script_rows(tables, ddl, order_cols=MEASUREMENT_ORDER)


def clinical_sql_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert statements of the clinical script in their order: (section, table_name, statement)."""
    rows = clinical_script_rows(read_table(spark, tables_dir, "encounters"))
    return rows.where(F.col("kind") == 1).orderBy("section", "position", "statement").select("section", "table_name", "statement")


def write_clinical_script(spark: SparkSession, encounters_path: str, out_path: str,
                          limit: int | None = None) -> int:
    """Write the whole clinical script (BEGIN, DDL and inserts per table, COMMIT)."""
    return write_script(clinical_script_rows(spark.read.parquet(encounters_path), limit), out_path)


def _declared_script_rows(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    ddl = {name: declared_table_sql(tables[name], spec) for name, spec in specs.items()}
    return script_rows({name: tables[name] for name in specs}, ddl, named=False)


def media_script_rows(titles: DataFrame) -> DataFrame:
    """Media script: declared DDL and positional inserts of the rows a load accepts."""
    return _declared_script_rows(loadable_tables(media.media_tables(titles), MEDIA_LOAD_SPECS), MEDIA_LOAD_SPECS)


def sales_script_rows(lines: DataFrame) -> DataFrame:
    """Sales script: declared DDL and positional inserts of the rows a load accepts,
    with money rounded to two decimals and quantities as 32-bit integers."""
    tables = sales.sales_tables(lines)
    kept = loadable_tables({k: v for k, v in tables.items() if k != "Order_Details"}, SALES_SPECS)
    kept["Order_Details"] = conform_order_details(tables["Order_Details"])
    return _declared_script_rows(kept, SALES_SPECS)


def media_sql_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert statements of the media script: (section, table_name, statement)."""
    rows = media_script_rows(read_table(spark, tables_dir, "titles"))
    return rows.where(F.col("kind") == 1).select("section", "table_name", "statement")


def sales_sql_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert statements of the sales script: (section, table_name, statement)."""
    rows = sales_script_rows(read_table(spark, tables_dir, "invoice_lines"))
    return rows.where(F.col("kind") == 1).select("section", "table_name", "statement")


def write_media_script(spark: SparkSession, titles_path: str, out_path: str) -> int:
    """Write the whole media script (BEGIN, DDL, inserts in load order, COMMIT)."""
    return write_script(media_script_rows(spark.read.parquet(titles_path)), out_path)


def write_sales_script(spark: SparkSession, lines_path: str, out_path: str) -> int:
    """Write the whole sales script (BEGIN, DDL, inserts in load order, COMMIT)."""
    return write_script(sales_script_rows(spark.read.parquet(lines_path)), out_path)


def normalized_tables(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, DataFrame]]:
    """(job, table_name, table) for the eighteen tables of the three jobs."""
    out = []
    for job, tables in (
        ("media", media.media_tables(read_table(spark, tables_dir, "titles"))),
        ("sales", sales.sales_tables(read_table(spark, tables_dir, "invoice_lines"))),
        ("clinical", clinical.clinical_tables(read_table(spark, tables_dir, "encounters"))),
    ):
        out.extend((job, name, df) for name, df in tables.items())
    return out


def export_csv(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the eighteen tables as CSV folders under ``out_dir``; report what was written."""
    report = []
    for job, name, df in normalized_tables(spark, tables_dir):
        (table_name, rows, header), = write_csv_tables({name: df}, out_dir)
        report.append((job, table_name, rows, header))
    return spark.createDataFrame(report, "job string, table_name string, rows long, header string")


def normalized_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the eighteen tables as clean CSV folders and report rows and headers."""
    return export_csv(spark, tables_dir, export_dir(spark, "csv"))
