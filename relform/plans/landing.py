"""Delivered invoice CSV files: encodings, typed records and the sales job end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relform.plans import sales
from relform.sources.delimited import read_delivered_lines, record_counts
from relform.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def landing_file_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: encoding to read it with, physical lines and data records."""
    return record_counts(_lines(spark, tables_dir))


def landing_invoice_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice records of all delivered files (unreadable records excluded)."""
    return read_delivered_lines(_lines(spark, tables_dir))[0]


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records that could not be read, with file, record number and reason."""
    return read_delivered_lines(_lines(spark, tables_dir))[1]


def landing_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales job's consolidated order lines, computed from the delivered files."""
    records = landing_invoice_records(spark, tables_dir)
    clean = sales.clean_lines(records, order_col=None)
    return sales.order_details_table(clean)
