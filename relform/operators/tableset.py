"""Writing a job's tables as one set that readers see completely or not at all.

Each run writes its tables into a fresh folder ``<out_dir>/set-<stamp>-<id>/`` and,
only after every table is written, appends one row to the commit log
``<out_dir>/_commits`` (a small JSON table). Readers take the newest committed set.
A run stopped half-way leaves an uncommitted folder that no reader sees, and a
rerun commits a new complete set, so a set is never partial or doubled. Nothing
is deleted: cleaning old sets is left to the owner of ``out_dir``.

Row counts are taken with :class:`pyspark.sql.Observation` while writing, so no
table is computed twice.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_LOG = "_commits"
#: One row per table as soon as it is written, committed or not.
TABLE_LOG = "_tables"
_TABLE_ROW = "set_name string, position int, table_name string, rows long, header string, format string"


def _new_set_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"set-{stamp}-{uuid.uuid4().hex[:8]}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Write ``df`` to ``path`` (which must not exist) and return the rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return int(obs.get["rows"])


def write_table_set(
    tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet", **options
) -> str:
    """Write all ``tables`` (in the given order) as one committed set; return its folder."""
    if not tables:
        raise ValueError("empty table set")
    spark = next(iter(tables.values())).sparkSession
    set_name = _new_set_name()
    set_dir = os.path.join(out_dir, set_name)
    written = []
    for position, (name, df) in enumerate(tables.items(), start=1):
        rows = write_counted(df, os.path.join(set_dir, name), fmt, **options)
        written.append((set_name, position, name, rows, ",".join(df.columns), fmt))
        spark.createDataFrame(written[-1:], _TABLE_ROW).coalesce(1).write.mode("append").json(
            os.path.join(out_dir, TABLE_LOG))
    commit = spark.createDataFrame(written, _TABLE_ROW).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").json(os.path.join(out_dir, COMMIT_LOG))
    return set_dir


def committed_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Commit-log rows of the newest committed set under ``out_dir``."""
    log = spark.read.schema(
        "set_name string, position int, table_name string, rows long, header string, "
        "format string, committed_at timestamp"
    ).json(os.path.join(out_dir, COMMIT_LOG))
    newest = log.agg(F.max("set_name").alias("set_name"))
    return log.join(newest, "set_name")


def table_set_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """(run, table_name, rows, status) of every table written under ``out_dir``.

    Runs count from 1 in the order they began. A run is 'current' (the newest
    committed one, which readers get), 'superseded' or 'interrupted' (never committed).
    """
    tables = spark.read.schema(_TABLE_ROW).json(os.path.join(out_dir, TABLE_LOG))
    commits = spark.read.schema(_TABLE_ROW).json(os.path.join(out_dir, COMMIT_LOG)).select(
        "set_name", F.lit(True).alias("_committed")).distinct()
    # One row per run: small however large the tables are.
    runs = tables.select("set_name").distinct().join(commits, "set_name", "left").select(
        "set_name",
        F.row_number().over(Window.orderBy("set_name")).alias("run"),
        F.when(F.col("_committed").isNull(), "interrupted")
        .when(F.col("set_name") == F.max(F.when(F.col("_committed"), F.col("set_name"))).over(
            Window.partitionBy(F.lit(0))), "current")
        .otherwise("superseded").alias("status"),
    )
    return tables.join(runs, "set_name").select("run", "table_name", "rows", "status")


def read_committed_table(spark: SparkSession, out_dir: str, set_name: str, table: str,
                         fmt: str = "parquet", **options) -> DataFrame:
    """Read one table of a committed set."""
    return spark.read.format(fmt).options(**options).load(os.path.join(out_dir, set_name, table))
